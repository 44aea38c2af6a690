"""Chat template formatting with round-trip validation, using only built-in Spark functions.

The grammar::

    conversation = "<s>" turn*
    turn         = "[SYS]" body "[/SYS]"  |  "[INST]" body "[/INST]"  |  "[RESP]" body "</s>"
                 | "[ROLE]" body "[TEXT]" body "[/ROLE]"

A body contains no control strings. Within it, ``&lt;``, ``&#91;`` and ``&amp;`` escape ``<``, ``[`` and ``&``.
Each turn is first rendered verbatim and parsed back. Escaping is applied, one level at a time, only if that round
trip fails, so ordinary text with brackets and ampersands reaches the model unchanged.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOS_TOKEN = "<s>"
# Opening and closing delimiters for the standard roles, followed by the delimiters for custom roles.
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[RESP]", "</s>"),
}
ROLE_OPEN = "[ROLE]"
ROLE_TEXT = "[TEXT]"
ROLE_CLOSE = "[/ROLE]"
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(marker for pair in MARKERS.values() for marker in pair),
    ROLE_OPEN,
    ROLE_TEXT,
    ROLE_CLOSE,
)
# Listed in decoding order.
ENTITIES = {"<": "&lt;", "[": "&#91;", "&": "&amp;"}

_CONTROL_PATTERN = "|".join(map(re.escape, CONTROL_STRINGS))
_OPENING_PATTERN = "|".join(
    re.escape(marker) for marker in [*(pair[0] for pair in MARKERS.values()), ROLE_OPEN]
)


def format_conversations(
    turns: DataFrame,
    loss_role: str = "assistant",
    id_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per conversation with its id, formatted ``text``, and ``segments`` carrying a ``loss`` flag.

    The flag is set on the bodies of ``loss_role``'s turns. The full text is parsed again for validation, and the job
    fails if the result does not match the source turns.

    A null text or role is treated as empty. Null turn numbers sort first, ties are broken by role and text, and
    duplicate rows are kept as separate turns. Rows with a null id form one conversation. Other columns are ignored.
    Turns are rendered before the shuffle, which is only needed to produce one row per conversation. If a conversation
    may be too large for a single row, use ``format_turns``. Empty input gives empty output.
    """
    rendered = _render_turns(turns, id_col, order_col, role_col, text_col)
    # Include the source text only when it differs from the body, to avoid shuffling two copies of most texts.
    packed = F.struct(
        "turn", "role", F.nullif("text", "form.body").alias("source"), "form"
    )
    grouped = rendered.groupBy("id").agg(F.collect_list(packed).alias("turns"))

    def restore_source_text(turn: Column) -> Column:
        text = F.coalesce(turn.source, turn.form.body)
        return F.struct(
            turn.turn.alias("turn"),
            turn.role.alias("role"),
            text.alias("text"),
            turn.form.alias("form"),
        )

    def to_segments(turn: Column) -> Column:
        return _build_segments(turn.form, turn.role == loss_role)

    conversations = (
        grouped.withColumn(
            "turns", F.sort_array(F.transform("turns", restore_source_text))
        )
        .withColumn(
            "segments",
            F.concat(
                F.array(_segment_struct(F.lit(BOS_TOKEN))),
                F.flatten(F.transform("turns", to_segments)),
            ),
        )
        .withColumn("text", F.array_join("segments.text", ""))
    )
    expected = F.transform("turns", lambda turn: _turn_struct(turn.role, turn.text))
    round_trip_error = F.raise_error(
        F.format_string("Conversation %s does not survive the round trip", "id")
    )
    validated_text = F.when(
        parse_turns(F.col("text")) == expected, F.col("text")
    ).otherwise(round_trip_error)
    return conversations.select(
        F.col("id").alias(id_col), validated_text.alias("text"), "segments"
    )


def format_turns(
    turns: DataFrame,
    loss_role: str = "assistant",
    id_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per turn with its conversation id, turn number, formatted ``text`` and ``segments``.

    ``BOS_TOKEN`` followed by a conversation's texts, in order, equals the text from ``format_conversations``. There is
    no shuffle or aggregation, so skewed conversation sizes are safe. Each turn is round-trip validated.

    A null text or role is treated as empty, and a null id or turn number stays null. Ties and duplicates are kept.
    Other columns are ignored.
    """
    return _render_turns(turns, id_col, order_col, role_col, text_col).select(
        F.col("id").alias(id_col),
        F.col("turn").alias(order_col),
        F.concat("form.opening", "form.body", "form.closing").alias("text"),
        _build_segments(F.col("form"), F.col("role") == loss_role).alias("segments"),
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into an array with the ``role`` and ``text`` of each turn.

    A malformed turn is null. The whole array is null if the text does not start like a valid conversation.
    """
    parts = F.split(text, f"(?={_OPENING_PATTERN})")
    turns = F.transform(F.filter(parts, lambda _, index: index > 0), _parse_turn)
    return F.when(
        text.rlike(rf"\A{re.escape(BOS_TOKEN)}({_OPENING_PATTERN}|\z)"), turns
    )


def loss_text(segments: Column) -> Column:
    """Unescape and concatenate the text of all segments whose ``loss`` flag is set."""
    loss_segments = F.filter(segments, lambda segment: segment.loss)
    return F.array_join(
        F.transform(loss_segments, lambda segment: _unescape(segment.text)), ""
    )


def _render_turns(
    turns: DataFrame, id_col: str, order_col: str, role_col: str, text_col: str
) -> DataFrame:
    source = turns.select(
        F.col(id_col).alias("id"),
        F.col(order_col).alias("turn"),
        F.make_valid_utf8(F.coalesce(F.col(role_col).cast("string"), F.lit(""))).alias(
            "role"
        ),
        F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias(
            "text"
        ),
    )
    return source.withColumn(
        "form", _render_with_minimal_escaping(F.col("role"), F.col("text"))
    )


def _build_segments(rendered: Column, loss: Column) -> Column:
    return F.array(
        _segment_struct(rendered.opening),
        _segment_struct(rendered.body, loss),
        _segment_struct(rendered.closing),
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _segment_struct(text: Column, loss: Column | bool = False) -> Column:
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    return reduce(
        lambda result, pair: F.replace(result, *map(F.lit, pair)),
        replacements.items(),
        text,
    )


def _escape_control_strings(text: Column) -> Column:
    return _replace_all(
        text,
        {control: ENTITIES[control[0]] + control[1:] for control in CONTROL_STRINGS},
    )


def _escape_ampersands_and_controls(text: Column) -> Column:
    return _escape_control_strings(_replace_all(text, {"&": ENTITIES["&"]}))


def _unescape(body: Column) -> Column:
    return _replace_all(
        body, {entity: character for character, entity in ENTITIES.items()}
    )


def _render(role: Column, text: Column) -> tuple[Column, Column, Column]:
    """Return a turn's opening delimiter, body and closing delimiter. The caller applies any escaping first."""
    opening = F.concat(F.lit(ROLE_OPEN), role, F.lit(ROLE_TEXT))
    closing = F.lit(ROLE_CLOSE)
    for name, (open_marker, close_marker) in MARKERS.items():
        opening = F.when(role == name, open_marker).otherwise(opening)
        closing = F.when(role == name, close_marker).otherwise(closing)
    return opening.alias("opening"), text.alias("body"), closing.alias("closing")


def _render_with_minimal_escaping(role: Column, text: Column) -> Column:
    """Render a turn with the lowest escaping level that round-trips. The highest level always does."""
    attempts = []
    for escape in (
        lambda value: value,
        _escape_control_strings,
        _escape_ampersands_and_controls,
    ):
        rendered = _render(escape(role), escape(text))
        attempts.append(
            F.when(
                _parse_turn(F.concat(*rendered)) == _turn_struct(role, text),
                F.struct(*rendered),
            )
        )
    return F.coalesce(*attempts)


def _parse_turn(rendered: Column) -> Column:
    """Split a turn on its control strings and match their sequence against the grammar rules."""
    lexed = F.struct(
        F.array_join(
            F.regexp_extract_all(rendered, F.lit(_CONTROL_PATTERN), 0), ""
        ).alias("controls"),
        F.split(rendered, _CONTROL_PATTERN).alias("bodies"),
    )

    def match_grammar(tokens: Column) -> Column:
        def get_body(index: int) -> Column:
            return _unescape(F.get(tokens.bodies, index))

        turn = F.when(
            tokens.controls == ROLE_OPEN + ROLE_TEXT + ROLE_CLOSE,
            _turn_struct(get_body(1), get_body(2)),
        )
        for role, markers in MARKERS.items():
            turn = turn.when(
                tokens.controls == "".join(markers),
                _turn_struct(F.lit(role), get_body(1)),
            )
        return F.when(
            (F.element_at(tokens.bodies, 1) == "")
            & (F.element_at(tokens.bodies, -1) == ""),
            turn,
        )

    # Transforming a one-element array binds the tokens to a lambda variable, so the text is split only once.
    return F.transform(F.array(lexed), match_grammar)[0]
