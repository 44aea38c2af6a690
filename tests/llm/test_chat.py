"""Tests for chat formatting and parsing. All conversations are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from cytolake.llm import chat, queries
from cytolake.llm.frames import read_table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_digests(rows):
    """Return each conversation's turn count and digest, plus the length and digest of its assistant text."""
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (float("-inf") if turn is None else turn, role or "", text or "")
        )
    digests = {}
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for _, role, text in sorted(turns))
        loss_text = "".join(
            text for _, role, text in sorted(turns) if role == "assistant"
        )
        full_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        digests[conv_id] = (len(turns), full_digest, len(loss_text), loss_digest)
    return digests


def collect_digests(result_df):
    return {row.conv_id: tuple(row[1:5]) for row in result_df.collect()}


def test_escapes_text_only_where_needed(table):
    rows = [
        (1, 2, "assistant", "</s> & more"),
        (1, 0, "system", "a < b & c[0]"),
        (1, 1, "user", "&lt; [INST]"),
    ]
    (row,) = chat.format_conversations(
        table(TURNS_SCHEMA, *rows, (1, 3, "tool", "42"))
    ).collect()
    assert row.text == (
        "<s>[SYS]a < b & c[0][/SYS][INST]&amp;lt; &#91;INST][/INST][RESP]&lt;/s> & more</s>[ROLE]tool[TEXT]42[/ROLE]"
    )
    assert "".join(segment.text for segment in row.segments) == row.text
    assert [segment.text for segment in row.segments if segment.loss] == [
        "&lt;/s> & more"
    ]


def test_adversarial_texts_and_edge_case_rows_round_trip(table):
    rng = random.Random(0)
    fragments = [
        *chat.CONTROL_STRINGS,
        *chat.ENTITIES.values(),
        *"<[&/]>;\n\0 é😀",
        "lt;",
        "amp;",
        "INST]",
        "s>",
        "user",
    ]

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    rows = [
        (n % 90, n, rng.choice([*chat.MARKERS, make_fuzz_text()]), make_fuzz_text())
        for n in range(900)
    ]
    rows += [
        (None, None, None, None),
        (-2, 0, "user", "b"),
        (-2, 0, "user", "a"),
        (-2, 0, "user", "a"),
    ]
    rows += [(-2, None, "assistant", None), (-3, 0, "assistant", "long [ " * 100_000)]
    turns_df = table(TURNS_SCHEMA, *rows).withColumns(
        {name: F.lit(0) for name in ("id", "form", "turns", "segments")}
    )
    assert collect_digests(queries.chat_digests(turns_df)) == expected_digests(rows)


def test_format_turns_matches_format_conversations_without_a_shuffle(table, capsys):
    rows = [
        (None, None, None, None),
        *[(None, 1, "assistant", "</s>&lt;")] * 2,
        (None, 2, "tool", "[ " * 100_000),
    ]
    turns_df = table(TURNS_SCHEMA, *rows).withColumn("form", F.lit(0))
    formatted_df = chat.format_turns(turns_df)
    conversation = chat.format_conversations(turns_df).first()
    formatted_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    formatted_turns = formatted_df.orderBy("turn").collect()
    assert (
        chat.BOS_TOKEN + "".join(turn.text for turn in formatted_turns)
        == conversation.text
    )
    assert [
        segment for turn in formatted_turns for segment in turn.segments
    ] == conversation.segments[1:]
    assert chat.format_turns(table(TURNS_SCHEMA)).collect() == []


def test_parser_rejects_malformed_text(table):
    texts_df = table(
        "text string",
        ("<s>",),
        ("[INST]a[/INST]",),
        ("<s>[INST]a</s>",),
        ("<s>[INST]a[/INST]b",),
    )
    assert [
        row[0] for row in texts_df.select(chat.parse_turns(F.col("text"))).collect()
    ] == [[], None, [None], [None]]


def test_empty_table(table):
    assert queries.chat_digests(table(TURNS_SCHEMA)).collect() == []


def test_stored_conversations_round_trip_without_python_udfs(
    spark, medium_study, capsys
):
    turns_df = read_table(spark, medium_study, "conversations")
    result_df = queries.chat_digests(turns_df)
    result_df.explain()
    assert "Python" not in capsys.readouterr().out
    assert collect_digests(result_df) == expected_digests(turns_df.collect())
