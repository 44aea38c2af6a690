"""Pack tokenised documents into training sequences using bounded-space best-fit bin packing.

Each task tokenises its documents and keeps a fixed number of windows (bins) open. Only the windows that are still
open when a task ends are shuffled, to be repacked with the leftovers of other tasks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cytolake.llm import frames
from cytolake.llm.pretokens import Encoder, broadcast_tokenizer, get_worker_encoder
from cytolake.llm.texts import batched, text_batches
from cytolake.runtime import materialize

# Maximum tokens per leftover merge group, unless a single task's leftovers already exceed it.
MERGED_TOKENS = 1 << 22
BATCH_TOKENS = 1 << 19
ID_BYTES = 4

_remaining_capacity = attrgetter("room")
_PLACED = pa.schema(
    {
        "id": pa.int64(),
        "start": pa.int64(),
        "doc_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "leftover": pa.bool_(),
    }
)


class Piece(NamedTuple):
    id: int | None
    start: int
    doc_tokens: int
    token_ids: bytes

    @property
    def length(self) -> int:
        return len(self.token_ids) // ID_BYTES


@dataclass
class Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)
    leftover: bool = False


def pack_best_fit(
    pieces: Iterable[Piece], max_tokens: int, n_open: int
) -> Iterator[Window]:
    """Assign each piece to the open window with the least remaining capacity that can hold it.

    If none fits and ``n_open`` windows are open, the fullest is emitted. Windows still open at the end are
    flagged as leftovers.
    """
    open_windows: list[Window] = []
    for piece in pieces:
        best_fit_index = bisect_left(
            open_windows, piece.length, key=_remaining_capacity
        )
        if best_fit_index < len(open_windows):
            window = open_windows.pop(best_fit_index)
        else:
            window = Window(max_tokens)
            if len(open_windows) == n_open and piece.length < max_tokens:
                yield open_windows.pop(0)
        window.pieces.append(piece)
        window.room -= piece.length
        if window.room:
            insort(open_windows, window, key=_remaining_capacity)
        else:
            yield window
    yield from (
        Window(window.room, window.pieces, leftover=True) for window in open_windows
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_tokens: int = 2048,
    n_open: int = 128,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents, append ``end_id`` to each and pack them into sequences, returning one row per piece.

    The output columns are the id, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id`` (unique but not consecutive), ``offset`` in that sequence, and ``token_ids`` as little-endian
    uint32 values. Only documents longer than ``max_tokens`` are split, into full sequences and a remainder.

    A null or empty text encodes to just ``end_id``. Every row is packed, even if its id is duplicated or null. Other
    columns are ignored. Assignments are materialised immediately, so executor loss cannot change them. Each text is
    tokenised whole, however long, which takes several times its size in task memory. Empty input returns no rows.
    """
    if max_tokens < 1 or n_open < 1:
        raise ValueError("max_tokens and n_open must be positive")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    # A sequence id is a producer id (high bits) and a counter. Producer ids are even for tasks and odd for merges.
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = pack_best_fit(
            _iter_pieces(batches, get_worker_encoder(tokenizer), end_id, max_tokens),
            max_tokens,
            n_open,
        )
        yield from _rows(windows, 2 * TaskContext.get().partitionId(), max_tokens)

    def merge_leftovers(leftovers: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("sequence_id", "ascending"),
            ("offset", "ascending"),
        ]
        pieces = map(
            Piece,
            *leftovers.sort_by(sort_keys).select(Piece._fields).to_pydict().values(),
        )
        windows = pack_best_fit(pieces, max_tokens, len(leftovers))
        return pa.Table.from_batches(
            _rows(windows, 2 * leftovers["merge"][0].as_py() + 1, max_tokens)
        )

    text_bytes = frames.utf8_bytes(F.make_valid_utf8(F.col(text_col).cast("string")))
    corpus_df = docs.select(
        F.col(id_col).cast("long").alias("id"), text_bytes.alias("text")
    )
    packed_df = materialize(
        corpus_df.mapInArrow(pack_partition, from_arrow_schema(_PLACED))
    )
    tasks_per_merge = max(1, MERGED_TOKENS // (n_open * max_tokens))
    merged_df = (
        packed_df.where("leftover")
        .withColumn("merge", F.floor(F.shiftright("sequence_id", 33) / tasks_per_merge))
        .groupBy("merge")
        .applyInArrow(merge_leftovers, packed_df.schema)
    )
    columns = ["start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]
    return (
        packed_df.where("NOT leftover")
        .unionByName(merged_df)
        .select(F.col("id").alias(id_col), *columns)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, max_tokens: int = 2048
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, the start ``offsets`` of its pieces, and its ``token_ids``.

    Sequences are padded to ``max_tokens`` unless their length is a power of two, which can be batched as is.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        max_tokens
    )
    padded_ids = F.rpad(
        token_ids,
        (padded_length * ID_BYTES).cast("int"),
        F.lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    offsets = F.col("parts.offset").alias("offsets")
    return sequences_df.select(
        "sequence_id", "n_tokens", offsets, padded_ids.alias("token_ids")
    )


def _iter_pieces(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int, max_tokens: int
) -> Iterator[Piece]:
    end_id_bytes = end_id.to_bytes(ID_BYTES, "little")
    for batch in batches:
        for rows, texts in text_batches(batch["text"]):
            token_ids, offsets = encoder.encode(texts)
            for doc_id, doc_start, doc_end in zip(
                batch["id"][rows].to_pylist(), offsets.tolist(), offsets[1:].tolist()
            ):
                doc_bytes = token_ids[doc_start:doc_end].tobytes() + end_id_bytes
                n_tokens = doc_end - doc_start + 1
                for start in range(0, n_tokens, max_tokens):
                    yield Piece(
                        doc_id,
                        start,
                        n_tokens,
                        doc_bytes[start * ID_BYTES : (start + max_tokens) * ID_BYTES],
                    )


def _rows(
    windows: Iterable[Window], producer_id: int, max_tokens: int
) -> Iterator[pa.RecordBatch]:
    for batch in batched(
        enumerate(windows, producer_id << 32), lambda _: max_tokens, BATCH_TOKENS
    ):
        rows = []
        for sequence_id, window in batch:
            offset = 0
            for piece in window.pieces:
                rows.append(
                    (*piece, piece.length, sequence_id, offset, window.leftover)
                )
                offset += piece.length
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_PLACED)
