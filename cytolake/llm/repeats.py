"""Suffix-array deduplication: remove every long byte string that has occurred earlier in the corpus.

A *window* is a substring of ``min_bytes`` bytes. Merging the transforms of the whole corpus would shuffle every
suffix many times, so the corpus is first partitioned so that identical windows are co-located:

1. A window's *anchor* is its minimizer (the substring with the smallest hash), so identical windows share an anchor.
   Only anchors are shuffled, about one per 35 bytes. A window with a unique anchor cannot be a duplicate.
2. All other windows are routed to their anchor's *home*, a partition key derived from its earliest occurrence. A
   copied passage has the same home throughout, so it is shuffled as a single string.
3. Each task builds a Burrows-Wheeler transform (BWT) of its strings for each bucket of homes.
4. Each bucket's BWTs are merged by interleave refinement. Suffixes with a common prefix of ``min_bytes``
   form an interval, in which all but the earliest are duplicates.

Hashes are used only to partition windows, never to test them for equality.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.functions.arrays import concatenated_ranges
from cytolake.llm import bwt, frames
from cytolake.llm.texts import (
    Texts,
    batched,
    changes,
    mix64,
    find_runs,
    span_hashes,
    stable_argsort,
    window_hashes,
)
from cytolake.runtime import build_lookup_with_cleanup, materialize

MAX_MIN_BYTES = 10_000
# Long texts are scanned in overlapping chunks and shuffled as strings of about STRING_WINDOWS windows.
STRETCH_BYTES = 1 << 16
STRING_WINDOWS = 1024
# Target number of suffixes per bucket. Oversized buckets are merged incrementally.
BUCKET_SUFFIXES = 1 << 17
MAX_MERGED_SUFFIXES = 1 << 20
# Anchors whose estimated count exceeds this threshold are split to reduce skew. This does not affect the result.
HOT_ANCHOR_COUNT = 2000
HOT_ANCHOR_SAMPLE = 0.02
MAX_HOT_ANCHORS = 1 << 22

_POSITION_BITS = 18
_NO_HOME = -1
_RUN = np.dtype(
    [
        ("anchor", "u4"),
        ("id", "i8"),
        ("start", "u4"),
        ("n_windows", "u2"),
        ("repeat", "?"),
    ]
)
_HASHED_RUN = np.dtype([("hash", "u8"), ("run", _RUN)])
_ROUTED_RUN = np.dtype(
    [("id", "i8"), ("start", "u4"), ("n_windows", "u2"), ("home", "i4")]
)
_STRING = np.dtype([("id", "i8"), ("start", "u4"), ("length", "i4"), ("head", "i4")])
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


class _TextChunk(NamedTuple):
    id: int
    start: int
    data: bytes


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every ``min_bytes`` window that also occurs earlier in the same document or in one with a smaller id.

    Windows are matched against the original input, may overlap, and never cross document boundaries. Adds or
    replaces ``n_bytes`` (original size), ``n_removed``, ``removed_spans`` (maximal byte ranges) and ``kept_bytes``.
    ``text_col`` is replaced with the remaining text, excluding any partial UTF-8 characters.

    Null and empty texts count as zero bytes and are unchanged. Rows are deduplicated by id, keeping the greatest
    text. Rows with a null id cannot be ordered, so they are excluded from matching and pass through unchanged.
    Long texts are processed in chunks. Empty input produces empty output.
    """
    if not 1 <= min_bytes <= MAX_MIN_BYTES:
        raise ValueError(f"min_bytes must be between 1 and {MAX_MIN_BYTES}")
    text = frames.utf8_bytes(text_col)
    docs = frames.deduplicate_by_id(docs, id_col, text)
    corpus = docs.select(
        F.col(id_col).cast("long").alias("id"), text.alias("text")
    ).filter("id IS NOT NULL")
    key_col, ranges_col, deduped_text_col = (
        frames.temp_column_name() for _ in range(3)
    )
    ranges_df = build_lookup_with_cleanup(
        docs.sparkSession,
        lambda: _find_repeated_ranges(corpus, min_bytes).toDF(key_col, ranges_col),
    )

    deduped_df = frames.with_computed_columns(
        docs.join(ranges_df, F.col(id_col) == F.col(key_col), "left"),
        lambda texts, ranges: _remove_ranges(texts, ranges, deduped_text_col),
        f"removed_spans array<struct<start long, end long>>, kept_bytes binary, {deduped_text_col} string",
        F.when(F.col(ranges_col).isNotNull(), text),
        F.col(ranges_col),
    )
    kept_bytes = F.coalesce("kept_bytes", text)
    output_columns = {
        "n_bytes": F.length(text).cast("long"),
        "n_removed": (F.length(text) - F.length(kept_bytes)).cast("long"),
        "kept_bytes": kept_bytes,
        text_col: F.coalesce(deduped_text_col, text_col),
    }
    return deduped_df.withColumns(output_columns).drop(
        key_col, ranges_col, deduped_text_col
    )


def _find_repeated_ranges(corpus: DataFrame, min_bytes: int) -> DataFrame:
    """Return the duplicate byte ranges of each document that has any. Ranges are unordered and may overlap."""
    routed_df = materialize(_route_windows(corpus, min_bytes))
    candidates_df = routed_df.filter(F.col("home") != _NO_HOME)
    n_suffixes = (
        candidates_df.agg(F.sum(F.col("n_windows") + min_bytes)).first()[0] or 0
    )
    n_buckets = frames.choose_bucket_count(
        corpus.sparkSession, n_suffixes, BUCKET_SUFFIXES
    )
    end = (F.col("start") + F.col("n_windows") + (min_bytes - 1)).alias("end")
    candidate_span = F.struct((F.col("home") % n_buckets).alias("bucket"), "start", end)

    def merge_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _merge_bucket(batches, min_bytes)

    merged_df = (
        corpus.join(
            candidates_df.groupBy("id").agg(
                F.collect_list(candidate_span).alias("strings")
            ),
            "id",
        )
        .mapInArrow(_build_shards, "bucket long, preceding binary, strings binary")
        .groupBy("bucket")
        .applyInArrow(merge_bucket, "id long, start long, n_windows long")
    )
    repeats_df = merged_df.unionByName(
        routed_df.filter(F.col("home") == _NO_HOME).drop("home")
    )
    return repeats_df.groupBy("id").agg(F.collect_list(F.struct("start", end)))


def _route_windows(corpus: DataFrame, min_bytes: int) -> DataFrame:
    """Return runs of candidate duplicate windows with their home keys. ``_NO_HOME`` marks confirmed duplicates."""
    spark = corpus.sparkSession
    n_bytes = corpus.agg(F.sum(F.length("text"))).first()[0] or 0
    n_buckets = frames.choose_bucket_count(spark, 3 * n_bytes // min_bytes)
    hot_anchors = spark.sparkContext.broadcast(_find_hot_anchors(corpus, min_bytes))

    def bucket_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashed_runs in frames.coalesce_records(
            _iter_anchored_runs(batches, min_bytes, hot_anchors.value)
        ):
            yield frames.bundle_records(
                hashed_runs["run"].copy(), mix64(hashed_runs["hash"]), n_buckets
            )

    def bucket_by_document(bucket: pa.Table) -> pa.Table:
        routed_runs = _assign_home_ranges(frames.unbundle_records(bucket, _RUN))
        return pa.table(
            frames.bundle_records(routed_runs, mix64(routed_runs["id"]), n_buckets)
        )

    anchored_df = corpus.sortWithinPartitions("id").mapInArrow(
        bucket_by_anchor, frames.BUNDLE_SCHEMA
    )
    routed_df = frames.group_by_bucket(anchored_df, _RUN, n_buckets).applyInArrow(
        bucket_by_document, frames.BUNDLE_SCHEMA
    )
    schema = "id long, start long, n_windows long, home int"
    return frames.group_by_bucket(routed_df, _ROUTED_RUN, n_buckets).applyInArrow(
        _merge_adjacent_runs, schema
    )


def _iter_chunk_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[list[_TextChunk]]:
    """Yield batches of bounded-size text chunks that contain every window exactly once."""
    chunks = (
        _TextChunk(doc_id, start, text[start : start + STRETCH_BYTES + min_bytes - 1])
        for batch in batches
        for doc_id, text in zip(
            batch["id"].to_pylist(), (value.as_py() for value in batch["text"])
        )
        for start in range(0, len(text) - min_bytes + 1, STRETCH_BYTES)
    )
    return batched(chunks, lambda chunk: len(chunk.data), STRETCH_BYTES)


def _find_anchors(
    texts: Texts, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor hash, start position and length of each run of consecutive windows that share an anchor."""
    anchor_width = max(1, min_bytes // 3)
    hashes = window_hashes(texts.data, anchor_width)
    minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    n_covered = 1
    n_candidates = min_bytes - anchor_width + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered += step
    window_ends = texts.offsets[1:] - min_bytes + 1
    is_run_start = changes(minimizers)
    is_run_start[texts.offsets[:-1]] = is_run_start[window_ends[:-1]] = True
    run_starts, sizes = find_runs(is_run_start)
    within_text = run_starts < window_ends[texts.owner(run_starts)]
    run_starts = run_starts[within_text]
    sizes = sizes[within_text]
    return hashes[minimizers[run_starts] % (1 << _POSITION_BITS)], run_starts, sizes


def _find_hot_anchors(corpus: DataFrame, min_bytes: int) -> np.ndarray:
    """Return sorted hashes of anchors that would overload a bucket, estimated by sampling as in range partitioning."""

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_texts = (
            Texts.of([chunk.data for chunk in batch])
            for batch in _iter_chunk_batches(batches, min_bytes)
        )
        for hashes in frames.coalesce_records(
            _find_anchors(texts, min_bytes)[0] for texts in all_texts
        ):
            anchors, counts = np.unique(hashes, return_counts=True)
            yield pa.record_batch({"anchor": anchors.view(np.int64), "n": counts})

    # Always sample texts that are large enough to fill a merge batch on their own.
    sample_df = corpus.filter(
        (F.rand(0) < HOT_ANCHOR_SAMPLE) | (F.length("text") > MAX_MERGED_SUFFIXES)
    )
    counts_df = (
        sample_df.mapInArrow(count_anchors, "anchor long, n long")
        .groupBy("anchor")
        .agg(F.sum("n").alias("n"))
    )
    hot_df = materialize(
        counts_df.filter(F.col("n") >= HOT_ANCHOR_COUNT * HOT_ANCHOR_SAMPLE)
    )
    if hot_df.count() > MAX_HOT_ANCHORS:
        hot_df = hot_df.orderBy(F.desc("n")).limit(MAX_HOT_ANCHORS)
    return np.sort(
        np.asarray(hot_df.select("anchor").toArrow()["anchor"], np.int64).view(
            np.uint64
        )
    )


def _iter_anchored_runs(
    batches: Iterable[pa.RecordBatch], min_bytes: int, hot: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a partition's window runs with their anchor hashes. The input must be sorted by document id.

    Windows with a hot anchor are re-keyed by their own hash. If the task has already seen the same bytes, the window
    is marked as a duplicate and skips the merge, so a very frequent passage is merged only about once per task.
    """
    seen_runs: set[bytes] = set()
    seen_windows: set[bytes] = set()
    for chunks in _iter_chunk_batches(batches, min_bytes):
        ids, chunk_starts, data = zip(*chunks)
        texts = Texts.of(data)
        hashes, run_starts, sizes = _find_anchors(texts, min_bytes)
        is_repeat = np.zeros(len(run_starts), bool)
        if len(hot):
            is_hot = hot.take(np.searchsorted(hot, hashes), mode="clip") == hashes
            is_repeat[is_hot] = _check_and_mark_seen(
                texts.data, run_starts[is_hot], sizes[is_hot] + min_bytes - 1, seen_runs
            )
            needs_split = is_hot & ~is_repeat
            windows = concatenated_ranges(run_starts[needs_split], sizes[needs_split])
            hashes = np.append(
                hashes[~needs_split],
                span_hashes(texts.data, windows, windows + min_bytes),
            )
            is_repeat = np.append(
                is_repeat[~needs_split],
                _check_and_mark_seen(texts.data, windows, min_bytes, seen_windows),
            )
            run_starts = np.append(run_starts[~needs_split], windows)
            sizes = np.append(sizes[~needs_split], np.ones_like(windows))
        chunk_idx = texts.owner(run_starts)
        doc_ids = np.array(ids)[chunk_idx]
        positions = (
            np.array(chunk_starts)[chunk_idx] + run_starts - texts.offsets[chunk_idx]
        )
        hashes = np.where(is_repeat, mix64(doc_ids), hashes)
        runs = frames.make_records(
            _RUN,
            anchor=hashes,
            id=doc_ids,
            start=positions,
            n_windows=sizes,
            repeat=is_repeat,
        )
        yield frames.make_records(_HASHED_RUN, hash=hashes, run=runs)


def _check_and_mark_seen(
    data: bytes, starts: np.ndarray, sizes: np.ndarray | int, seen: set[bytes]
) -> np.ndarray:
    """Add each substring to ``seen`` and return whether it was already present. A full cache is cleared first."""
    if len(seen) > BUCKET_SUFFIXES:
        seen.clear()
    strings = (
        data[start:end]
        for start, end in zip(starts.tolist(), (starts + sizes).tolist())
    )
    return np.fromiter(
        (string in seen or bool(seen.add(string)) for string in strings),
        bool,
        len(starts),
    )


def _assign_home_ranges(found: np.ndarray) -> np.ndarray:
    """Drop runs with a unique anchor and assign the rest to the home of their anchor's earliest occurrence.

    A home is a byte range of that document. More frequent anchors get shorter ranges to bound the load per home.
    Confirmed duplicates pass through with ``_NO_HOME``.
    """
    known_repeats = found.compress(found["repeat"])
    found = found.compress(~found["repeat"])
    order = stable_argsort(found["anchor"])
    counts = find_runs(changes(found["anchor"][order]))[1]
    found = found.take(order[np.repeat(counts > 1, counts)])
    group_starts, counts = find_runs(changes(found["anchor"]))
    first_id = np.minimum.reduceat(found["id"], group_starts)
    starts = np.where(
        found["id"] == np.repeat(first_id, counts),
        found["start"].astype(np.int64),
        1 << 32,
    )
    frequency_shift = np.log2(counts).astype(np.int64) // 4 * 4
    range_idx = (np.minimum.reduceat(starts, group_starts) << frequency_shift) // (
        BUCKET_SUFFIXES // 16
    )
    anchor_homes = (
        mix64(mix64(first_id) + (range_idx << 6 | frequency_shift).view(np.uint64))
        >> 33
    ).view(np.int64)
    runs = np.append(found, known_repeats)
    run_homes = np.append(
        np.repeat(anchor_homes, counts), np.full(len(known_repeats), _NO_HOME)
    )
    return frames.make_records(
        _ROUTED_RUN,
        id=runs["id"],
        start=runs["start"],
        n_windows=runs["n_windows"],
        home=run_homes,
    )


def _merge_adjacent_runs(bucket: pa.Table) -> pa.Table:
    """Merge adjacent runs that have the same document id and home key."""
    runs = frames.unbundle_records(bucket, _ROUTED_RUN)
    runs = runs.take(np.lexsort((runs["start"], runs["id"])))
    starts = runs["start"].astype(np.int64)
    sizes = runs["n_windows"].astype(np.int64)
    cumulative_gaps = starts + sizes - np.cumsum(sizes)
    group_starts = np.flatnonzero(
        changes(runs["id"], runs["home"], cumulative_gaps, starts // STRING_WINDOWS)
    )
    n_windows = np.add.reduceat(sizes, group_starts)
    return pa.table(
        {
            "id": runs["id"][group_starts],
            "start": starts[group_starts],
            "n_windows": n_windows,
            "home": runs["home"][group_starts],
        }
    )


def _build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build one BWT shard per bucket from the candidate strings in each batch of documents."""
    for batch in batches:
        strings = sorted(
            (span["bucket"], doc_id, span["start"], text[span["start"] : span["end"]])
            for doc_id, text, spans in zip(
                *((value.as_py() for value in column) for column in batch.columns)
            )
            for span in spans
        )
        for string_batch in batched(
            strings, lambda string: len(string[-1]) + 1, bwt.MAX_SORTED_SYMBOLS
        ):
            buckets, ids, starts, data = zip(*string_batch)
            bucket_starts, sizes = find_runs(changes(np.array(buckets)))
            shards = bwt.transform(data, sizes)
            heads = np.concatenate([shard.heads for shard in shards])
            metadata = frames.make_records(
                _STRING, id=ids, start=starts, length=list(map(len, data)), head=heads
            )
            yield pa.record_batch(
                {
                    "bucket": np.array(buckets)[bucket_starts],
                    "preceding": [shard.preceding for shard in shards],
                    "strings": [
                        part.tobytes() for part in np.split(metadata, bucket_starts[1:])
                    ],
                }
            )


def _merge_bucket(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge a bucket's BWT shards and yield the runs of duplicate windows.

    Only shards that contain the earliest occurrence of a window need to be carried over to the next merge batch.
    """
    rows = (
        row
        for batch in batches
        for row in zip(batch["preceding"].to_pylist(), batch["strings"].to_pylist())
    )
    active_shards: list[tuple[bytes, np.ndarray]] = []
    for shard_batch in batched(rows, lambda row: len(row[0]), MAX_MERGED_SUFFIXES):
        active_shards += [
            (preceding, np.frombuffer(strings, _STRING))
            for preceding, strings in shard_batch
        ]
        merged = bwt.merge(
            [
                bwt.Shard(preceding, metadata["head"], metadata["length"])
                for preceding, metadata in active_shards
            ],
            min_bytes,
        )
        strings = np.concatenate([metadata for _, metadata in active_shards])
        ids, id_ranks = np.unique(strings["id"], return_inverse=True)
        packed_positions = (id_ranks << 32 | strings["start"]).take(
            merged.string
        ) + merged.position
        interval_starts, sizes = find_runs(merged.common_prefix < min_bytes)
        is_repeat = packed_positions > np.repeat(
            np.minimum.reduceat(packed_positions, interval_starts), sizes
        )

        repeats = np.sort(packed_positions[is_repeat])
        run_starts, n_windows = find_runs(changes(repeats - np.arange(len(repeats))))
        yield pa.record_batch(
            {
                "id": ids[repeats[run_starts] >> 32],
                "start": repeats[run_starts] & 0xFFFFFFFF,
                "n_windows": n_windows,
            }
        )
        n_repeats = np.bincount(merged.string[is_repeat], minlength=len(strings))
        shard_idx = np.repeat(
            np.arange(len(active_shards)),
            [len(metadata) for _, metadata in active_shards],
        )
        active_shards = [
            active_shards[i]
            for i in np.unique(shard_idx[n_repeats <= strings["length"] - min_bytes])
        ]


def _remove_ranges(texts: pa.Array, ranges: pa.Array, text_col: str) -> pa.Array:
    """Remove the byte ranges from each text. Return the merged spans and the remaining content as bytes and text."""
    removed_spans, kept_bytes, kept_texts = [], [], []
    for text, spans in zip((value.as_py() for value in texts), ranges.to_pylist()):
        boundaries = [0]
        for start, end in sorted((span["start"], span["end"]) for span in spans or ()):
            if len(boundaries) > 1 and start <= boundaries[-1]:
                boundaries[-1] = max(boundaries[-1], end)
            else:
                boundaries += [start, end]
        parts = (
            [
                text[start:end]
                for start, end in zip(boundaries[::2], [*boundaries[1::2], None])
            ]
            if spans
            else None
        )
        removed_spans.append(list(zip(boundaries[1::2], boundaries[2::2])))
        kept_bytes.append(parts and b"".join(parts))
        kept_texts.append(
            parts and "".join(part.decode(errors="ignore") for part in parts)
        )
    columns = [
        pa.array(removed_spans, _SPANS),
        pa.array(kept_bytes, pa.binary()),
        pa.array(kept_texts, pa.string()),
    ]
    return pa.StructArray.from_arrays(
        columns, ["removed_spans", "kept_bytes", text_col]
    )
