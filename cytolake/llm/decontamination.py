"""Detect benchmark contamination in documents by matching word n-grams. The corpus is never shuffled."""

from __future__ import annotations

import functools
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.functions.arrays import concatenated_ranges, to_lists
from cytolake.llm import frames, wu_manber
from cytolake.llm.texts import Texts, sizes_to_offsets
from cytolake.operators.ranking import add_running_totals
from cytolake.runtime import lookup, materialize

# Benchmark bytes per pass over the corpus, exceeded by at most one item. This bounds the broadcast size.
MAX_PASS_BYTES = 8 << 20
HITS = ("hit_offsets", "item_ids")
WORD_BYTES = (string.digits + string.ascii_letters).encode() + bytes(range(0x80, 0x100))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Add or replace the columns ``n_words``, ``hit_offsets``, ``item_ids`` and ``contaminated``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is ``window_words``
    consecutive words of a benchmark item, or the whole item if it is shorter. ``hit_offsets`` holds the byte offset of
    every document word within a matched window; ``item_ids`` holds the matched items' ids as sorted strings.

    Null or empty text has no words, in either table. Document rows are checked independently. Duplicate item ids are
    listed once; an item with a null id still matches but is not listed. Texts are never truncated, and a task needs
    several times a text's size in memory. An empty benchmark matches nothing, and an empty ``docs`` gives
    empty output.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    first_batch, *remaining_batches = _split_benchmark(
        benchmark.select(
            F.col(item_id_col).cast("string"), frames.utf8_bytes(item_text_col)
        )
    )
    result = _search_documents(docs, first_batch, window_words, text_col)
    if remaining_batches:
        key_col = frames.temp_column_name()
        hits_col = frames.temp_column_name()
        hits = lookup(
            _find_hits_by_text(
                docs.select(frames.utf8_bytes(text_col).alias("text")),
                remaining_batches,
                window_words,
            )
        )
        joined = result.join(
            hits.toDF(key_col, hits_col),
            F.sha2(frames.utf8_bytes(text_col), 256) == F.col(key_col),
            "left",
        )
        merged = {
            name: F.coalesce(
                F.sort_array(F.array_union(name, f"{hits_col}.{name}")), name
            )
            for name in HITS
        }
        result = joined.withColumns(merged).drop(key_col, hits_col)
    return result.withColumn("contaminated", F.size("hit_offsets") > 0)


def _find_hits_by_text(
    texts: DataFrame, batches: list[DataFrame], window_words: int
) -> DataFrame:
    """Return the digest and ``HITS`` of each text that matches a benchmark batch. Nothing else is materialized."""
    matches = (
        _search_documents(texts, items, window_words, "text").filter(
            "size(hit_offsets) > 0"
        )
        for items in batches
    )
    batch_hits = [
        materialize(hits.select(F.sha2("text", 256).alias("digest"), *HITS).distinct())
        for hits in matches
    ]
    merged = [F.flatten(F.collect_list(name)).alias(name) for name in HITS]
    return (
        functools.reduce(DataFrame.union, batch_hits)
        .groupBy("digest")
        .agg(F.struct(*merged).alias("hits"))
    )


def _split_benchmark(benchmark: DataFrame) -> list[DataFrame]:
    """Deduplicate the benchmark items and split them into batches of about ``MAX_PASS_BYTES``."""
    items = benchmark.toDF("id", "text").distinct()
    size = F.length("text") + F.coalesce(F.octet_length("id"), F.lit(0)) + 1
    n_passes = -(-(items.agg(F.sum(size)).first()[0] or 1) // MAX_PASS_BYTES)
    if n_passes == 1:
        return [items]
    keyed = items.withColumns({"all": F.lit(0), "item": F.struct("id", "text")})
    totals = add_running_totals(keyed, ["all"], "item", {"bytes": size})
    assigned = materialize(
        totals.select(
            "id", "text", F.ceil(F.col("bytes_through") / MAX_PASS_BYTES).alias("part")
        )
    )
    return [assigned.filter(F.col("part") == part + 1) for part in range(n_passes)]


def _tokenize_words(texts: Texts) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the words of all texts, each word's byte offset, and the word index boundaries of the texts."""
    is_word_byte = texts.among(WORD_BYTES)
    starts, ends = texts.spans(is_word_byte)
    word_bytes = np.frombuffer(texts.data.lower(), np.uint8)[is_word_byte]
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(ends - starts)),
        pa.py_buffer(word_bytes),
    ]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return words, starts, np.searchsorted(starts, texts.offsets)


def _compile_benchmark(
    items: pa.Table, window_words: int
) -> tuple[pa.Array, pa.Array, list[tuple]]:
    """Build the vocabulary, sorted item ids and a pattern table per window length, as plain values to broadcast.

    Each length is compiled separately because one short pattern would limit the Wu-Manber shifts for all patterns.
    Each table includes an inverted index: the item id indices grouped by pattern, and each group's offset.
    """
    words, _, bounds = _tokenize_words(Texts.of(items["text"].to_pylist()))
    encoded = words.dictionary_encode()
    counts = np.diff(bounds)
    ids = items["id"].drop_null().unique().sort()
    id_indices = np.asarray(pc.index_in(items["id"], ids).fill_null(-1), np.int64)
    lengths = np.minimum(counts, window_words)
    tables = []
    for length in np.unique(lengths[lengths > 0]):
        item_rows = np.flatnonzero(lengths == length)
        n_windows = counts[item_rows] - length + 1
        all_windows = np.lib.stride_tricks.sliding_window_view(
            np.asarray(encoded.indices), length
        )
        windows = all_windows[concatenated_ranges(bounds[item_rows], n_windows)]
        unique_windows, pattern_idx = np.unique(windows, axis=0, return_inverse=True)
        item_idx = np.repeat(id_indices[item_rows], n_windows)
        pattern_idx, item_idx = _distinct_pairs(
            pattern_idx[item_idx >= 0], item_idx[item_idx >= 0]
        )
        item_bounds = np.searchsorted(pattern_idx, np.arange(len(unique_windows) + 1))
        tables.append(
            (tuple(wu_manber.compile_patterns(unique_windows)), item_idx, item_bounds)
        )
    return encoded.dictionary, ids, tables


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.unique(left << 32 | right)
    return packed >> 32, packed & 0xFFFFFFFF


def _search_documents(
    docs: DataFrame, items: DataFrame, window_words: int, text_col: str
) -> DataFrame:
    compiled = docs.sparkSession.sparkContext.broadcast(
        _compile_benchmark(items.toArrow(), window_words)
    )

    def find_matches(texts: Texts) -> list:
        vocabulary, ids, tables = compiled.value
        words, offsets, bounds = _tokenize_words(texts)
        word_ids = np.asarray(pc.index_in(words, vocabulary).fill_null(-1))
        is_hit = np.zeros(len(word_ids), bool)
        hit_docs, hit_items = [bounds[:0]], [bounds[:0]]
        for fields, postings, posting_bounds in tables:
            patterns = wu_manber.Patterns(*fields)
            starts, pattern_idx = wu_manber.search(patterns, word_ids, bounds)
            for position in range(patterns.words.shape[1]):
                is_hit[starts + position] = True
            doc_idx, pattern_idx = _distinct_pairs(
                texts.owner(offsets[starts]), pattern_idx
            )
            counts = posting_bounds[pattern_idx + 1] - posting_bounds[pattern_idx]
            hit_docs.append(np.repeat(doc_idx, counts))
            hit_items.append(
                postings[concatenated_ranges(posting_bounds[pattern_idx], counts)]
            )

        doc_idx, item_idx = _distinct_pairs(
            np.concatenate(hit_docs), np.concatenate(hit_items)
        )
        item_bounds = np.searchsorted(doc_idx, np.arange(len(bounds))).astype(np.int32)
        hits = offsets[is_hit]
        hit_offsets = to_lists(
            hits - texts.offsets[texts.owner(hits)],
            np.diff(np.searchsorted(hits, texts.offsets)),
        )
        return [
            np.diff(bounds),
            hit_offsets,
            pa.ListArray.from_arrays(item_bounds, ids.take(item_idx)),
        ]

    schema = "n_words long, hit_offsets array<long>, item_ids array<string>"
    return frames.with_text_metrics(docs, text_col, find_matches, schema)
