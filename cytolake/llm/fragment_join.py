"""A set similarity join that finds candidate pairs and their partial overlaps per fragment of the n-gram ordering.

Documents are grouped into bounded blocks. Each block pair is compared once per fragment: one task loads its segments,
finds the document pairs that share an n-gram, and prunes those whose segments alone already differ too much. The task
emits only ``(pair, partial count)`` rows, and the counts are then summed per pair.

A document is assigned to a block pair only if the prefix filter leaves it a candidate match in the other block.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytolake.functions.arrays import flat, lengths
from cytolake.llm.texts import batched, sizes_to_offsets, changes, find_runs
from cytolake.runtime import lookup, materialize

# Approximate limits on the number of documents and n-grams per block.
BLOCK_DOCUMENTS = 256
BLOCK_GRAMS = 1 << 19
# The join on token is salted, with about this many postings per salt value (the ``lane`` column).
LANE_POSTINGS = 4096
GRAMS_PER_PRODUCT = 4096
PAIRS_PER_BATCH = 1 << 16

PARTIAL_COLUMNS = ["first", "second", "total_size", "overlap"]


def assign_blocks(postings: DataFrame, is_probe: Column) -> DataFrame:
    """Add each document's ``block`` and ``probe`` flag to its postings, and materialize the result.

    ``postings`` has ``token, n_postings, id, size, rest, component``, and ``is_probe`` is a per-document aggregate.
    The blocking key is the document's token with the most postings, so similar documents land in few blocks.
    """
    blocking_key = F.max(F.struct("n_postings", "token"))["token"].alias("home")
    docs = materialize(
        postings.groupBy("id").agg(
            blocking_key, F.max("size").alias("size"), is_probe.alias("probe")
        )
    )
    n_blocks = F.expr(
        f"ceil(greatest(count(*) / {BLOCK_DOCUMENTS}, sum(size) / {BLOCK_GRAMS})) AS n_blocks"
    )
    hot_keys = lookup(docs.groupBy("home").agg(n_blocks).filter("n_blocks > 1"))
    block_expr = "xxhash64(home, pmod(xxhash64(id, home), nvl(n_blocks, 1))) AS block"
    doc_blocks = docs.join(hot_keys, "home", "left").selectExpr(
        "id", "probe", block_expr
    )
    return materialize(
        postings.select("token", "n_postings", "id", "size", "rest", "component").join(
            doc_blocks, "id"
        )
    )


def partial_overlaps(
    members: DataFrame, ngram_sets: DataFrame, percent: int
) -> DataFrame:
    """Return ``PARTIAL_COLUMNS`` per fragment for candidate pairs of a probe and a document in another component.

    A pair that meets the threshold has one row for every fragment in which it shares an n-gram.
    """
    assignments = materialize(_assign_block_pairs(members, percent))
    candidates = ngram_sets.join(
        lookup(assignments.select("id").distinct()), "id", "left_semi"
    )
    segments = assignments.join(candidates, "id").select(
        "*", F.posexplode("segments").alias("fragment", "segment")
    )
    doc_struct = F.struct("id", "size", "component", "probe", "block", "segment")
    block_pairs = segments.groupBy("low", "high", "fragment").agg(
        F.collect_list(doc_struct).alias("guests")
    )

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_arrays = itertools.chain.from_iterable(
            _join_block_pairs(batch, percent) for batch in batches
        )
        for pair_batch in batched(
            (pairs for pairs in pair_arrays if len(pairs)), len, PAIRS_PER_BATCH
        ):
            yield pa.record_batch(list(np.concatenate(pair_batch).T), PARTIAL_COLUMNS)

    return block_pairs.mapInArrow(
        join_partition, ", ".join(f"{name} long" for name in PARTIAL_COLUMNS)
    )


def aggregate_overlaps(partials: DataFrame, percent: int) -> DataFrame:
    """Sum partial overlaps and return ``first, second, overlap, union_size`` for pairs meeting the Jaccard threshold."""
    totals = partials.groupBy("first", "second", "total_size").agg(
        F.sum("overlap").alias("overlap")
    )
    pairs = totals.selectExpr(
        "first", "second", "overlap", "total_size - overlap AS union_size"
    )
    return pairs.filter(f"100 * overlap >= {percent} * union_size")


def _assign_block_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Assign each document to the block pairs (``low``, ``high``) in which it must be compared.

    Prefix filtering: similar sets share a token early enough that the rest of each set can reach the required overlap.
    A block's documents are summarized per token by their most optimistic bounds, so no document pairs are enumerated.
    """
    block_stats = members.groupBy("token", "n_postings", "block", "probe").agg(
        F.expr("min(size) AS size"),
        F.expr("max(rest) AS rest"),
        F.expr(
            "if(min(component) = max(component), min(component), NULL) AS component"
        ),
    )
    block_stats = materialize(block_stats)
    n_salts = f"ceil(n_postings / {LANE_POSTINGS})"
    salt = f"pmod(block, {n_salts}) AS lane"
    all_salts = f"explode(sequence(0L, {n_salts} - 1)) AS lane"

    def match_blocks(docs: DataFrame, blocks: DataFrame) -> DataFrame:
        joined = (
            docs.alias("a")
            .join(blocks.alias("b"), ["token", "lane"])
            .filter("NOT a.component <=> b.component")
        )
        candidates = joined.filter(
            f"{100 + percent} * least(a.rest, b.rest) >= {percent} * (a.size + b.size)"
        )
        pair_exprs = (
            "least(a.block, b.block) AS low",
            "greatest(a.block, b.block) AS high",
        )
        return candidates.selectExpr(
            "id", "a.component", "a.probe", "a.block", *pair_exprs
        )

    to_probes = match_blocks(
        members.selectExpr("*", salt),
        block_stats.filter("probe").selectExpr("*", all_salts),
    )
    to_non_probes = match_blocks(
        members.filter("probe").selectExpr("*", all_salts),
        block_stats.filter("NOT probe").selectExpr("*", salt),
    )
    return to_probes.union(to_non_probes).distinct()


def _join_block_pairs(
    block_pairs: pa.RecordBatch, percent: int
) -> Iterator[np.ndarray]:
    """Yield the candidate document pairs of each block pair and fragment as rows of ``PARTIAL_COLUMNS``."""
    docs = block_pairs["guests"].flatten()
    names = ("id", "size", "component", "probe", "block")
    ids, sizes, components, is_probe, blocks = (
        np.asarray(docs.field(name)) for name in names
    )
    ngrams = flat(docs.field("segment"))
    counts = lengths(docs.field("segment"))
    ngram_offsets = sizes_to_offsets(counts)
    remaining_sizes = sizes - counts
    is_self_join = np.asarray(block_pairs["low"]) == np.asarray(block_pairs["high"])

    for (start, end), self_join in zip(
        itertools.pairwise(sizes_to_offsets(lengths(block_pairs["guests"]))),
        is_self_join,
    ):
        probes = np.flatnonzero(is_probe[start:end])
        overlaps = _count_shared_ngrams(
            ngrams[ngram_offsets[start] : ngram_offsets[end]], counts[start:end], probes
        )
        row, column = np.nonzero(overlaps)
        a = start + probes[row]
        b = start + column
        overlap = overlaps[row, column]
        is_candidate = (
            (self_join | (blocks[a] != blocks[b]))
            & (components[a] != components[b])
            & (~is_probe[b] | (a < b))
        )
        max_overlap = overlap + np.minimum(remaining_sizes[a], remaining_sizes[b])
        total_size = sizes[a] + sizes[b]
        pairs = np.column_stack(
            [
                np.minimum(ids[a], ids[b]),
                np.maximum(ids[a], ids[b]),
                total_size,
                overlap,
            ]
        )
        yield pairs[
            is_candidate & ((100 + percent) * max_overlap >= percent * total_size)
        ]


def _count_shared_ngrams(
    ngrams: np.ndarray, counts: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Count the n-grams that each probe's segment shares with every segment by multiplying incidence matrices."""
    order = np.argsort(ngrams)
    _, doc_freqs = find_runs(changes(ngrams[order]))
    doc_indices = np.repeat(np.arange(len(counts)), counts)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    overlaps = np.zeros((len(probes), len(counts)), np.int64)
    while len(doc_freqs):
        columns = np.repeat(
            np.arange(min(len(doc_freqs), GRAMS_PER_PRODUCT)),
            doc_freqs[:GRAMS_PER_PRODUCT],
        )
        incidence = np.zeros((len(counts), columns[-1] + 1), np.float32)
        incidence[doc_indices[: len(columns)], columns] = 1
        overlaps += (incidence[probes] @ incidence.T).astype(np.int64)
        doc_indices = doc_indices[len(columns) :]
        doc_freqs = doc_freqs[GRAMS_PER_PRODUCT:]
    return overlaps
