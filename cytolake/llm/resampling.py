"""Importance resampling of a corpus towards a target distribution (Xie et al., 2023).

Word n-grams are hashed into buckets with CRC-32. Each bucket gets the log ratio of its target and corpus probabilities,
and a document's weight is the mean log ratio of its features. Gumbel top-k sampling then selects documents without
replacement. Log ratios, weights and scores are fixed-point integers (thousandths), so summation order has no effect.

Texts are scanned twice on the map side, to count features and to compute weights. Only bucket counts and narrow rows
are shuffled.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytolake.functions.arrays import concatenated_ranges
from cytolake.llm import frames
from cytolake.llm.prefix_crc import PrefixCrcs, CrcShiftTables
from cytolake.llm.texts import Texts, sizes_to_offsets, text_batches
from cytolake.operators.partial_sums import sum_over_partitions
from cytolake.operators.ranking import add_running_totals
from cytolake.runtime import (
    collect_bounded,
    lookup,
    materialize,
    materialize_with_cleanup,
)

# The log ratios are sent to every task, at four bytes per bucket.
MAX_BUCKETS = 1 << 22
UNITS = 1000
# Counts fit in 64 bits, so log ratios lie between -45 and 45. The noise lies between -4 and 23.
MAX_DISTINCT_SCORES = 120 * UNITS

_WORD_BYTES = (string.digits + string.ascii_letters).encode() + bytes(
    range(0x80, 0x100)
)
_NORMAL_BYTES = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class HashedFeatures:
    """Feature hasher that buckets space-joined n-grams of 1 to ``max_words`` words by their CRC-32."""

    max_words: int = 2
    n_buckets: int = 10_000

    def __post_init__(self):
        if self.max_words < 1 or not 0 < self.n_buckets <= MAX_BUCKETS:
            raise ValueError(
                f"max_words must be positive, and n_buckets between 1 and {MAX_BUCKETS}"
            )

    def buckets(
        self, texts: Texts, shift_tables: CrcShiftTables
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n from 1 to ``max_words``, yield the buckets of all n-grams and the n-gram count per text.

        Separators are collapsed to one space, making each n-gram a substring that needs no copying or rescanning.
        """
        normalized = np.frombuffer(texts.data.translate(_NORMAL_BYTES), np.uint8)
        keep_mask = normalized != ord(" ")
        starts, ends = texts.spans(keep_mask)
        word_offsets = np.searchsorted(starts, texts.offsets)
        sizes = ends - starts
        has_trailing_space = np.append(starts[1:] > ends[:-1], False)[: len(starts)]
        keep_mask[ends[has_trailing_space]] = True
        starts = sizes_to_offsets(sizes + has_trailing_space)[:-1]
        ends = starts + sizes

        crcs = PrefixCrcs(normalized[keep_mask], shift_tables)
        start_crcs = crcs.prefixes(starts)
        end_crcs = crcs.prefixes(ends)
        for n_extra_words in range(self.max_words):
            counts = np.maximum(np.diff(word_offsets) - n_extra_words, 0)
            first = concatenated_ranges(word_offsets[:-1], counts)
            last = first + n_extra_words
            yield crcs.between(
                start_crcs[first], end_crcs[last], ends[last] - starts[first]
            ) % self.n_buckets, counts


def count_bucket_features(
    rows: DataFrame, features: HashedFeatures = HashedFeatures(), text_col: str = "text"
) -> np.ndarray:
    """Count feature occurrences per bucket across all texts, including duplicates. Each task emits one count array."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        shift_tables = CrcShiftTables()
        counts = np.zeros(features.n_buckets)
        for batch in batches:
            for _, texts in text_batches(batch["text"]):
                for buckets, _ in features.buckets(texts, shift_tables):
                    counts += np.bincount(buckets, minlength=features.n_buckets)
        return counts

    texts_df = rows.select(frames.utf8_bytes(text_col).alias("text"))
    return sum_over_partitions(texts_df, count_partition, features.n_buckets).astype(
        np.int64
    )


def bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's log ratio of target to corpus probability, with add-one smoothing."""
    corpus = corpus_counts + 1.0
    target = target_counts + 1.0
    ratios = target * corpus.sum() / (corpus * target.sum())
    return np.array([math.floor(UNITS * math.log(ratio)) for ratio in ratios], np.int32)


def with_importance_weights(
    docs: DataFrame,
    log_ratios: np.ndarray,
    features: HashedFeatures = HashedFeatures(),
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``n_words``, ``n_features`` and ``weight`` (the mean log ratio, rounded down)."""
    if len(log_ratios) != features.n_buckets:
        raise ValueError(
            f"There are {len(log_ratios)} gains for {features.n_buckets} buckets"
        )
    shift_tables = CrcShiftTables()

    def compute_metrics(texts: Texts) -> list:
        ngram_counts, totals = [], 0
        for buckets, counts in features.buckets(texts, shift_tables):
            ngram_counts.append(counts)
            totals += np.diff(
                sizes_to_offsets(log_ratios.take(buckets))[sizes_to_offsets(counts)]
            )
        return [
            ngram_counts[0],
            sum(ngram_counts),
            totals // np.maximum(sum(ngram_counts), 1),
        ]

    return frames.with_text_metrics(
        docs, text_col, compute_metrics, "n_words long, n_features long, weight long"
    )


def rank_by_importance(
    docs: DataFrame,
    target: DataFrame,
    percent: int,
    min_words: int = 20,
    seed: int = 0,
    features: HashedFeatures = HashedFeatures(),
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_words``, ``n_features``, ``weight``, ``score`` and, if sampled, 1-based ``rank``.

    Samples the top ``percent`` percent (rounded down) by score of the documents with at least ``min_words`` words,
    breaking ties by smallest id. The noise depends only on ``seed`` and the id.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Texts are never truncated.
    Null texts and texts without words, in either table, have no features and a weight of 0. An empty target is
    treated as a uniform distribution, and empty ``docs`` produces no rows. Duplicate rows are counted and ranked
    separately. A null id gets the same noise as an empty id and sorts first in ties. Other columns are ignored.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")
    corpus = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    log_ratios = bucket_log_ratios(
        count_bucket_features(corpus, features),
        count_bucket_features(target, features, target_text_col),
    )

    def score_and_rank() -> DataFrame:
        weighted_df = with_importance_weights(corpus, log_ratios, features).drop("text")
        scored_df = weighted_df.withColumn(
            "score", F.col("weight") + _gumbel_noise(F.col("id"), seed)
        )
        materialized_df = materialize(
            scored_df.withColumn("serial", F.monotonically_increasing_id())
        )
        is_eligible = F.col("n_words") >= min_words
        n_sampled, score_cutoff = _find_score_cutoff(
            materialized_df.filter(is_eligible), percent
        )

        is_candidate = is_eligible & (F.col("score") >= score_cutoff)
        candidates_df = materialized_df.filter(is_candidate).selectExpr(
            "*", "0 AS pool", "struct(-score AS negated, id, serial) AS order"
        )
        numbered_df = add_running_totals(
            candidates_df, ["pool"], "order", {"rows": F.lit(1)}
        )
        ranked_df = numbered_df.selectExpr(
            *scored_df.columns,
            f"if(rows_through <= {n_sampled}, rows_through, NULL) AS rank",
        )
        return ranked_df.unionByName(
            materialized_df.filter(~is_candidate).drop("serial"),
            allowMissingColumns=True,
        )

    return materialize_with_cleanup(
        docs.sparkSession, score_and_rank
    ).withColumnRenamed("id", id_col)


def select_sampled_documents(
    docs: DataFrame, ranks: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Filter ``docs`` to the ids sampled by ``rank_by_importance``, keeping all columns."""
    key_col = frames.temp_column_name()
    sampled_ids_df = lookup(
        ranks.filter("rank IS NOT NULL").select(F.col(id_col).alias(key_col)).distinct()
    )
    return docs.join(
        sampled_ids_df, F.col(id_col).eqNullSafe(F.col(key_col)), "left_semi"
    )


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return F.floor(-UNITS * F.ln(-F.ln(uniform)))


def _find_score_cutoff(eligible_df: DataFrame, percent: int) -> tuple[int, int]:
    """Return the sample size and score cutoff. Only rows at or above the cutoff need to be sorted."""
    histogram = collect_bounded(
        eligible_df.groupBy("score").count(), MAX_DISTINCT_SCORES, "distinct scores"
    )
    histogram = histogram.sort_by([("score", "descending")])
    cumulative_counts = np.cumsum(histogram["count"].to_numpy())
    if not len(cumulative_counts):
        return 0, 0
    n_sampled = percent * int(cumulative_counts[-1]) // 100
    return (
        n_sampled,
        histogram["score"][int(np.searchsorted(cumulative_counts, n_sampled))].as_py(),
    )
