"""Approximate nearest neighbor search by cosine similarity using hash-prefix forests.

Vectors are hash-partitioned by id into shards of bounded size, and queries into blocks, so duplicate vectors
cannot cause skew. Each task builds a forest over one shard, searches it for one block of queries, and emits only the
top ``k`` rows per query. Scores are exact; only candidate selection is approximate.

Shards are searched in rounds of increasing size. Each query's current ``k``-th best score is a lower bound in the
next round, limiting how far up the trees it searches. The fraction of rows scored therefore falls as the table grows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cytolake.functions.arrays import concatenated_ranges, to_lists, to_matrix
from cytolake.llm import frames
from cytolake.llm.prefix_forest import PrefixForest
from cytolake.llm.texts import sizes_to_offsets
from cytolake.runtime import create_local_dataframe, materialize, spread

# The cumulative number of shards searched grows by this factor each round.
WAVE_GROWTH_FACTOR = 4

SearchFunction = Callable[
    [np.ndarray, np.ndarray, int, np.ndarray], Iterable[np.ndarray]
]


@dataclass(frozen=True)
class ForestSettings:
    """Settings for the prefix forest search.

    ``max_miss`` is the approximate probability of missing a query's ``k``-th nearest neighbor; closer neighbors are
    missed less often. More trees meet that target with longer prefixes, so fewer rows are scored.
    """

    n_trees: int = 512
    max_miss: float = 0.02
    shard_rows: int = 1 << 14
    block_queries: int = 1 << 14
    seed: int = 0

    def find(
        self,
        vectors: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray | None = None,
    ) -> Iterable[np.ndarray]:
        """Yield the indices of each query's top ``k`` candidates, plus one to allow for a self-match, and any ties."""
        forest = PrefixForest(vectors, self.n_trees, self.seed)
        # Matrix multiplication rounds differently from the final scoring, so treat cosines this close as ties.
        tolerance = 8 * (vectors.shape[1] + 2) * np.finfo(vectors.dtype).eps
        for indices, cosines in forest.candidates(
            queries, k + 1, self.max_miss, min_scores
        ):
            yield indices[
                cosines >= np.sort(cosines)[-(k + 1) :].min(initial=1) - tolerance
            ]


def nearest_neighbors(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbors: ``query_id``, 1-based ``rank``, id and cosine ``score``.

    The whole corpus is indexed. A query never matches its own id, and ties are broken by the smaller id. Rows are
    skipped if their id is null, or their vector is null, empty, all zeros or contains a null or non-finite value.
    Only vectors of the same dimension are compared. Rows are deduplicated by id, keeping the vector that sorts last.
    Other columns are ignored. The result is empty if either input is empty.
    """
    neighbors = _search(
        _prepare_vectors(corpus, id_col, vector_col),
        _prepare_vectors(queries, id_col, vector_col),
        k,
        settings,
        settings.find,
    )
    return neighbors.withColumnRenamed("id", id_col)


def compute_recall(
    neighbors: DataFrame,
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> float:
    """Return the recall@k of ``neighbors`` against a brute-force search, or 1.0 if there are no true neighbors."""

    def select_all_candidates(
        vectors: np.ndarray, query_block: np.ndarray, *_
    ) -> Iterable[np.ndarray]:
        return repeat(np.arange(len(vectors)), len(query_block))

    corpus, queries = (
        _prepare_vectors(df, id_col, vector_col) for df in (corpus, queries)
    )
    ground_truth = _search(corpus, queries, k, ForestSettings(), select_all_candidates)
    hits = neighbors.select(
        "query_id", F.col(id_col).alias("id"), F.lit(1).alias("hit")
    )
    n_true, n_hit = (
        ground_truth.join(hits, ["query_id", "id"], "left")
        .agg(F.count("*"), F.count("hit"))
        .first()
    )
    return n_hit / n_true if n_true else 1.0


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    vectors = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    valid_vectors = vectors.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return frames.deduplicate_by_id(materialize(valid_vectors), "id", F.col("vector"))


def _search(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings,
    search_fn: SearchFunction,
) -> DataFrame:
    if k < 1:
        raise ValueError("k must be positive")
    n_shards = corpus.count() // settings.shard_rows + 1
    n_blocks = queries.count() // settings.block_queries + 1

    def replicate_to_tasks(
        df: DataFrame, is_query: bool, task_ids: Column
    ) -> DataFrame:
        return df.select(
            "*", F.lit(is_query).alias("is_query"), F.explode(task_ids).alias("task")
        )

    shard, block = (
        F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
        for count in (n_shards, n_blocks)
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
        .alias("rank")
    )
    top_k = create_local_dataframe(
        corpus.sparkSession, [], "query_id long, rank int, id long, score double"
    )
    start, end = 0, 1
    while start < n_shards:
        min_scores = top_k.filter(F.col("rank") == k).selectExpr(
            "query_id AS id", "score AS floor"
        )
        first_task = (shard - start) * n_blocks
        n_tasks = (end - start) * n_blocks
        current_shards = corpus.filter(shard.between(start, end - 1))
        task_vectors = replicate_to_tasks(
            current_shards, False, F.sequence(first_task, first_task + (n_blocks - 1))
        )
        task_queries = replicate_to_tasks(
            queries.join(min_scores, "id", "left"),
            True,
            F.sequence(block, F.lit(n_tasks - 1), F.lit(n_blocks)),
        )
        task_inputs = task_vectors.unionByName(
            task_queries, allowMissingColumns=True
        ).fillna({"floor": -1.0})
        shard_results = (
            spread(
                task_inputs.withColumn("dimension", F.size("vector")), "task", n_tasks
            )
            .groupBy("task", "dimension")
            .applyInArrow(
                lambda table: _search_shard(table, k, search_fn),
                "query_id long, id array<long>, score array<double>",
            )
            .select("query_id", F.inline(F.arrays_zip("id", "score")))
        )
        ranked = shard_results.union(top_k.drop("rank")).select(
            "query_id", rank, "id", "score"
        )
        top_k = materialize(ranked.filter(F.col("rank") <= k))
        start = end
        end = min(end * WAVE_GROWTH_FACTOR, n_shards)
    return top_k


def _search_shard(table: pa.Table, k: int, search_fn: SearchFunction) -> pa.Table:
    """Return each query's top ``k`` rows in a shard. Duplicate vectors are indexed once, then expanded to their ids."""
    table = table.sort_by("id")
    ids = np.asarray(table["id"])
    is_query = np.asarray(table["is_query"])
    vectors = to_matrix(table["vector"]).astype(np.float64)
    # Scale by a power of two to prevent overflow when squaring. This leaves the cosines unchanged.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    unique_vectors, inverse, n_copies = np.unique(
        vectors[~is_query], axis=0, return_inverse=True, return_counts=True
    )
    grouped_ids = ids[~is_query][np.argsort(inverse, kind="stable")]
    group_offsets = sizes_to_offsets(n_copies)
    norms = np.sqrt((unique_vectors * unique_vectors).sum(axis=1))

    top_ids, top_scores = [ids[:0]], [norms[:0]]
    min_scores = np.asarray(table["floor"])[is_query]
    all_candidates = (
        search_fn(unique_vectors, vectors[is_query], k, min_scores)
        if len(unique_vectors) and is_query.any()
        else ()
    )
    for query_id, query, candidates in zip(
        ids[is_query], vectors[is_query], all_candidates
    ):
        scores = (unique_vectors[candidates] * query).sum(axis=1) / (
            norms[candidates] * np.sqrt((query * query).sum())
        )
        counts = np.minimum(n_copies[candidates], k + 1)
        candidate_ids = grouped_ids[
            concatenated_ranges(group_offsets[candidates], counts)
        ]
        scores = np.repeat(scores, counts)
        order = np.lexsort((candidate_ids, -scores))
        top_indices = order[candidate_ids[order] != query_id][:k]
        top_ids.append(candidate_ids[top_indices])
        top_scores.append(scores[top_indices])
    sizes = np.array([len(neighbor_ids) for neighbor_ids in top_ids[1:]], np.int64)
    return pa.table(
        {
            "query_id": ids[is_query][: len(sizes)],
            "id": to_lists(np.concatenate(top_ids), sizes),
            "score": to_lists(np.concatenate(top_scores), sizes),
        }
    )
