import itertools
import math

import numpy as np
import pytest

from cytolake.llm import nearest, queries
from cytolake.llm.frames import read_table
from cytolake.llm.prefix_forest import PrefixForest

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def test_default_forest_has_high_recall_with_few_candidates_on_full_shard():
    settings = nearest.ForestSettings()
    vectors = np.random.default_rng(0).normal(size=(settings.shard_rows + 100, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    query_vectors = vectors[:100]
    shard = vectors[100:]
    candidates = list(settings.find(shard, query_vectors, 5))
    assert max(map(len, candidates)) < 0.05 * len(shard)
    scored = PrefixForest(shard, settings.n_trees, settings.seed).candidates(
        query_vectors, 6, settings.max_miss
    )
    assert np.mean([len(indices) for indices, _ in scored]) < 0.4 * len(shard)
    ground_truth = np.argsort(-query_vectors @ shard.T, axis=1)[:, :5]
    assert (
        np.mean(
            [
                np.isin(expected, actual).mean()
                for expected, actual in zip(ground_truth, candidates)
            ]
        )
        > 0.95
    )


def test_scored_fraction_decreases_as_more_vectors_are_searched():
    rng = np.random.default_rng(0)
    scored_fractions = []
    vectors = rng.normal(size=(64_050, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    query_vectors, shard, searched_vectors = np.split(vectors, [50, 2050])
    forest = PrefixForest(shard, 512, seed=0)
    for n_searched in (2000, 16_000, 62_000):
        thresholds = np.sort(query_vectors @ searched_vectors[:n_searched].T)[:, -5]
        scored = [
            indices
            for indices, _ in forest.candidates(query_vectors, 5, 0.02, thresholds)
        ]
        scored_fractions.append(
            np.mean([len(indices) for indices in scored]) / len(shard)
        )
        hits = [
            np.isin(np.flatnonzero(mask), indices)
            for mask, indices in zip(
                query_vectors @ shard.T > thresholds[:, None], scored
            )
        ]
        assert np.concatenate(hits).mean() >= 0.9
    assert all(
        current < 0.9 * previous
        for previous, current in itertools.pairwise(scored_fractions)
    )


def test_recall_across_search_rounds_with_one_third_near_duplicates(table):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 64))
    vectors[::3] = vectors[0] + 1e-3 * rng.normal(size=(1000, 64))
    vectors_df = table(VECTORS_SCHEMA, *enumerate(vectors.tolist()))
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    neighbors = nearest.nearest_neighbors(
        vectors_df, queries_df, 5, nearest.ForestSettings(n_trees=128, shard_rows=512)
    )
    assert (
        neighbors.count() == 300
        and nearest.compute_recall(neighbors, vectors_df, queries_df, 5) >= 0.95
    )


@pytest.mark.parametrize("noise", [1e-4, 1e-2, 1e-1])
def test_single_shard_recall_with_one_third_near_duplicates(noise):
    settings = nearest.ForestSettings()
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(settings.shard_rows, 64))
    vectors[::3] = vectors[0] + noise * rng.normal(size=vectors[::3].shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ground_truth = np.argsort(-vectors[:150] @ vectors.T, axis=1)[:, 1:6]
    recalls = [
        np.isin(expected, actual).mean()
        for expected, actual in zip(
            ground_truth, settings.find(vectors, vectors[:150], 5)
        )
    ]
    assert np.mean(recalls[::3]) == 1 and np.mean(recalls) > 0.99


def test_vectors_differing_only_in_magnitude_all_reach_final_scoring():
    vectors = np.arange(1, 2001)[:, None] * np.random.default_rng(0).normal(size=64)
    (candidates,) = nearest.ForestSettings().find(vectors, vectors[:1], 5)
    assert len(candidates) == len(vectors)


def test_handles_ties_duplicates_and_invalid_vectors_across_shards_and_blocks(table):
    duplicates = [(vec_id, [3.0, 4.0]) for vec_id in range(10, 200)]
    invalid = [
        (0, None),
        (1, []),
        (2, [0.0, 0.0]),
        (3, [3.0, None]),
        (4, [math.nan, 1.0]),
        (5, [math.inf, 1.0]),
    ]
    edge_cases = [
        (None, [3.0, 4.0]),
        (6, [1e300, 0.0]),
        (7, [1.0, 0.0]),
        (7, [1.0, 0.0]),
        (7, [-1.0, 0.0]),
    ]
    edge_cases += [(8, [1.0, 1.0, 1.0]), (9, [-2.0, -2.0, -2.0])]
    vectors_df = table(
        f"{VECTORS_SCHEMA}, task int",
        *[(*row, 0) for row in duplicates + invalid + edge_cases],
    )
    settings = nearest.ForestSettings(n_trees=8, shard_rows=64, block_queries=4)
    neighbors = (
        nearest.nearest_neighbors(
            vectors_df, vectors_df.filter("vec_id < 12"), 2, settings
        )
        .sort("query_id", "rank")
        .collect()
    )
    assert [(row.query_id, row.vec_id) for row in neighbors] == [
        *[(6, 7), (6, 10), (7, 6), (7, 10), (8, 9), (9, 8)],
        *[(10, 11), (10, 12), (11, 10), (11, 12)],
    ]
    assert [row.score for row in neighbors] == pytest.approx(
        [1, 0.6, 1, 0.6, -1, -1, 1, 1, 1, 1]
    )


def test_empty_tables(table):
    single_row_df = table(VECTORS_SCHEMA, (1, [1.0]))
    assert (
        nearest.nearest_neighbors(table(VECTORS_SCHEMA), single_row_df, 3).collect()
        == []
    )
    assert (
        nearest.nearest_neighbors(single_row_df, table(VECTORS_SCHEMA), 3).collect()
        == []
    )


def test_query_has_exact_scores_and_high_recall(spark, medium_study):
    vectors_df = read_table(spark, medium_study, "embeddings")
    unit_vectors = {
        row.vec_id: np.array(row.embedding) / np.linalg.norm(row.embedding)
        for row in vectors_df.collect()
    }
    result = queries.nearest_embeddings(spark, medium_study)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    scores = {(row.query_id, row.vec_id): row.score for row in result.collect()}
    assert scores == pytest.approx(
        {pair: unit_vectors[pair[0]] @ unit_vectors[pair[1]] for pair in scores},
        abs=1e-14,
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id in unit_vectors
        if query_id % 50 == 0
        for vec_id in sorted(
            unit_vectors.keys() - {query_id},
            key=lambda vec_id: (-unit_vectors[query_id] @ unit_vectors[vec_id], vec_id),
        )[:5]
    }
    assert len(scores) == len(ground_truth)
    recall = nearest.compute_recall(
        result, vectors_df, vectors_df.filter("vec_id % 50 = 0"), 5
    )
    assert recall == len(ground_truth & scores.keys()) / len(ground_truth) >= 0.9
