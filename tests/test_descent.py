import numpy as np
import pytest

from cytolake.operators import descent, tiling
from cytolake.operators.local_joins import NeighborLists
from tests import brute_force
from tests.made_up import make_points_df, blobs


def recall(neighbors_df, vectors, k):
    """Validate the neighbor lists and return the fraction of neighbors within the true ``k``-th nearest distance."""
    rows = neighbors_df.sort("id").toPandas()
    neighbor_indices = np.searchsorted(rows.id, np.stack(rows.neighbors))
    distances = np.stack(rows.distances)
    true_distances = brute_force.nearest(vectors, k)[1]
    assert distances.shape == true_distances.shape
    np.testing.assert_allclose(
        distances,
        np.linalg.norm(vectors[neighbor_indices] - vectors[:, None], axis=2),
        rtol=1e-12,
    )
    for i, (dists, indices) in enumerate(zip(distances, neighbor_indices)):
        assert (
            list(zip(dists, indices)) == sorted(set(zip(dists, indices)))
            and i not in indices
        )
    return (
        np.mean(distances <= true_distances[:, -1:] * (1 + 1e-12))
        if distances.size
        else 1.0
    )


VECTORS_WITH_DUPLICATES = np.vstack(
    [blobs(800, 8, 4), np.full((400, 8), 0.5), np.full((3, 8), 1e6)]
)


@pytest.mark.parametrize(
    ("vectors", "least"),
    [
        (np.random.default_rng(0).normal(size=(2000, 20)), 0.95),
        (VECTORS_WITH_DUPLICATES, 0.98),
        (blobs(6, 3, 2), 1),
        (np.ones((1, 2)), 1),
    ],
    ids=["no structure", "copies and outliers", "fewer than k", "one point"],
)
def test_approximate_neighbors_meet_minimum_recall(spark, monkeypatch, vectors, least):
    monkeypatch.setattr(descent, "MIN_REGION_SIZE", 0)
    assert (
        recall(
            descent.approximate_neighbors(make_points_df(spark, vector=vectors), 14),
            vectors,
            14,
        )
        >= least
    )


def test_recall_with_deep_tile_tree_and_small_query_batches(spark, monkeypatch):
    monkeypatch.setattr(tiling, "TILE_SIZE", 60)
    monkeypatch.setattr(tiling, "FAN_OUT", 3)
    monkeypatch.setattr(descent, "MAX_GUESTS", 100)
    vectors = blobs(900, 20, 6)
    neighbors_df = descent.approximate_neighbors(
        make_points_df(spark, vector=vectors), 14, min_recall=0.995
    )
    assert (
        recall(neighbors_df, vectors, 14) >= 0.98
        and neighbors_df.first().n_compared > 0
    )


def test_unclustered_data_widens_neighbor_lists_then_falls_back_to_exact_search(
    spark, monkeypatch
):
    vectors = np.random.default_rng(0).normal(size=(1400, 64))
    neighbors_df = descent.approximate_neighbors(
        make_points_df(spark, vector=vectors), 14
    )
    assert (
        recall(neighbors_df, vectors, 14) >= 0.95
        and neighbors_df.first().n_compared > 0
    )
    monkeypatch.setattr(descent, "MAX_WIDTH_FACTOR", 1)
    assert (
        recall(
            descent.approximate_neighbors(make_points_df(spark, vector=vectors), 14),
            vectors,
            14,
        )
        == 1
    )


def test_spaces_are_searched_independently_and_empty_input_returns_no_rows(spark):
    vectors = blobs(600, 5, 3)
    points_df = make_points_df(spark, vector=vectors).selectExpr("*", "id % 2 AS space")
    neighbors_df = descent.approximate_neighbors(
        points_df, {0: 3, 1: 8}, min_recall=0.99
    )
    assert all(
        recall(neighbors_df.where(f"space = {space}"), vectors[space::2], k) >= 0.98
        for space, k in enumerate([3, 8])
    )
    assert descent.approximate_neighbors(points_df.limit(0), 3).count() == 0


def test_comparison_count_scales_roughly_linearly():
    def count_comparisons(n_points):
        zeros = np.zeros((n_points, 18), np.int64)
        neighbor_lists = NeighborLists(
            np.arange(n_points),
            blobs(n_points, 20, 6),
            zeros,
            zeros + np.inf,
            zeros > 0,
        )
        neighbor_lists.seed(np.random.default_rng(0))
        neighbor_lists.descend(n_points)
        return neighbor_lists.n_compared

    assert count_comparisons(10 * descent.MIN_REGION_SIZE) < 15 * count_comparisons(
        descent.MIN_REGION_SIZE
    )


def test_adjacent_tiles_share_query_points_and_preserve_tile_ids(spark, monkeypatch):
    monkeypatch.setattr(tiling, "TILE_SIZE", 30)
    monkeypatch.setattr(descent, "N_POOLS", 4, raising=False)
    block_counts, original_spread = [], descent.spread

    def spread_spy(df, block, n_blocks):
        block_counts.append(df.select(block).distinct().count())
        return original_spread(df, block, n_blocks)

    monkeypatch.setattr(descent, "spread", spread_spy)
    vectors = blobs(1200, 8, 4)
    neighbors_df = descent.approximate_neighbors(
        make_points_df(spark, vector=vectors), 14
    )
    assert max(block_counts) < neighbors_df.select("tile").distinct().count() / 4
    assert recall(neighbors_df, vectors, 14) >= 0.95
