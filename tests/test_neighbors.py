import numpy as np
import pytest

from cytolake.operators import dual_tree, neighbors, tiling, wnn
from cytolake.operators.graph import compute_connectivities
from cytolake.runtime import materialize
from tests import brute_force
from tests.made_up import make_points_df, blobs
from tests.plans import capture_plan


def collect_arrays(df, *columns):
    rows = df.orderBy("id").collect()
    return [np.array([row[column] for row in rows]) for column in columns]


def with_duplicates(vectors):
    """Replace every third vector with a duplicate of the first."""
    return np.where(np.arange(len(vectors))[:, None] % 3 == 0, vectors[0], vectors)


POINT_CLOUDS = {
    "blobs": blobs(900, 20, 6),
    "ties everywhere": np.random.default_rng(0).integers(0, 5, (700, 3)).astype(float),
    "far from the origin": 1e6 + blobs(500, 4, 3) / 100,
    "an extreme outlier": np.vstack([blobs(500, 5, 2), np.full((1, 5), 1e30)]),
    "a third are copies": with_duplicates(blobs(1200, 8, 4)),
    "all equal": np.ones((400, 2)),
    "fewer than k": blobs(6, 3, 2),
    "one point": np.ones((1, 2)),
}


@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_exact_search_matches_brute_force(spark, cloud):
    neighbors_df = neighbors.nearest_neighbors(
        make_points_df(spark, vector=POINT_CLOUDS[cloud]), 14
    )
    ids, distances = collect_arrays(neighbors_df, "neighbors", "distances")
    expected_ids, expected_distances = brute_force.nearest(POINT_CLOUDS[cloud], 14)
    np.testing.assert_array_equal(ids, expected_ids)
    np.testing.assert_allclose(distances, expected_distances, rtol=1e-12)


def test_empty_input_returns_no_neighbors(spark):
    assert (
        neighbors.nearest_neighbors(
            make_points_df(spark, vector=np.empty((0, 3))), 14
        ).count()
        == 0
    )


def test_oversized_regions_are_split_without_losing_neighbors(spark, monkeypatch):
    monkeypatch.setattr(tiling, "TILE_SIZE", 60)
    monkeypatch.setattr(tiling, "FAN_OUT", 2)
    monkeypatch.setattr(neighbors, "MIN_TILES_TO_TIGHTEN", 0)
    neighbors_df = neighbors.nearest_neighbors(
        make_points_df(spark, vector=POINT_CLOUDS["blobs"]), 14
    )
    ids, tiles = collect_arrays(neighbors_df, "neighbors", "tile")
    assert np.bincount(tiles).max() <= 120
    np.testing.assert_array_equal(
        ids, brute_force.nearest(POINT_CLOUDS["blobs"], 14)[0]
    )


def test_regions_are_split_until_tiles_are_compact(spark, monkeypatch):
    monkeypatch.setattr(tiling, "TILE_SIZE", 40)
    monkeypatch.setattr(tiling, "FAN_OUT", 3)
    points_df = make_points_df(spark, vector=np.arange(1200.0)[:, None]).selectExpr(
        "0 AS space", "*"
    )
    tiled = tiling.tile_points(points_df, {0: 1200}, min_region_size=1)
    extents = tiled.points.toPandas().groupby("tile").id.agg(np.ptp)
    assert len(tiled.splits) >= 2
    assert extents.max() < 200 and extents.index.max() < tiled.n_tiles


def test_odd_neighbor_counts_handle_many_duplicate_points(spark):
    vectors = np.vstack([blobs(300, 6, 3), np.full((300, 6), 50.0)])
    sizes, counts = collect_arrays(
        neighbors.count_odd_neighbors(make_points_df(spark, vector=vectors), 20),
        "k",
        "n_odd",
    )
    assert set(sizes) == {20}
    np.testing.assert_array_equal(
        counts, (brute_force.nearest(vectors, 20)[0] % 2).sum(axis=1)
    )


@pytest.mark.parametrize(
    "cloud", ["blobs", "far from the origin", "fewer than k", "one point"]
)
def test_odd_neighbor_counts_match_brute_force(spark, monkeypatch, cloud):
    monkeypatch.setattr(dual_tree, "LEAF_SIZE", 8)
    sizes, counts = collect_arrays(
        neighbors.count_odd_neighbors(
            make_points_df(spark, vector=POINT_CLOUDS[cloud]), 20
        ),
        "k",
        "n_odd",
    )
    expected = brute_force.nearest(POINT_CLOUDS[cloud], 20)[0]
    assert set(sizes) == {expected.shape[1]}
    np.testing.assert_array_equal(counts, (expected % 2).sum(axis=1))


def test_counting_prunes_most_comparisons_for_large_k(spark, monkeypatch):
    monkeypatch.setattr(dual_tree, "LEAF_SIZE", 8)
    monkeypatch.setattr(tiling, "TILE_SIZE", 2400)
    vectors = np.random.default_rng(0).uniform(size=(3200, 2)) * [50, 1]
    counts_df = neighbors.count_odd_neighbors(
        make_points_df(spark, vector=vectors), 600
    )
    counts, n_compared = collect_arrays(counts_df, "n_odd", "n_compared")
    np.testing.assert_array_equal(
        counts, (brute_force.nearest(vectors, 600)[0] % 2).sum(axis=1)
    )
    assert n_compared.mean() < 400


@pytest.fixture
def shuffled_bytes(monkeypatch) -> list[int]:
    """Force many small tiles and record the size in bytes of the packed vectors in each shuffle."""
    sizes, original_spread = [], neighbors.spread

    def spy_spread(df, *args):
        if "vectors" in df.columns:
            df = materialize(df)
            sizes.append(df.selectExpr("sum(length(vectors))").first()[0])
        return original_spread(df, *args)

    monkeypatch.setattr(neighbors, "spread", spy_spread)
    monkeypatch.setattr(tiling, "TILE_SIZE", 30)
    return sizes


def test_counting_shuffles_each_tile_once_per_query_tile_group(
    spark, monkeypatch, shuffled_bytes
):
    monkeypatch.setattr(neighbors, "MAX_HELD_BYTES", 10_000, raising=False)
    vectors = np.random.default_rng(0).normal(size=(1400, 30))
    (counts,) = collect_arrays(
        neighbors.count_odd_neighbors(make_points_df(spark, vector=vectors), 5), "n_odd"
    )
    np.testing.assert_array_equal(
        counts, (brute_force.nearest(vectors, 5)[0] % 2).sum(axis=1)
    )
    assert 0 < sum(shuffled_bytes) <= 18 * vectors.nbytes


def test_search_shuffles_each_point_once_per_tile_group(spark, shuffled_bytes):
    vectors = np.random.default_rng(0).normal(size=(1400, 30))
    (ids,) = collect_arrays(
        neighbors.nearest_neighbors(make_points_df(spark, vector=vectors), 5),
        "neighbors",
    )
    np.testing.assert_array_equal(ids, brute_force.nearest(vectors, 5)[0])
    assert 0 < sum(shuffled_bytes) <= 13 * vectors.nbytes


def test_salted_queries_find_each_reference_once(spark, monkeypatch):
    monkeypatch.setattr(tiling, "TILE_SIZE", 30)
    monkeypatch.setattr(neighbors, "TILES_PER_LANE", 4)
    references = blobs(500, 8, 4)
    queries = blobs(400, 8, 5) + 0.01
    neighbors_df = neighbors.find_nearest_references(
        make_points_df(spark, vector=queries),
        make_points_df(spark, vector=references),
        3,
    )
    pairwise_distances = np.linalg.norm(queries[:, None] - references, axis=2)
    np.testing.assert_array_equal(
        collect_arrays(neighbors_df, "neighbors")[0],
        np.argsort(pairwise_distances, kind="stable")[:, :3],
    )


def test_ball_tree_nodes_enclose_and_count_their_points():
    vectors = blobs(500, 6, 3)
    ids = dual_tree.compute_ball_tree_order(vectors)
    tree = dual_tree.BallTree.from_bytes(
        dual_tree.BallTree.around(ids, vectors[ids]).to_bytes(), 6
    )
    ids_by_node = [
        point_ids
        for level in range(4)
        for point_ids in np.split(ids, dual_tree.get_node_offsets(500, level)[1:-1])
    ]
    assert list(zip(tree.n_points, tree.n_odd)) == [
        (len(point_ids), (point_ids % 2).sum()) for point_ids in ids_by_node
    ]
    max_distances = [
        np.linalg.norm(vectors[point_ids] - centre, axis=1).max()
        for point_ids, centre in zip(ids_by_node, tree.centres)
    ]
    assert (
        np.all(max_distances <= tree.radii)
        and tree.radii[tree.first_leaf :].mean() < 0.8 * tree.radii[0]
    )


@pytest.mark.parametrize("n_references", [0, 5, 900])
def test_reference_search_matches_brute_force_and_excludes_queries(spark, n_references):
    references = with_duplicates(blobs(900, 8, 4))[:n_references]
    queries = with_duplicates(blobs(600, 8, 5) + 0.01)
    queries[1] = blobs(900, 8, 4)[1]
    neighbors_df = neighbors.find_nearest_references(
        make_points_df(spark, vector=queries),
        make_points_df(spark, vector=references),
        14,
    )
    ids, distances = collect_arrays(neighbors_df, "neighbors", "distances")
    pairwise_distances = np.linalg.norm(queries[:, None] - references, axis=2)
    np.testing.assert_array_equal(
        ids, np.argsort(pairwise_distances, kind="stable")[:, :14]
    )
    np.testing.assert_allclose(
        distances, np.sort(pairwise_distances)[:, :14], rtol=1e-12
    )


def test_spaces_are_searched_independently_with_their_own_k(spark):
    vectors = blobs(600, 5, 3)
    points_df = make_points_df(spark, vector=vectors).selectExpr("*", "id % 2 AS space")
    neighbors_df = neighbors.nearest_neighbors(points_df, {0: 3, 1: 8})
    for space, k in enumerate([3, 8]):
        (ids,) = collect_arrays(neighbors_df.where(f"space = {space}"), "neighbors")
        np.testing.assert_array_equal(
            ids, 2 * brute_force.nearest(vectors[space::2], k)[0] + space
        )


@pytest.mark.parametrize(
    "vectors", [blobs(2000, 20, 5), np.random.default_rng(0).normal(size=(2000, 20))]
)
def test_approximate_search_has_high_recall(spark, vectors):
    (distances,) = collect_arrays(
        neighbors.nearest_neighbors(
            make_points_df(spark, vector=vectors), 14, exact=False
        ),
        "distances",
    )
    assert (
        distances <= brute_force.nearest(vectors, 14)[1][:, -1:] + 1e-12
    ).mean() >= 0.93


def test_approximate_search_maintains_recall_with_many_sibling_regions(
    spark, monkeypatch
):
    monkeypatch.setattr(tiling, "TILE_SIZE", 30)
    vectors = np.random.default_rng(0).normal(size=(1400, 64))
    (distances,) = collect_arrays(
        neighbors.nearest_neighbors(
            make_points_df(spark, vector=vectors), 14, exact=False
        ),
        "distances",
    )
    assert (
        distances <= brute_force.nearest(vectors, 14)[1][:, -1:] + 1e-12
    ).mean() >= 0.93


@pytest.mark.parametrize(
    "vectors",
    [
        blobs(300, 6, 3),
        with_duplicates(blobs(90, 4, 2)),
        blobs(4, 3, 1),
        blobs(5, 3, 1),
    ],
)
def test_connectivities_match_brute_force(spark, vectors):
    edges_df = compute_connectivities(
        neighbors.nearest_neighbors(make_points_df(spark, vector=vectors), 14), 15
    )
    expected = brute_force.fuzzy_edges(*brute_force.nearest(vectors, 14))
    assert {
        (edge.src, edge.dst): edge.weight for edge in edges_df.collect()
    } == pytest.approx(expected, abs=1e-8)


@pytest.mark.parametrize(
    ("rna", "prot"),
    [
        (blobs(700, 8, 4), blobs(700, 5, 4, seed=1)),
        (
            with_duplicates(blobs(900, 8, 4)),
            np.vstack([with_duplicates(blobs(90, 5, 4)), blobs(810, 5, 4, seed=1)]),
        ),
        (blobs(6, 8, 2), blobs(6, 5, 2, seed=1)),
    ],
    ids=["blobs", "copies", "tiny"],
)
def test_weighted_neighbors_match_brute_force(spark, rna, prot):
    points_df = make_points_df(spark, rna=rna, prot=prot)
    weights, candidates = brute_force.weighted_neighbors(rna, prot, 14, 30)
    joint = wnn.find_joint_neighbors(points_df, 14, candidates=30)
    np.testing.assert_allclose(
        collect_arrays(joint.weights, "rna_weight", "prot_weight"),
        [weights, 1 - weights],
        atol=1e-6,
    )
    ids, similarities = collect_arrays(joint.neighbors, "neighbors", "similarities")
    assert len(ids) == len(rna)
    for expected_by_id, neighbor_ids, actual in zip(candidates, ids, similarities):
        assert len(set(neighbor_ids)) == len(neighbor_ids)
        np.testing.assert_allclose(
            actual,
            [expected_by_id[neighbor_id] for neighbor_id in neighbor_ids],
            atol=1e-6,
        )
        np.testing.assert_allclose(
            actual, sorted(expected_by_id.values(), reverse=True)[:14], atol=1e-6
        )


def test_joint_search_reads_only_a_fraction_of_candidates(spark, monkeypatch):
    original_shortlists = wnn._shortlists
    shortlist_dfs = []

    def spy_shortlists(neighbors_df, k):
        shortlist_dfs.append(materialize(original_shortlists(neighbors_df, k)))
        return shortlist_dfs[-1]

    monkeypatch.setattr(wnn, "_shortlists", spy_shortlists)
    rna, prot = np.hsplit(blobs(800, 14, 4), [8])
    (similarities,) = collect_arrays(
        wnn.find_joint_neighbors(
            make_points_df(spark, rna=rna, prot=prot), 14
        ).neighbors,
        "similarities",
    )
    candidates = brute_force.weighted_neighbors(rna, prot, 14, 200)[1]
    np.testing.assert_allclose(
        similarities,
        [
            sorted(expected_by_id.values(), reverse=True)[:14]
            for expected_by_id in candidates
        ],
        atol=1e-6,
    )
    assert sum(row.n_read for df in shortlist_dfs for row in df.collect()) < 100 * len(
        rna
    )


def test_distance_cutoff_limits_only_the_points_own_neighbors(spark):
    points_df = make_points_df(spark, vector=POINT_CLOUDS["blobs"]).selectExpr(
        "*", "array(-1, 2, 99)[id % 3] AS horizon"
    )
    actual = [
        row.neighbors
        for row in neighbors.nearest_neighbors(points_df, 14).sort("id").collect()
    ]
    ids, distances = brute_force.nearest(POINT_CLOUDS["blobs"], 14)
    within_cutoff = distances <= np.resize([-1, 2, 99], (len(ids), 1))
    assert (
        actual
        == [
            neighbor_ids[mask].tolist()
            for neighbor_ids, mask in zip(ids, within_cutoff)
        ]
        and 0.35 < within_cutoff.mean() < 0.65
    )


def test_salting_does_not_change_modality_weights(spark, monkeypatch):
    monkeypatch.setattr(wnn, "MAX_GUESTS", 25)
    rna = with_duplicates(blobs(600, 8, 4))
    prot = blobs(600, 5, 4, seed=1)
    (weights,) = collect_arrays(
        wnn.compute_modality_weights(make_points_df(spark, rna=rna, prot=prot), 14),
        "rna_weight",
    )
    np.testing.assert_allclose(
        weights, brute_force.weighted_neighbors(rna, prot, 14, 30)[0], atol=1e-6
    )


def test_pure_noise_modality_gets_low_weight(spark):
    points_df = make_points_df(
        spark,
        rna=blobs(400, 8, 4),
        prot=np.random.default_rng(0).normal(size=(400, 30)),
    )
    (weights,) = collect_arrays(
        wnn.compute_modality_weights(points_df, 14), "rna_weight"
    )
    assert np.median(weights) > 0.9


def test_adjacent_tiles_share_replicated_points(spark, monkeypatch):
    monkeypatch.setattr(tiling, "TILE_SIZE", 30)
    original_spread = wnn.spread
    shuffled_row_counts = []

    def spy_spread(df, *args):
        df = materialize(df)
        shuffled_row_counts.append(df.count())
        return original_spread(df, *args)

    monkeypatch.setattr(wnn, "spread", spy_spread)
    rna, prot = np.hsplit(np.random.default_rng(0).normal(size=(600, 30)), [20])
    (weights,) = collect_arrays(
        wnn.compute_modality_weights(make_points_df(spark, rna=rna, prot=prot), 14),
        "rna_weight",
    )
    np.testing.assert_allclose(
        weights, brute_force.weighted_neighbors(rna, prot, 14, 30)[0], atol=1e-6
    )
    assert 0 < sum(shuffled_row_counts) <= 8 * 2 * len(rna)


def test_companion_vectors_are_not_shuffled_while_tightening_radii(spark, monkeypatch):
    monkeypatch.setattr(tiling, "TILE_SIZE", 60)
    monkeypatch.setattr(neighbors, "MIN_TILES_TO_TIGHTEN", 0)
    sizes, original_spread = [], neighbors.spread

    def spy_spread(df, *args):
        if "companions" in df.columns:
            sizes.append(df.selectExpr("sum(length(companions))").first()[0])
        return original_spread(df, *args)

    monkeypatch.setattr(neighbors, "spread", spy_spread)
    vectors, companions = np.random.default_rng(0).normal(size=(2, 500, 6))
    neighbors_df = neighbors.nearest_neighbors(
        make_points_df(spark, vector=vectors, companion=companions), 5
    )
    ids, companion_distances = collect_arrays(
        neighbors_df, "neighbors", "companion_distances"
    )
    np.testing.assert_array_equal(ids, brute_force.nearest(vectors, 5)[0])
    np.testing.assert_allclose(
        companion_distances,
        np.linalg.norm(companions[ids] - companions[:, None], axis=2),
    )
    assert sizes[0] == 0 < sizes[-1]


def test_merge_shortlists_keeps_best_rank_and_builds_id_array_once_per_cell(table):
    candidate_lists = (0, [7, 5, 9], [0.9, 0.5, 0.1]), (1, [5, 7, 3], [0.95, 0.9, 0.1])
    rows = [
        (1, space, 0, [0.5], ids, similarities, 3, 0.1)
        for space, ids, similarities in candidate_lists
    ]
    shortlists_df = table(wnn.SHORTLIST_SCHEMA, *rows)
    assert "array_position(pooled" not in capture_plan(
        wnn._merge_shortlists(shortlists_df, 3)
    )
    assert wnn._merge_shortlists(shortlists_df, 3).first().best == [
        (-0.95, 5),
        (-0.9, 7),
        (-0.1, 3),
    ]
    assert [
        candidate.id
        for candidate in wnn._merge_shortlists(shortlists_df, 9).first().best
    ] == [5, 7, 3, 9]
