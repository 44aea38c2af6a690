import itertools
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from cytolake.config import ClusteringConfig
from cytolake.operators import communities, graph, join_moves, ranking, tiling
from cytolake.operators import layout as layout_module
from cytolake.operators.diagnostics import clustering_quality
from cytolake.operators.layout import MAX_PLACED_GROUPS, compute_umap_layout
from cytolake.operators.local_moving import Subgraph
from cytolake.operators.neighbors import nearest_neighbors
from cytolake.runtime import materialize
from tests import brute_force
from tests.made_up import make_points_df, blobs
from tests.plans import parse_exchanges, capture_plan

VECTORS = blobs(1500, 10, 7)
VECTORS_WITH_DUPLICATES = np.vstack([VECTORS[:700], np.tile(VECTORS[0], (400, 1))])
CLUSTERINGS = communities.build_clustering_grid(
    ClusteringConfig(resolutions=(0.2, 1.0, 5.0))
)


def build_graph_and_reference(spark, vectors):
    block_graph = graph.build_graph_from_neighbors(
        nearest_neighbors(make_points_df(spark, vector=vectors), 14), 15
    )
    return block_graph, brute_force.fuzzy_edges(*brute_force.nearest(vectors, 14))


@pytest.fixture(scope="module")
def blob_graphs(spark):
    return build_graph_and_reference(spark, VECTORS)


def assert_good_communities(block_graph, reference_edges, clusterings=CLUSTERINGS):
    assignments = (
        communities.find_communities(block_graph, clusterings)
        .toPandas()
        .sort_values("id")
    )
    for clustering in clusterings:
        rows = assignments[assignments.cluster_col == clustering.name]
        assert rows.id.tolist() == list(range(block_graph.n_nodes))
        labels = rows.cluster.astype(int).tolist()
        sizes = np.bincount(labels)
        assert rows.cluster_size.tolist() == sizes[labels].tolist()
        sort_keys = [(-size, labels.index(label)) for label, size in enumerate(sizes)]
        assert sort_keys == sorted(sort_keys)

        edges = (
            reference_edges
            if clustering.method == "leiden"
            else dict.fromkeys(reference_edges, 1.0)
        )
        reference_labels = brute_force.louvain(edges, clustering.resolution)
        modularity, reference_modularity = (
            brute_force.modularity(edges, c, clustering.resolution)
            for c in (labels, reference_labels)
        )
        assert modularity >= reference_modularity - 0.015
        assert clustering.method == "louvain" or brute_force.all_clusters_connected(
            edges, labels
        )


def test_modularity_is_comparable_to_sequential_louvain(blob_graphs):
    assert blob_graphs[0].n_blocks > 4
    assert_good_communities(*blob_graphs)


def test_graph_too_large_for_one_task_is_contracted_over_several_levels(
    blob_graphs, monkeypatch
):
    block_graph_spy = Mock(wraps=graph.block_graph)
    monkeypatch.setattr(communities, "block_graph", block_graph_spy)
    monkeypatch.setattr(communities, "MAX_TASK_EDGES", 50)
    assert_good_communities(*blob_graphs)
    assert block_graph_spy.call_count >= 4


def test_adjacency_lists_stay_bounded_when_duplicates_create_hubs(spark, monkeypatch):
    monkeypatch.setattr(graph, "MAX_NODE_EDGES", 100)
    block_graph, reference_edges = build_graph_and_reference(
        spark, VECTORS_WITH_DUPLICATES
    )
    n_hubs, max_targets = block_graph.nodes.selectExpr(
        "count_if(hub)", "max(size(targets))"
    ).first()
    assert (n_hubs, max_targets <= 100) == (14, True)
    assert_good_communities(block_graph, reference_edges)


def test_duplicates_in_singleton_communities_are_excluded_from_final_task(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "MAX_NODE_EDGES", 100)
    monkeypatch.setattr(communities, "MAX_TASK_EDGES", 1000)
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", 0)
    original_finish = communities._finish

    def checked_finish(nodes, edges, *args):
        if nodes.num_rows > 300 or edges.num_rows > 1000:
            raise MemoryError(
                f"{nodes.num_rows} nodes and {edges.num_rows} edges in one task"
            )
        return original_finish(nodes, edges, *args)

    monkeypatch.setattr(communities, "_finish", checked_finish)
    block_graph, reference_edges = build_graph_and_reference(
        spark, VECTORS_WITH_DUPLICATES
    )
    assert_good_communities(
        block_graph, reference_edges, [communities.ClusteringSpec("leiden", 10.0)]
    )


def test_tasks_stay_within_edge_limit_when_block_contraction_stalls(spark, monkeypatch):
    max_edges = 12
    original_group_block = communities._group_block
    original_finish = communities._finish

    def checked_group_block(nodes, block_state, contracted, **kwargs):
        if contracted and sum(map(len, nodes["targets"])) > max_edges:
            raise MemoryError("Too many arcs in one block")
        return original_group_block(nodes, block_state, contracted=contracted, **kwargs)

    def checked_finish(nodes, edges, *args):
        if edges.num_rows > max_edges:
            raise MemoryError("Too many edges in the last task")
        return original_finish(nodes, edges, *args)

    join_level_spy = Mock(wraps=communities._level_by_joins)
    patches = {
        "MAX_TASK_EDGES": max_edges,
        "_group_block": checked_group_block,
        "_finish": checked_finish,
    }
    for name, value in (patches | {"_level_by_joins": join_level_spy}).items():
        monkeypatch.setattr(communities, name, value)
    assert_good_communities(
        *build_graph_and_reference(spark, VECTORS[:700]),
        communities.build_clustering_grid(ClusteringConfig(resolutions=(3.0,))),
    )
    assert join_level_spy.call_count >= 2


def make_random_graph(table, n_nodes, n_edges):
    """Return random weighted edges, a DataFrame of their directed arcs, and node state with three communities."""
    rng = np.random.default_rng(0)
    pairs = np.sort(
        [rng.choice(n_nodes, 2, replace=False) for _ in range(n_edges)]
    ).tolist()
    edges = {tuple(pair): rng.uniform(0.1, 1) for pair in pairs}
    arcs = [
        (0, *endpoints, weight)
        for pair, weight in edges.items()
        for endpoints in (pair, pair[::-1])
    ]
    state_rows = [
        (0, node, sum(arc[3] for arc in arcs if arc[1] == node), node % 3)
        for node in range(n_nodes)
    ]
    arcs = table("run int, node bigint, other bigint, weight double", *arcs)
    return (
        edges,
        arcs,
        table("run int, node bigint, degree double, community bigint", *state_rows),
    )


def test_hub_moves_converge_to_local_modularity_optimum(table, monkeypatch):
    monkeypatch.setattr(graph, "MAX_NODE_EDGES", 5)
    edges, arcs_df, state_df = make_random_graph(table, 24, 70)
    undirected_df = arcs_df.where("node < other").toDF("graph", "src", "dst", "weight")
    block_graph = graph.block_graph(
        state_df.selectExpr("run AS graph", "node", "int(node % 4) AS block"),
        undirected_df,
    )
    runs = [communities._RunParams(True, 1 / block_graph.total_strength)]
    updated_rows = communities._move_hubs(
        block_graph,
        state_df.join(block_graph.nodes.select("node", "hub"), "node"),
        runs,
    ).collect()
    community = {row.node: row.community for row in updated_rows}
    hubs = [row.node for row in updated_rows if row.hub]
    assert {node for node in community if community[node] != node % 3} <= set(
        hubs
    ) and len(hubs) > 5
    final_modularity = brute_force.modularity(edges, community, 1.0)
    assert final_modularity > brute_force.modularity(edges, np.arange(24) % 3, 1.0)
    for hub, label in itertools.product(hubs, [*community.values(), "alone"]):
        assert (
            brute_force.modularity(edges, community | {hub: label}, 1.0)
            <= final_modularity + 1e-9
        )


def test_parallel_moves_increase_modularity_and_components_are_connected(table):
    edges, arcs_df, state_df = make_random_graph(table, 60, 240)
    penalty = F.lit(0.5 / sum(edges.values()))
    updated_df = join_moves.run_move_round(state_df, arcs_df, penalty, "")
    rows = (
        join_moves.find_connected_components(updated_df, arcs_df, penalty)
        .sort("node")
        .toPandas()
    )
    assert (rows.community != rows.node % 3).sum() > 5
    assert brute_force.modularity(edges, rows.community, 1.0) > brute_force.modularity(
        edges, rows.node % 3, 1.0
    )
    assert rows.part.nunique() < 30 and brute_force.all_clusters_connected(
        edges, rows.part
    )
    assert rows.community[rows.part].tolist() == rows.community.tolist()


def test_spaces_are_clustered_independently(spark):
    points_df = make_points_df(spark, vector=VECTORS[:900]).selectExpr(
        "*", "int(id >= 150) AS space"
    )
    block_graph = graph.build_graph_from_neighbors(
        materialize(nearest_neighbors(points_df, 14)), 15
    )
    assignments_df = communities.find_communities_per_space(
        block_graph, points_df, communities.ClusteringSpec("leiden", 3.0)
    ).sort("id")
    for vectors, (_, rows) in zip(
        np.split(VECTORS[:900], [150]),
        assignments_df.toPandas().groupby("space"),
        strict=True,
    ):
        edges = brute_force.fuzzy_edges(*brute_force.nearest(vectors, 14))
        labels = rows.cluster.astype(int).tolist()
        reference_modularity = brute_force.modularity(
            edges, brute_force.louvain(edges, 3.0), 3.0
        )
        assert (
            brute_force.modularity(edges, labels, 3.0) >= reference_modularity - 0.015
        )
        assert np.all(
            np.diff(np.bincount(labels)) <= 0
        ) and brute_force.all_clusters_connected(edges, labels)


def test_initial_layout_orients_blocks_toward_adjacent_groups(table, monkeypatch):
    monkeypatch.setattr(layout_module, "MAX_PLACED_GROUPS", 6)
    nodes_df = table(
        "graph int, node bigint, block int", *[(0, node, node) for node in range(36)]
    )
    path_edges_df = table(
        "graph int, src bigint, dst bigint, weight double",
        *[(0, node, node + 1, 1.0) for node in range(35)],
    )
    rows = (
        layout_module._initialize_positions(
            graph.block_graph(nodes_df, path_edges_df), 2, 0
        )
        .sort("node")
        .collect()
    )
    group_positions = np.array([row.position for row in rows]).reshape(6, 6, 2)
    centroids = group_positions.mean(axis=1)
    path_directions = np.diff(centroids, axis=0, prepend=centroids[:1]) + np.diff(
        centroids, axis=0, append=centroids[-1:]
    )
    assert np.all(
        np.einsum(
            "ij,ij->i", group_positions[:, -1] - group_positions[:, 0], path_directions
        )
        > 0
    )


@pytest.mark.parametrize("n_points", [0, 1, 2])
def test_clustering_and_layout_handle_tiny_graphs(spark, n_points):
    block_graph, _ = build_graph_and_reference(spark, VECTORS[:n_points])
    assignments_df = communities.find_communities(block_graph, CLUSTERINGS[:1])
    assert [row.cluster for row in assignments_df.collect()] == ["0"] * n_points
    positions = np.array(
        [row.position for row in compute_umap_layout(block_graph).collect()]
    )
    assert len(positions) == n_points
    assert np.isfinite(positions).all()


def test_clustering_quality_matches_reference_modularity(table, blob_graphs):
    block_graph, reference_edges = blob_graphs
    assignments_df = communities.find_communities(block_graph, CLUSTERINGS)
    edges_df = table(
        "src bigint, dst bigint, weight double",
        *[(*pair, weight) for pair, weight in reference_edges.items()],
    )
    clusters = assignments_df.toPandas().pivot(
        index="id", columns="cluster_col", values="cluster"
    )
    for row in clustering_quality(assignments_df, edges_df).collect():
        labels = clusters.pop(row.cluster_col)
        weights = (
            reference_edges
            if row.cluster_type == "leiden"
            else dict.fromkeys(reference_edges, 1.0)
        )
        assert row.modularity == pytest.approx(
            brute_force.modularity(weights, labels.tolist(), row.resolution)
        )
        assert (row.n_clusters, row.largest_fraction) == (
            labels.nunique(),
            (labels == "0").mean(),
        )
    assert clusters.empty


def test_methods_can_be_disabled_and_resolution_scales_with_size():
    names = [
        c.name
        for c in communities.build_clustering_grid(
            ClusteringConfig(leiden=False, resolutions=(0.2, 1)), "_wnn"
        )
    ]
    assert names == ["louvain_0.2_wnn", "louvain_1.0_wnn"]
    assert [
        communities.over_clustering(n).resolution
        for n in (4_999, 5_000, 199_999, 10**9)
    ] == [5, 10, 25, 30]


@pytest.mark.parametrize("n_components", [2, 3])
def test_layout_preserves_neighbors(blob_graphs, n_components):
    layout = np.array(
        [
            row.position
            for row in compute_umap_layout(blob_graphs[0], n_components)
            .orderBy("id")
            .collect()
        ]
    )
    assert layout.shape == (len(VECTORS), n_components)
    assert (
        brute_force.neighbor_preservation(layout, brute_force.nearest(VECTORS, 14)[0])
        >= 0.8
    )


def test_layout_preserves_neighbors_with_hubs_and_multilevel_initialization(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "MAX_NODE_EDGES", 22)
    monkeypatch.setattr("cytolake.operators.layout.MAX_PLACED_GROUPS", 4)
    block_graph, _ = build_graph_and_reference(spark, VECTORS)
    assert block_graph.has_hubs and block_graph.n_blocks > 4
    layout = np.array(
        [
            row.position
            for row in compute_umap_layout(block_graph).orderBy("id").collect()
        ]
    )
    assert (
        brute_force.neighbor_preservation(layout, brute_force.nearest(VECTORS, 14)[0])
        >= 0.8
    )


def test_layout_and_clustering_when_block_count_exceeds_placement_limit(
    spark, blob_graphs, monkeypatch
):
    points_df = make_points_df(spark, vector=VECTORS).selectExpr("0 AS space", "*")
    neighbors_df = nearest_neighbors(points_df, 14).drop("tile")
    monkeypatch.setattr(tiling, "TILE_SIZE", 8)
    tiles_df = tiling.tile_points(
        points_df, {0: len(VECTORS)}, min_region_size=1
    ).points.select("id", "tile")
    block_graph = graph.build_graph_from_neighbors(
        materialize(neighbors_df.join(tiles_df, "id")), 15
    )
    assert block_graph.nodes.select("block").distinct().count() > MAX_PLACED_GROUPS
    layout = np.array(
        [
            row.position
            for row in compute_umap_layout(block_graph).orderBy("id").collect()
        ]
    )
    assert (
        brute_force.neighbor_preservation(layout, brute_force.nearest(VECTORS, 14)[0])
        >= 0.7
    )
    assert_good_communities(
        block_graph,
        blob_graphs[1],
        communities.build_clustering_grid(ClusteringConfig(resolutions=(1.0,))),
    )


def test_hub_moves_account_for_cross_block_edges(table, monkeypatch):
    monkeypatch.setattr(graph, "MAX_NODE_EDGES", 3)
    nodes_df = table(
        "graph int, node bigint, block int",
        *[(0, node, node // 3) for node in range(9)],
    )
    edges_df = table(
        "graph int, src bigint, dst bigint, weight double",
        *[(0, 0, leaf, 1.0) for leaf in range(1, 9)],
    )
    rows = [
        (0, node, node == 0, 1.0 if node else 8.0, min(node // 3, 1))
        for node in range(9)
    ]
    state_df = communities._with_community_totals(
        table(
            "run int, node bigint, hub boolean, degree double, community bigint", *rows
        )
    )
    updated_df = communities._move_hubs(
        graph.block_graph(nodes_df, edges_df),
        state_df,
        [communities._RunParams(True, 1 / 16)],
    )
    assert sorted(row.node for row in updated_df.where("community = 0").collect()) == [
        1,
        2,
    ]


@pytest.mark.parametrize("resolution", [0.2, 1.0, 10.0])
def test_batched_moves_increase_modularity_and_refined_communities_are_connected(
    resolution,
):
    edges = brute_force.fuzzy_edges(*brute_force.nearest(VECTORS_WITH_DUPLICATES, 14))
    src, dst = np.array(list(edges)).T
    sources = np.append(src, dst)
    targets = np.append(dst, src)
    weights = np.tile(list(edges.values()), 2)
    degree = np.bincount(sources, weights)
    order = np.random.default_rng(0).permutation(len(VECTORS_WITH_DUPLICATES))
    subgraph = Subgraph(
        sources, targets, weights, degree, order, resolution / degree.sum()
    )
    community = subgraph.move_nodes(order % 9, np.bincount(order % 9, degree))
    assert brute_force.modularity(
        edges, community, resolution
    ) > brute_force.modularity(edges, order % 9, resolution)
    subcommunity = subgraph.refine(community, np.ones(len(order), bool))
    assert np.array_equal(
        community[subcommunity], community
    ) and brute_force.all_clusters_connected(edges, subcommunity)


def test_clustering_merges_blocks_of_large_graph(spark, monkeypatch):
    monkeypatch.setattr(tiling, "TILE_SIZE", 40)
    monkeypatch.setattr(communities, "MAX_TASK_EDGES", 3000)
    monkeypatch.setattr(communities, "N_POOLS", 4, raising=False)
    block_graph, reference_edges = build_graph_and_reference(spark, VECTORS)
    captured_graphs = []
    original_step = graph.BlockGraph.step
    monkeypatch.setattr(
        graph.BlockGraph,
        "step",
        lambda self, *args: captured_graphs.append(self) or original_step(self, *args),
    )
    assert_good_communities(block_graph, reference_edges)
    assert (
        captured_graphs[0].n_blocks <= 4
        and captured_graphs[0].seats.count() < block_graph.seats.count() / 2
    )


def test_clustering_quality_does_not_shuffle_labeled_edges(table, no_broadcasts):
    schema = "id long, cluster_col string, cluster_type string, resolution double, cluster string, cluster_size long"
    assignments_df = table(
        schema,
        *[(node, "leiden_1.0", "leiden", 1.0, str(node // 2), 2) for node in range(4)],
    )
    edges_df = table(
        "src long, dst long, weight double", (0, 1, 2.0), (1, 2, 1.0), (2, 3, 2.0)
    )
    quality_df = clustering_quality(assignments_df, edges_df)
    assert not any(
        {"dst", "near"} <= set(exchange.columns)
        for exchange in parse_exchanges(capture_plan(quality_df))
    )
    assert quality_df.first().modularity == pytest.approx(0.3)


@pytest.mark.parametrize("method", ["leiden", "louvain"])
def test_large_graph_needs_only_one_contraction_level(spark, monkeypatch, method):
    monkeypatch.setattr(communities, "MAX_TASK_EDGES", 400)
    monkeypatch.setattr(communities, "N_POOLS", 3)
    block_graph, reference_edges = build_graph_and_reference(
        spark, np.random.default_rng(0).uniform(size=(4000, 3)) * [4, 4, 1]
    )
    partition_spy = Mock(wraps=communities._cut_into_blocks)
    monkeypatch.setattr(communities, "_cut_into_blocks", partition_spy)
    assert_good_communities(
        block_graph, reference_edges, [communities.ClusteringSpec(method, 1.0)]
    )
    assert not partition_spy.called
