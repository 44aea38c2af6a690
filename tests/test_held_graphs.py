"""Tests that iterative graph algorithms do not reshuffle edges between iterations."""

import pytest

from cytolake.operators import communities, graph, layout
from cytolake.operators.neighbors import nearest_neighbors
from cytolake.runtime import materialize
from tests.failures import losing_shuffles
from tests.made_up import make_points_df, blobs
from tests.plans import parse_exchanges


@pytest.fixture(scope="module")
def blocks(spark):
    return graph.build_graph_from_neighbors(
        materialize(
            nearest_neighbors(make_points_df(spark, vector=blobs(400, 6, 3)), 14)
        ),
        15,
    )


def find_edge_shuffles(plans: list[str]) -> set[str]:
    """Return the distinct adjacency list shuffles. A shuffle that populates a cache has the same ID in every plan."""
    exchanges = [exchange for plan in plans for exchange in parse_exchanges(plan)]
    return {
        exchange.partitioning
        for exchange in exchanges
        if "targets" in exchange.columns and "block" in exchange.partitioning
    }


def test_layout_shuffles_edges_once_across_iterations(spark, blocks, written_plans):
    assert layout.compute_umap_layout(blocks).count() == blocks.n_nodes
    step_plans = [plan for plan in written_plans if "FlatMapCoGroupsInArrow" in plan]
    assert len(step_plans) == layout.STINTS and find_edge_shuffles(
        step_plans
    ) == find_edge_shuffles(step_plans[:1])
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_layout_with_cached_edges_tolerates_shuffle_loss(spark, blocks):
    expected = sorted(layout.compute_umap_layout(blocks).collect())
    with losing_shuffles(spark):
        assert sorted(layout.compute_umap_layout(blocks).collect()) == expected


def test_clustering_shuffles_edges_once_across_iterations(blocks, written_plans):
    assert (
        communities.find_communities(
            blocks, [communities.ClusteringSpec("louvain", 1.0)]
        ).count()
        == blocks.n_nodes
    )
    step_plans = [plan for plan in written_plans if find_edge_shuffles([plan])]
    assert len(step_plans) == communities.ITERATIONS and find_edge_shuffles(
        step_plans
    ) == find_edge_shuffles(step_plans[:1])
