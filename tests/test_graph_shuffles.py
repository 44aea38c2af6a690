"""Tests for how many times graph edges are shuffled."""

import pytest

from cytolake.operators import graph
from tests.plans import parse_exchanges

N_NODES = 40


@pytest.fixture
def ring(table):
    """Return the nodes and edges of a ring graph split into four blocks, plus one isolated node."""
    nodes_df = table(
        "graph int, node bigint, block int",
        *[(0, node, node % 4) for node in range(N_NODES + 1)]
    )
    edge_rows = [
        (0, *sorted([node, (node + 1) % N_NODES]), 0.25) for node in range(N_NODES)
    ]
    return nodes_df, table(
        "graph int, src bigint, dst bigint, weight double", *edge_rows
    )


def test_building_graph_without_hubs_shuffles_edges_once(
    ring, no_broadcasts, written_plans
):
    block_graph = graph.block_graph(*ring)
    node_exchanges = [
        exchange
        for plan in written_plans
        for exchange in parse_exchanges(plan)
        if "block" not in exchange.partitioning
    ]
    assert len(node_exchanges) == 1 and "weight" in node_exchanges[0].columns
    actual = {
        row.node: (row.block, row.targets, row.n_edges, row.strength, row.hub)
        for row in block_graph.nodes.collect()
    }
    assert actual.pop(N_NODES) == (0, [], 0, 0.0, False)
    for node in range(N_NODES):
        assert actual[node] == (
            node % 4,
            sorted([(node - 1) % N_NODES, (node + 1) % N_NODES]),
            2,
            0.5,
            False,
        )


@pytest.mark.parametrize("max_edges", [1, 2])
def test_full_bucket_marks_only_nodes_over_edge_limit_as_hubs(
    ring, monkeypatch, max_edges
):
    monkeypatch.setattr(graph, "MAX_NODE_EDGES", max_edges)
    block_graph = graph.block_graph(*ring)
    assert block_graph.nodes.filter("hub").count() == (N_NODES if max_edges < 2 else 0)
    assert (block_graph.has_hubs, block_graph.total_degree) == (
        max_edges < 2,
        2 * N_NODES,
    )
