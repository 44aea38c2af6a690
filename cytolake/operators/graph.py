"""Build the weighted neighbour graph and partition it into blocks for the iterative algorithms."""

from __future__ import annotations

import contextlib
import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.functions.arrays import to_matrix, with_vector_column
from cytolake.functions.layers import row_sum
from cytolake.runtime import lookup, materialize, spread

MIN_BANDWIDTH_SHARE = 1e-3
BISECTION_STEPS = 48
# Nodes above this degree are hubs. They arise when thousands of identical cells share the same few neighbours.
MAX_NODE_EDGES = 2048
# Average edge count of the hash buckets used for hub detection, as a fraction of MAX_NODE_EDGES.
BUCKET_SHARE = 0.125


def compute_membership_strengths(distances: np.ndarray, n_neighbors: int) -> np.ndarray:
    """Compute UMAP's fuzzy membership strengths (McInnes et al. 2018) for rows of neighbour distances.

    Strengths decay from the nearest distinct neighbour, at the rate that makes a row sum to
    ``log2(n_neighbors)``. The bandwidth has a lower bound, which is also used when no rate gives that sum.
    """
    target = math.log2(n_neighbors)
    nearest = np.where(distances > 0, distances, np.inf).min(
        axis=1, initial=np.inf, keepdims=True
    )
    excess = np.maximum(distances - nearest, 0)
    min_bandwidth = np.maximum(
        MIN_BANDWIDTH_SHARE * distances.sum(axis=1, keepdims=True) / n_neighbors, 1e-150
    )
    low, high = min_bandwidth, min_bandwidth * 1e9
    for _ in range(BISECTION_STEPS if distances.shape[1] > target else 0):
        middle = np.sqrt(low * high)
        too_wide = np.exp(-excess / middle).sum(axis=1, keepdims=True) >= target
        low = np.where(too_wide, low, middle)
        high = np.where(too_wide, middle, high)
    return np.exp(-excess / low)


def compute_connectivities(neighbors: DataFrame, n_neighbors: int) -> DataFrame:
    """Build undirected edges ``(src, dst, distance, weight)``, with ``src < dst``, from one space's neighbour lists.

    The weight is the probability that at least one of the two directed edges exists.
    """
    weighted = with_vector_column(
        neighbors.select("id", "neighbors", "distances"),
        "strengths",
        lambda batch: compute_membership_strengths(
            to_matrix(batch["distances"]), n_neighbors
        ),
        keep=["id", "neighbors", "distances"],
    )
    arcs = weighted.selectExpr(
        "id",
        "inline(arrays_zip(neighbors, distances, strengths)) AS (other, distance, strength)",
    )
    return arcs.groupBy(
        F.expr("least(id, other) AS src"), F.expr("greatest(id, other) AS dst")
    ).agg(
        F.expr("min(distance) AS distance"),
        F.expr(
            "sum(strength) - if(count(*) = 2, min(strength) * max(strength), 0) AS weight"
        ),
    )


@dataclass(frozen=True)
class BlockGraph:
    """One or more graphs, keyed by ``graph``, with their nodes partitioned into blocks.

    ``nodes`` has ``graph, node, block, n_edges, strength, hub`` and the adjacency arrays ``targets`` and
    ``weights``. A hub lists only other hubs and nodes in its block; its other edges are stored at the opposite
    endpoint. ``seats`` is the routing table: ``graph, block, node`` for every node in or adjacent to a block.
    """

    nodes: DataFrame
    seats: DataFrame
    has_hubs: bool
    n_blocks: int
    n_nodes: int
    total_degree: int
    total_strength: float
    is_pooled: bool = False
    held_lists: DataFrame | None = None

    def _lists(self) -> DataFrame:
        return spread(
            self.nodes.select("block", "node", "targets", "weights"),
            "block",
            self.n_blocks,
        )

    @contextlib.contextmanager
    def held(self) -> Iterator[BlockGraph]:
        """Yield the graph with its adjacency lists cached by block, so that repeated steps shuffle only the state."""
        # A unique column stops other users of the graph from reusing this cache, which they may outlive.
        adjacency = (
            self._lists()
            .withColumn("holder", F.lit(uuid.uuid4().hex))
            .persist(StorageLevel.DISK_ONLY)
        )
        try:
            # The planner only knows a cache's partitioning once it is materialized.
            adjacency.count()
            yield replace(self, held_lists=adjacency.drop("holder"))
        finally:
            adjacency.unpersist()

    def step(
        self,
        state: DataFrame,
        update: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
        extra_state: DataFrame | None = None,
    ) -> DataFrame:
        """Call ``update(nodes, state)`` per block, with the ``(graph, node)`` state of its own and adjacent nodes.

        ``extra_state`` holds additional state rows with a ``block``. If given, a ``guest`` column flags those rows.
        """
        nodes = self._lists() if self.held_lists is None else self.held_lists
        routed = self.seats.join(state, ["graph", "node"])
        if extra_state is not None:
            routed = routed.withColumn("guest", F.lit(False)).unionByName(
                extra_state.withColumn("guest", F.lit(True))
            )
        routed = spread(routed.drop("graph"), "block", self.n_blocks)
        blocks = nodes.groupBy("block").cogroup(routed.groupBy("block"))
        # Spark inspects the function's arity and would mistake a bound or default parameter for the grouping key.
        return blocks.applyInArrow(
            lambda nodes, block_state: update(nodes, block_state), schema
        )

    def pooled(self, pools: DataFrame) -> BlockGraph:
        """Merge blocks into larger ones using a ``block`` to ``pool`` mapping. Hub adjacency lists are unchanged."""
        pools = lookup(pools)
        nodes, routing = (
            df.join(pools, "block")
            .withColumn("block", F.col("pool"))
            .select(df.columns)
            for df in (self.nodes, self.seats)
        )
        n_pools = pools.select("pool").distinct().count()
        routing = materialize(routing.distinct())
        return replace(
            self,
            nodes=nodes,
            seats=routing,
            n_blocks=n_pools,
            is_pooled=True,
            held_lists=None,
        )


def block_graph(nodes: DataFrame, edges: DataFrame) -> BlockGraph:
    """Partition ``(graph, node, block)`` nodes and materialized undirected ``(graph, src, dst, weight)`` edges."""
    keys = ["graph", "node"]
    arcs = edges.selectExpr(
        "graph", "stack(2, src, dst, dst, src) AS (node, target)", "weight"
    )
    if _may_have_hubs(arcs, 2 * edges.count()):
        degrees = arcs.groupBy(*keys).agg(
            F.count("*").alias("n_edges"), F.sum("weight").alias("strength")
        )
        nodes = nodes.join(degrees, keys, "left").fillna(
            {"n_edges": 0, "strength": 0.0}
        )
        nodes = materialize(nodes.withColumn("hub", F.col("n_edges") > MAX_NODE_EDGES))
        if not nodes.filter("hub").isEmpty():
            target_nodes = nodes.selectExpr(
                "graph", "node AS target", "block AS far_block", "hub AS far_hub"
            )
            arcs = arcs.join(nodes.select(*keys, "block", "hub"), keys).join(
                target_nodes, ["graph", "target"]
            )
            arcs = arcs.filter("NOT hub OR far_hub OR block = far_block")
        nodes = _add_adjacency_lists(nodes, arcs)
    else:
        degrees = {
            "n_edges": F.size("targets").cast("bigint"),
            "strength": row_sum("weights"),
            "hub": F.lit(False),
        }
        nodes = _add_adjacency_lists(nodes, arcs).withColumns(degrees)
    nodes = materialize(nodes)
    has_hubs, *sizes = nodes.selectExpr(
        "bool_or(hub)", "max(block) + 1", "count(*)", "sum(n_edges)", "sum(strength)"
    ).first()
    routing = nodes.selectExpr(
        "graph", "block", "explode(array_append(targets, node)) AS node"
    ).distinct()
    return BlockGraph(
        nodes, materialize(routing), bool(has_hubs), *(size or 0 for size in sizes)
    )


def _may_have_hubs(arcs: DataFrame, n_arcs: int) -> bool:
    """Check whether any hash bucket of nodes exceeds ``MAX_NODE_EDGES`` arcs. Much cheaper than counting per node."""
    n_buckets = int(n_arcs / (BUCKET_SHARE * MAX_NODE_EDGES)) + 1
    bucket_counts = arcs.groupBy(
        F.expr(f"pmod(xxhash64(graph, node), {n_buckets})")
    ).count()
    return (bucket_counts.agg(F.max("count")).first()[0] or 0) > MAX_NODE_EDGES


def _add_adjacency_lists(nodes: DataFrame, arcs: DataFrame) -> DataFrame:
    """Add each node's ``targets`` and ``weights``, sorted by target. Nodes and arcs are combined in one shuffle."""
    keys = ["graph", "node"]
    node_attrs = nodes.select(*keys, F.struct(*nodes.drop(*keys).columns).alias("own"))
    rows = (
        arcs.select(*keys, "target", "weight")
        .dropna(subset=keys)
        .unionByName(node_attrs, allowMissingColumns=True)
    )
    # Repartition first: a task holds few arcs per node, so map-side aggregation would only add overhead.
    grouped = (
        rows.repartition(*keys)
        .groupBy(*keys)
        .agg(
            F.expr("collect_list(own) AS owners"),
            F.expr(
                "sort_array(collect_list(if(own IS NULL, struct(target, weight), NULL))) AS arcs"
            ),
        )
    )
    return grouped.selectExpr(
        *keys, "inline(owners)", "arcs.target AS targets", "arcs.weight AS weights"
    )


def build_block_graph(neighbors: DataFrame, edges: DataFrame) -> BlockGraph:
    """Build a graph from materialized neighbour lists and connectivities, using the search tiles as blocks.

    If all of a node's neighbours are duplicates of it, ``original`` is the lowest id among the node and those
    duplicates. Otherwise it is the node's own id.
    """
    original_expr = (
        "if(array_max(distances) = 0, least(id, array_min(neighbors)), id) AS original"
    )
    nodes = neighbors.selectExpr(
        "0 AS graph", "id AS node", "tile AS block", original_expr
    )
    return block_graph(nodes, edges.withColumn("graph", F.lit(0)))


def build_graph_from_neighbors(neighbors: DataFrame, n_neighbors: int) -> BlockGraph:
    """Compute edge weights from materialized neighbour lists and build the block graph."""
    return build_block_graph(
        neighbors, materialize(compute_connectivities(neighbors, n_neighbors))
    )
