"""Louvain (Blondel et al. 2008) and Leiden (Traag et al. 2019) community detection on a partitioned graph.

Each level of the hierarchy runs as one Spark job covering all methods and resolutions. Each block runs local moving
on its own nodes, using the communities of their neighbours in other blocks, and groups them into subcommunities
("parts"). Joins then contract the parts into the next level's nodes, which are repartitioned into blocks. Once the
contracted graph is small, one task per clustering runs the remaining levels, and the labels are propagated back to
the cells.

The first level uses the input graph's blocks. In a large graph, adjacent blocks are coalesced into pools to reduce
the edge cut. A pool also runs the next levels locally, which avoids shuffling a graph that has barely shrunk. No later
task receives more than ``MAX_TASK_EDGES`` edges: if blocks of that size no longer shrink the graph, or cannot hold a
single node, the level is computed entirely with joins. Hubs, whose edges span several blocks, are moved with the same
joins at every level until no move improves modularity.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytolake.config import ClusteringConfig
from cytolake.functions.arrays import flat, lengths, to_lists
from cytolake.functions.values import array_literal
from cytolake.operators.graph import BlockGraph, block_graph
from cytolake.operators.join_moves import find_connected_components, run_move_round
from cytolake.operators.local_moving import Subgraph, first_occurrence_indices
from cytolake.operators.neighbors import MAX_SPACES
from cytolake.operators.ranking import add_running_totals
from cytolake.runtime import collect_bounded, lookup, materialize, spread

# Each iteration restarts at the cell level, initialized with the previous iteration's communities.
ITERATIONS = 2
# One refinement pass shrinks a graph only about fourfold, too little to justify a level's shuffles.
# If the graph is too large for one task, refinement repeats until convergence instead.
REFINEMENTS_PER_LEVEL = 3
MAX_TASK_EDGES = 500_000
# Target number of pools when coalescing a large graph's blocks, and the maximum number of blocks per pool.
N_POOLS = 24
MAX_POOLED_BLOCKS = 32
# Pools merge their parts until the internal arcs of all pools fit in this fraction of one task's edge limit.
INNER_ARCS_SHARE = 0.25
# Contraction has stalled if more than this fraction of the edges remains. Also caps one node's share of a block.
STALLED_SHARE = 0.75
# Over-clustering resolution, keyed by an exclusive upper bound on the cell count.
FINE_RESOLUTIONS = {
    5_000: 5.0,
    20_000: 10.0,
    40_000: 15.0,
    100_000: 20.0,
    200_000: 25.0,
    math.inf: 30.0,
}

PARTS_SCHEMA = (
    "run int, block int, part bigint, community bigint, degree double, "
    "members array<bigint>, targets array<bigint>, weights array<double>"
)


@dataclass(frozen=True)
class ClusteringSpec:
    """A clustering method and its resolution.

    ``leiden`` uses the edge weights and keeps communities connected; ``louvain`` counts each edge as 1.
    """

    method: str
    resolution: float
    suffix: str = ""

    def __post_init__(self):
        if self.method not in ("leiden", "louvain"):
            raise ValueError(f"Unknown community method {self.method!r}")

    @property
    def name(self) -> str:
        return f"{self.method}_{float(self.resolution)}{self.suffix}"


def build_clustering_grid(
    config: ClusteringConfig, suffix: str = ""
) -> list[ClusteringSpec]:
    """Return a spec for each combination of enabled method and configured resolution."""
    methods = [method for method in ("leiden", "louvain") if getattr(config, method)]
    return [
        ClusteringSpec(method, resolution, suffix)
        for method in methods
        for resolution in config.resolutions
    ]


def over_clustering(n_cells: int) -> ClusteringSpec:
    """Return a spec fine-grained enough for majority voting, with a resolution that grows with the cell count."""
    return ClusteringSpec(
        "leiden",
        next(value for limit, value in FINE_RESOLUTIONS.items() if n_cells < limit),
    )


@dataclass(frozen=True)
class _RunParams:
    """Parameters of one clustering run, passed to each task."""

    leiden: bool
    penalty: float


class _Level(NamedTuple):
    """One hierarchy level: ``parts`` with their degrees, part-to-node ``arcs``, and node-to-part ``membership``.

    ``size`` is an upper bound on the size of any single clustering's contracted graph.
    """

    parts: DataFrame
    arcs: DataFrame
    membership: DataFrame
    size: float


def find_communities(
    graph: BlockGraph, clusterings: Sequence[ClusteringSpec], seed: int = 0
) -> DataFrame:
    """Detect communities and return one row per node and clustering.

    The columns are ``id, cluster_col, cluster_type, resolution, cluster, cluster_size``.
    Clusters are labelled ``0``, ``1``, ... by descending size, with ties broken by smallest member id.
    """
    if not clusterings:
        raise ValueError("No clustering is switched on")
    runs = []
    for clustering in clusterings:
        leiden = clustering.method == "leiden"
        total = graph.total_strength if leiden else graph.total_degree
        runs.append(_RunParams(leiden, clustering.resolution / (total or 1)))
    is_weighted = array_literal([run.leiden for run in runs], "boolean")
    cells = graph.nodes.select(
        "*", F.posexplode(is_weighted).alias("run", "weighted")
    ).selectExpr(
        "graph", "run", "node", "hub", "if(weighted, strength, n_edges) AS degree"
    )
    run_metadata = array_literal(
        [
            {
                "cluster_col": c.name,
                "cluster_type": c.method,
                "resolution": c.resolution,
            }
            for c in clusterings
        ],
        "struct<cluster_col: string, cluster_type: string, resolution: double>",
    )
    graph = _coalesce_blocks(graph, graph.nodes.selectExpr("block", "0 AS space"))
    assignments = _cluster(graph, cells, runs, seed).withColumn(
        "clustering", run_metadata[F.col("run")]
    )
    return assignments.selectExpr(
        "node AS id", "clustering.*", "cluster", "cluster_size"
    )


def find_communities_per_space(
    graph: BlockGraph, spaces: DataFrame, clustering: ClusteringSpec, seed: int = 0
) -> DataFrame:
    """Cluster and label each space independently, returning ``space, id, cluster, cluster_size``.

    ``spaces`` maps each ``id`` to its zero-based ``space``. Spaces must not share edges or blocks.
    """
    leiden = clustering.method == "leiden"
    run_nodes = graph.nodes.join(
        spaces.selectExpr("id AS node", "space AS run"), "node"
    )
    degree = F.col("strength" if leiden else "n_edges").cast("double").alias("degree")
    cells = materialize(run_nodes.select("graph", "run", "node", "hub", degree))
    totals = dict(
        zip(
            *collect_bounded(cells.groupBy("run").sum("degree"), MAX_SPACES, "spaces")
            .to_pydict()
            .values()
        )
    )
    runs = [
        _RunParams(leiden, clustering.resolution / (totals.get(run) or 1))
        for run in range(max(totals, default=0) + 1)
    ]
    graph = _coalesce_blocks(graph, run_nodes.selectExpr("block", "run AS space"))
    return _cluster(graph, cells, runs, seed).selectExpr(
        "run AS space", "node AS id", "cluster", "cluster_size"
    )


def _is_large(graph: BlockGraph) -> bool:
    return graph.total_degree > 2 * MAX_TASK_EDGES


def _coalesce_blocks(graph: BlockGraph, block_spaces: DataFrame) -> BlockGraph:
    """Coalesce a large graph's adjacent blocks within each space, given a ``block`` to ``space`` mapping."""
    pool_size = min(graph.n_blocks // N_POOLS + 1, MAX_POOLED_BLOCKS)
    if pool_size == 1 or not _is_large(graph):
        return graph
    pool_expr = f"int(space * {graph.n_blocks // pool_size + 1} + block DIV {pool_size}) AS pool"
    return graph.pooled(block_spaces.distinct().selectExpr("block", pool_expr))


def _cluster(
    graph: BlockGraph, cells: DataFrame, runs: list[_RunParams], seed: int
) -> DataFrame:
    """Compute ``cluster`` and ``cluster_size`` for each ``(run, node)`` in ``cells``."""
    state = cells.withColumns({"community": F.col("node"), "total": F.col("degree")})
    with graph.held() as cached_graph:
        for iteration in range(ITERATIONS):
            labels = materialize(
                _run_iteration(cached_graph, state, runs, seed * ITERATIONS + iteration)
            )
            state = _with_community_totals(cells.join(labels, ["run", "node"]))

    sizes = labels.groupBy("run", "community").agg(
        F.expr("count(*) AS cluster_size"), F.expr("min(node) AS first")
    )
    with_sort_key = sizes.withColumn(
        "order", F.expr("struct(-cluster_size AS negated, first)")
    )
    ranked = add_running_totals(
        with_sort_key, ["run"], "order", {"place": F.lit(1)}, graph.n_nodes
    )
    cluster_names = lookup(
        ranked.selectExpr(
            "run", "community", "cluster_size", "string(place_through - 1) AS cluster"
        )
    )
    return labels.join(cluster_names, ["run", "community"])


def pivot_clusterings(
    communities: DataFrame, clusterings: Sequence[ClusteringSpec]
) -> DataFrame:
    """Pivot to one row per ``id``, with a label column named after each clustering."""
    label_cols = [
        F.max(F.when(F.col("cluster_col") == c.name, F.col("cluster"))).alias(c.name)
        for c in clusterings
    ]
    return communities.groupBy("id").agg(*label_cols)


def _with_community_totals(state: DataFrame) -> DataFrame:
    totals = state.groupBy("run", "community").agg(F.sum("degree").alias("total"))
    return state.join(totals, ["run", "community"])


def _penalty(runs: list[_RunParams]) -> Column:
    return array_literal([run.penalty for run in runs], "double")[F.col("run")]


def _move_hubs(
    graph: BlockGraph,
    state: DataFrame,
    runs: list[_RunParams],
    seed: int = 0,
    depth: int = 0,
) -> DataFrame:
    """Move hubs between communities until convergence, summing their modularity gains across all blocks."""
    state = materialize(state.drop("total"))
    all_arcs = graph.nodes.selectExpr(
        "graph",
        "node AS other",
        "inline(arrays_zip(targets, weights)) AS (node, weight)",
    )
    arcs = all_arcs.join(lookup(state.filter("hub").select("run", "node")), "node")
    if depth:
        arcs = arcs.filter("graph = run")
    else:
        is_weighted = array_literal([run.leiden for run in runs], "boolean")[
            F.col("run")
        ]
        arcs = arcs.withColumn(
            "weight", F.when(is_weighted, F.col("weight")).otherwise(1.0)
        )
    arcs = materialize(arcs.drop("graph"))
    for round_idx in itertools.count():
        if (
            updated := run_move_round(
                state, arcs, _penalty(runs), f"{seed} {depth} {round_idx}"
            )
        ) is None:
            return _with_community_totals(state)
        state = updated


def _build_level_by_blocks(
    graph: BlockGraph, state: DataFrame, runs: list[_RunParams], seed: int, depth: int
) -> _Level:
    if graph.has_hubs:
        state = _move_hubs(graph, state, runs, seed, depth)
    max_arcs = (
        INNER_ARCS_SHARE * MAX_TASK_EDGES / graph.n_blocks if graph.is_pooled else None
    )
    options = {
        "contracted": depth > 0,
        "thorough": _is_large(graph),
        "max_arcs": max_arcs,
    }
    group_block = functools.partial(_group_block, runs=runs, seed=seed, **options)
    parts = materialize(graph.step(state, group_block, PARTS_SCHEMA))
    return _Level(
        parts,
        parts.selectExpr(
            "run",
            "part AS near",
            "inline(arrays_zip(targets, weights)) AS (member, weight)",
        ),
        parts.selectExpr("run", "explode(members) AS member", "part"),
        _max_run_size(parts.selectExpr("run", "1 + size(targets) AS size")),
    )


def _level_by_joins(
    nodes: DataFrame, edges: DataFrame, runs: list[_RunParams], seed: int, depth: int
) -> _Level | None:
    """Build a level by moving all nodes in parallel until some merge. Return None if all converge as singletons."""
    arcs = edges.selectExpr(
        "run", "stack(2, src, dst, dst, src) AS (node, other)", "weight"
    )
    for round_idx in itertools.count():
        updated = run_move_round(
            nodes, arcs, _penalty(runs), f"{seed} {depth} {round_idx}"
        )
        nodes = nodes if updated is None else updated
        parts = materialize(find_connected_components(nodes, arcs, _penalty(runs)))
        if not parts.filter("part != node").isEmpty():
            src_parts = parts.selectExpr("run", "node AS src", "part AS near")
            outgoing = edges.join(src_parts, ["run", "src"]).withColumnRenamed(
                "dst", "member"
            )
            return _Level(
                parts,
                outgoing,
                parts.selectExpr("run", "node AS member", "part"),
                math.inf,
            )
        if updated is None:
            return None


def _cut_into_blocks(
    nodes: DataFrame, edges: DataFrame, max_run_edges: int
) -> BlockGraph | None:
    """Partition each clustering's graph into blocks of at most ``MAX_TASK_EDGES`` arcs.

    Nodes are ordered by their previous block to preserve locality. Return None if a single node has too many arcs.
    """
    arc_counts = (
        edges.selectExpr("run", "explode(array(src, dst)) AS node")
        .groupBy("run", "node")
        .count()
    )
    with_counts = materialize(
        nodes.join(arc_counts, ["run", "node"]).withColumn(
            "order", F.struct("block", "node")
        )
    )
    max_node_arcs = with_counts.agg(F.max("count")).first()[0]
    if max_node_arcs > STALLED_SHARE * MAX_TASK_EDGES:
        return None
    stride = MAX_TASK_EDGES - max_node_arcs
    cumulative = add_running_totals(
        with_counts, ["run"], "order", {"arcs": F.col("count")}, 2 * max_run_edges
    )
    block = F.expr(
        f"int(run * {2 * max_run_edges // stride + 1} + arcs_through DIV {stride})"
    )
    partitioned = cumulative.withColumn("block", block).selectExpr(
        *nodes.columns, "run AS graph"
    )
    return block_graph(partitioned, edges.withColumnRenamed("run", "graph"))


def _run_iteration(
    graph: BlockGraph, state: DataFrame, runs: list[_RunParams], seed: int
) -> DataFrame:
    """Run one pass over all hierarchy levels and return ``(run, node, community)`` for each cell."""
    level = _build_level_by_blocks(graph, state, runs, seed, 0)
    memberships = []
    size = math.inf
    while True:
        memberships.append(level.membership)
        nodes, edges = _contract_graph(level)
        if level.size <= MAX_TASK_EDGES:
            break
        nodes, edges = _drop_converged_nodes(
            materialize(nodes), materialize(edges), runs
        )
        prev_size = size
        size = _max_run_size(edges.selectExpr("run", "1 AS size"))
        if size <= MAX_TASK_EDGES:
            break
        nodes, edges, depth = materialize(nodes), materialize(edges), len(memberships)
        has_stalled = graph is not None and size > STALLED_SHARE * prev_size
        graph = None if has_stalled else _cut_into_blocks(nodes, edges, size)
        if graph is not None:
            state = _with_community_totals(
                graph.nodes.select("graph", "run", "node", "hub", "degree", "community")
            )
            level = _build_level_by_blocks(graph, state, runs, seed, depth)
        elif (level := _level_by_joins(nodes, edges, runs, seed, depth)) is None:
            nodes, edges = nodes.limit(0), edges.limit(0)
            break

    by_run = [spread(df, "run", len(runs)).groupBy("run") for df in (nodes, edges)]
    top_labels = (
        by_run[0]
        .cogroup(by_run[1])
        .applyInArrow(
            lambda nodes, edges: _finish(nodes, edges, runs, seed),
            "run int, node bigint, community bigint",
        )
    )
    return functools.reduce(_propagate_labels, reversed(memberships), top_labels)


def _max_run_size(sizes: DataFrame) -> int:
    return (
        sizes.groupBy("run")
        .agg(F.sum("size").alias("size"))
        .agg(F.max("size"))
        .first()[0]
        or 0
    )


def _contract_graph(level: _Level) -> tuple[DataFrame, DataFrame]:
    """Contract each part into one node and return the nodes and edges. A hub's part has rows from several blocks."""
    nodes = level.parts.groupBy("run", F.col("part").alias("node")).agg(
        F.expr("min(block) AS block"),
        F.expr("min(community) AS community"),
        F.expr("sum(degree) AS degree"),
    )
    edges = (
        level.arcs.join(level.membership, ["run", "member"])
        .filter("near != part")
        .groupBy(
            F.expr("run AS run"),
            F.expr("least(near, part) AS src"),
            F.expr("greatest(near, part) AS dst"),
        )
        .agg(F.sum("weight").alias("weight"))
    )
    return nodes, edges


def _drop_converged_nodes(
    nodes: DataFrame, edges: DataFrame, runs: list[_RunParams]
) -> tuple[DataFrame, DataFrame]:
    """Drop nodes that are already final communities, as they would keep the graph from shrinking.

    Modularity gains are additive, so a node that gains nothing by merging with any single neighbour also gains
    nothing by merging with several.
    """
    src_nodes, dst_nodes = (
        nodes.selectExpr("run", f"node AS {end}", f"degree AS {end}_degree")
        for end in ("src", "dst")
    )
    with_degrees = edges.join(src_nodes, ["run", "src"]).join(dst_nodes, ["run", "dst"])
    improving_edges = with_degrees.filter(
        F.col("weight") > _penalty(runs) * F.col("src_degree") * F.col("dst_degree")
    )
    active_ids = improving_edges.selectExpr(
        "run", "explode(array(src, dst)) AS node"
    ).distinct()
    converged_ids = lookup(
        nodes.select("run", "node").join(active_ids, ["run", "node"], "left_anti")
    )
    for end in ("src", "dst"):
        edges = edges.join(converged_ids.toDF("run", end), ["run", end], "left_anti")
    return nodes.join(converged_ids, ["run", "node"], "left_anti"), edges


def _propagate_labels(labels: DataFrame, membership: DataFrame) -> DataFrame:
    joined = membership.join(
        labels.withColumnRenamed("node", "part"), ["run", "part"], "left"
    )
    return joined.selectExpr(
        "run", "member AS node", "nvl(community, part) AS community"
    )


def _group_block(
    nodes: pa.Table,
    seats: pa.Table,
    runs: list[_RunParams],
    seed: int,
    contracted: bool,
    thorough: bool,
    max_arcs: float | None,
) -> pa.Table:
    """Run local moving on one block and return one row per clustering and resulting part.

    ``seats`` holds the per-run state of the block's nodes and their neighbours.
    """
    block = nodes["block"][0]
    nodes = nodes.sort_by("node")
    ids = np.unique(seats["node"])
    own = np.searchsorted(ids, nodes["node"])
    sources = np.repeat(own, lengths(nodes["targets"]))
    targets = np.searchsorted(ids, flat(nodes["targets"]))

    results = []
    for run_id in pc.unique(seats["run"]):
        run = runs[run_id.as_py()]
        state = seats.filter(pc.equal(seats["run"], run_id)).sort_by("node")
        weights = (
            flat(nodes["weights"])
            if run.leiden or contracted
            else np.ones(len(targets))
        )
        # Hubs were already moved. Keep them fixed here so that nodes from any block can join their parts.
        hub = np.asarray(state["hub"])
        movable = np.random.default_rng([seed, block.as_py()]).permutation(
            own[~hub[own]]
        )
        graph = Subgraph(
            sources, targets, weights, np.asarray(state["degree"]), movable, run.penalty
        )

        old_labels, first_idx, community = np.unique(
            state["community"], return_index=True, return_inverse=True
        )
        refine = functools.partial(
            _refine_partition, own=own, hub=hub, leiden=run.leiden, thorough=thorough
        )
        community, part = _optimize_communities(
            graph,
            community,
            np.asarray(state["total"])[first_idx],
            refine,
            own,
            hub,
            max_arcs,
        )
        # Label a new community with the bitwise complement of a member's id to avoid collisions with other blocks.
        label = np.where(
            community < len(old_labels),
            old_labels.take(community, mode="clip"),
            ~ids[first_occurrence_indices(community)],
        )
        rows = _build_part_rows(graph, part, label, own, hub, ids)
        n_parts = len(rows["part"])
        results.append(
            pa.table(
                {
                    "run": pa.repeat(run_id, n_parts),
                    "block": pa.repeat(block, n_parts),
                    **rows,
                }
            )
        )
    return pa.concat_tables(results)


def _optimize_communities(
    graph: Subgraph,
    community: np.ndarray,
    totals: np.ndarray,
    parts: Callable[[Subgraph, np.ndarray], np.ndarray],
    own: np.ndarray,
    hub: np.ndarray,
    max_arcs: float | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's community and part after local moving and refinement.

    If ``max_arcs`` is set, contract and repeat until nothing merges or at most ``max_arcs`` internal arcs remain.
    A part that contains a hub stays fixed because the block has only some of its edges.
    """
    part = np.arange(len(community))
    is_local = np.isin(np.arange(len(community)), own)
    while True:
        prev_community = community
        community = graph.move_nodes(community, totals)[part]
        merged = parts(graph, community)
        if max_arcs is None or np.array_equal(merged[part], part):
            return community, merged[part]
        size = max(len(totals), community.max() + 1)
        totals = np.pad(totals, (0, size - len(totals))) + np.bincount(
            community, graph.degree, size
        )
        totals -= np.bincount(prev_community, graph.degree, size)
        graph, part = graph.contract(merged), merged[part]
        if np.count_nonzero(is_local[graph.targets]) <= max_arcs:
            return community, part
        graph = replace(
            graph, movable=graph.movable[~np.isin(graph.movable, part[hub])]
        )


def _refine_partition(
    graph: Subgraph,
    community: np.ndarray,
    own: np.ndarray,
    hub: np.ndarray,
    leiden: bool,
    thorough: bool,
) -> np.ndarray:
    """Assign each node a part: its community within the block for Louvain, or a connected subcommunity for Leiden."""
    part = np.arange(len(community))
    if not leiden:
        part[own] = own[first_occurrence_indices(community[own])]
        return part
    joinable = hub | np.isin(part, own)
    # Refinement only uses intra-community arcs to joinable nodes, so drop the rest.
    graph = graph.contract(
        part,
        joinable[graph.targets]
        & (community[graph.sources] == community[graph.targets]),
    )
    for _ in itertools.count() if thorough else range(REFINEMENTS_PER_LEVEL):
        merged = graph.refine(community, joinable)
        if np.array_equal(merged[part], part):
            break
        graph, part = graph.contract(merged), merged[part]
    return part


def _build_part_rows(
    graph: Subgraph,
    part: np.ndarray,
    label: np.ndarray,
    own: np.ndarray,
    hub: np.ndarray,
    ids: np.ndarray,
) -> dict:
    """Return the members and aggregated edges of each part.

    Each edge is emitted once: by the non-hub endpoint if exactly one is a hub, otherwise by the smaller endpoint.
    """
    src, dst = graph.sources, graph.targets
    contracted = graph.contract(
        part, arcs=np.where(hub[src] == hub[dst], src < dst, hub[dst])
    )
    representatives, n_members = np.unique(part[own], return_counts=True)
    n_edges = np.bincount(contracted.sources, minlength=len(ids))[representatives]
    return {
        "part": ids[representatives],
        "community": label[representatives],
        "degree": np.bincount(part[own], graph.degree[own])[representatives],
        "members": to_lists(ids[own[np.argsort(part[own])]], n_members),
        "targets": to_lists(ids[contracted.targets], n_edges),
        "weights": to_lists(contracted.weights, n_edges),
    }


def _finish(
    nodes: pa.Table, edges: pa.Table, runs: list[_RunParams], seed: int
) -> pa.Table:
    """Run one clustering's remaining levels in memory and label each community with its smallest node id."""
    nodes, edges = nodes.sort_by("node"), edges.sort_by(
        [("src", "ascending"), ("dst", "ascending")]
    )
    run = runs[nodes["run"][0].as_py()]
    ids = np.asarray(nodes["node"])
    endpoints = [np.searchsorted(ids, edges[end]) for end in ("src", "dst")]
    arcs = (
        np.concatenate(endpoints),
        np.concatenate(endpoints[::-1]),
        np.tile(edges["weight"], 2),
    )
    order = np.random.default_rng(seed).permutation(len(ids))
    graph = Subgraph(*arcs, np.asarray(nodes["degree"]), order, run.penalty)

    community = first_occurrence_indices(nodes["community"])
    representative = np.arange(len(ids))
    while True:
        community = graph.move_nodes(community, np.bincount(community, graph.degree))[
            representative
        ]
        part = (
            graph.refine(community, np.ones(len(ids), bool))
            if run.leiden
            else first_occurrence_indices(community)
        )
        if np.array_equal(part[representative], representative):
            break
        graph = graph.contract(part)
        representative = part[representative]
    components = graph.connected_pieces(community)[representative]
    return pa.table(
        {
            "run": nodes["run"],
            "node": ids,
            "community": ids[first_occurrence_indices(components)],
        }
    )
