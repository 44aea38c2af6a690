"""Louvain and Leiden moves implemented as joins and aggregations, for nodes and graphs too large for a single task.

``state`` has ``run, node, degree, community``. ``arcs`` has ``run, node, other, weight`` for every edge of the nodes
that may move. ``penalty`` is the run's resolution divided by its total degree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytolake.operators.local_moving import MIN_GAIN
from cytolake.operators.ranking import add_running_totals
from cytolake.runtime import lookup, materialize

NODE_KEYS = ["run", "node"]
# A component extends at most 2 ** POINTER_JUMPS - 1 edges from its root.
POINTER_JUMPS = 2


def run_move_round(
    state: DataFrame, arcs: DataFrame, penalty: Column, salt: str
) -> DataFrame | None:
    """Run one round of simultaneous moves and return the materialized state, or None if no move has a positive gain.

    As in the task-local version, a move is applied only if its gain would stay positive were all higher-priority
    moves applied too, so the quality increases every round. A node that moves to a singleton community gets a new
    community id, hashed from its node id and ``salt``.
    """
    proposals = lookup(_propose_moves(state, arcs, penalty, salt))
    if not (n_proposals := proposals.count()):
        return None
    neighbor_moves = proposals.selectExpr(
        "run", "node AS other", "struct(old, new, turn) AS rival"
    )
    conflicts = (
        arcs.join(proposals, NODE_KEYS)
        .join(neighbor_moves, ["run", "other"])
        .filter("rival.turn < turn")
    )
    losses = conflicts.groupBy(NODE_KEYS).agg(
        F.expr("sum(weight * (int(rival.old = new) + int(rival.new = old))) AS harm")
    )
    ranked = proposals
    for side in ("old", "new"):
        ranked = add_running_totals(
            ranked,
            ["run", side],
            "turn",
            {f"{side}_degree": F.col("degree")},
            n_proposals,
        )
    degree_cost = "cost * (old_degree_through - degree + (new_degree_through - degree))"
    moves = (
        ranked.join(losses, NODE_KEYS, "left")
        .filter(f"gain > nvl(harm, 0) + {degree_cost}")
        .select(*NODE_KEYS, "new")
    )
    new_state = state.join(moves, NODE_KEYS, "left").withColumn(
        "community", F.coalesce("new", "community")
    )
    return materialize(new_state.select(state.columns))


def _propose_moves(
    state: DataFrame, arcs: DataFrame, penalty: Column, salt: str
) -> DataFrame:
    """Return each node's best move if its gain is positive. ``turn`` orders moves by descending gain per degree."""
    totals = state.groupBy("run", "community").agg(F.sum("degree").alias("total"))
    memberships = state.select(*NODE_KEYS, "degree", "community").join(
        totals, ["run", "community"]
    )
    current = memberships.withColumn("cost", penalty * F.col("degree")).selectExpr(
        *NODE_KEYS, "degree", "cost", "community AS old", "total - degree AS old_total"
    )
    community_weights = (
        arcs.join(
            memberships.selectExpr("run", "node AS other", "community", "total"),
            ["run", "other"],
        )
        .groupBy(*NODE_KEYS, "community")
        .agg(F.expr("sum(weight) AS pull"), F.expr("max(total) AS total"))
    )
    best_moves = (
        community_weights.join(current, NODE_KEYS)
        .groupBy(current.columns)
        .agg(
            F.expr(
                "max(struct(pull - cost * total AS value, community)) FILTER (WHERE community != old) AS best"
            ),
            F.expr("sum(if(community = old, pull, 0)) - cost * old_total AS staying"),
        )
    )
    return best_moves.selectExpr(
        *[*NODE_KEYS, "degree", "cost", "old"],
        f"if(best.value > 0, best.community, xxhash64(node, '{salt}')) AS new",
        f"greatest(best.value, 0) - staying - {MIN_GAIN}D * degree AS gain",
        "struct(-try_divide(gain, degree) AS negated, node) AS turn",
    ).filter("gain > 0")


def find_connected_components(
    state: DataFrame, arcs: DataFrame, penalty: Column
) -> DataFrame:
    """Add each node's ``part``: a connected subset of its community, identified by the id of its root node.

    Each node's parent is the neighbour in its community with the highest gain. The parent pointers form trees rooted
    at mutual pairs, and a few rounds of pointer jumping assign nearby nodes to each root. The rest stay singletons.
    """
    neighbor_state = state.selectExpr(
        "run", "node AS other", "community", "degree AS other_degree"
    )
    internal = arcs.join(state, NODE_KEYS).join(
        neighbor_state, ["run", "other", "community"]
    )
    gains = internal.withColumn(
        "gain", F.col("weight") - penalty * F.expr("degree * other_degree")
    ).filter("gain > 0")
    best_parent = F.expr(
        "max_by(other, struct(gain, xxhash64(least(node, other), greatest(node, other)))) AS parent"
    )
    parents = materialize(gains.groupBy(NODE_KEYS).agg(best_parent))
    pointers = parents.join(
        parents.toDF("run", "parent", "beyond"), ["run", "parent"]
    ).selectExpr(
        *NODE_KEYS,
        "beyond = node AND node < parent AS arrived",
        "if(arrived, node, parent) AS ancestor",
    )
    for _ in range(POINTER_JUMPS):
        jumps = pointers.toDF("run", "via", "arrived", "ancestor")
        pointers = (
            pointers.selectExpr(*NODE_KEYS, "ancestor AS via")
            .join(jumps, ["run", "via"])
            .select(pointers.columns)
        )
    components = pointers.filter("arrived").select(*NODE_KEYS, "ancestor")
    return state.join(components, NODE_KEYS, "left").selectExpr(
        *state.columns, "nvl(ancestor, node) AS part"
    )
