"""UMAP layout (McInnes et al. 2018) of a partitioned graph.

Blocks are first positioned hierarchically, using all edges of the coarsened graph at each level. Each block then runs
stochastic gradient descent epochs on its own cells, while their neighbours in other blocks and negative samples drawn
from all blocks stay fixed. Between epoch batches, a join sends every block the updated positions and new samples, so
the data is never collected in one place. A hub is updated by every block that has edges to it, and its new position
is the weighted mean of those updates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.functions.arrays import flat, lengths, to_lists, to_matrix
from cytolake.operators.graph import BlockGraph
from cytolake.runtime import lookup, materialize

# Similarity in the embedding is 1 / (1 + A * d ** (2 * B)), fitted to minimum distance 0.5 and spread 1.
A, B = 0.583, 1.334
STINTS = 5
EPOCHS_PER_STINT = 40
LEARNING_RATE = 0.5
NEGATIVE_SAMPLES = 5
MAX_PUSH = 4.0
# Number of random blocks that each cell is sent to as a negative sample in each epoch batch.
GUEST_VISITS = 3
PARTNER_POOL = 4096
# All of a node's gradients are applied at once, so they are scaled down above this total edge weight.
MAX_STRENGTH = 32.0
MAX_PLACED_GROUPS = 256
PLACEMENT_STEPS = 300


def compute_umap_layout(
    graph: BlockGraph, n_components: int = 2, seed: int = 0
) -> DataFrame:
    """Return ``(id, position)`` for every node, keeping graph neighbours close together."""
    positions = _initialize_positions(graph, n_components, seed)
    with graph.held() as cached_graph:
        for batch_index in range(STINTS):
            positions = _run_epoch_batch(
                cached_graph,
                positions,
                _EpochBatch(batch_index, seed, graph.n_nodes),
                n_components,
            )
    # Duplicate cells share one position; repulsion would spread them into a disc and imply that they differ.
    embedding = graph.nodes.selectExpr("node AS id", "original AS node").join(
        positions, "node"
    )
    return embedding.selectExpr("id", "CAST(position AS array<double>) AS position")


def _run_epoch_batch(
    graph: BlockGraph, positions: DataFrame, batch: _EpochBatch, n_components: int
) -> DataFrame:
    hash_exprs = [
        f"hash(node, {batch.seed}, {batch.number}, {replica})"
        for replica in range(GUEST_VISITS)
    ]
    target_blocks = ", ".join(
        f"pmod({hash_expr}, {graph.n_blocks or 1})" for hash_expr in hash_exprs
    )
    samples = positions.withColumn("block", F.expr(f"explode(array({target_blocks}))"))
    updated = graph.step(
        positions,
        batch.run,
        "node bigint, hub boolean, position array<float>, pull double",
        samples,
    )
    if graph.has_hubs:
        means = [
            F.expr(f"float(sum(position[{axis}] * pull) / sum(pull))")
            for axis in range(n_components)
        ]
        updated = updated.groupBy("node", "hub").agg(F.array(*means).alias("position"))
    return materialize(updated.drop("pull")).withColumn("graph", F.lit(0))


def _attractive_gradient(sq_dist: np.ndarray) -> np.ndarray:
    power_term = sq_dist ** (B - 1)
    return -2 * A * B * power_term / (1 + A * power_term * sq_dist)


def _repulsive_gradient(sq_dist: np.ndarray) -> np.ndarray:
    return 2 * B / ((0.001 + sq_dist) * (1 + A * sq_dist**B))


def _initialize_positions(graph: BlockGraph, n_components: int, seed: int) -> DataFrame:
    """Lay out groups of adjacent blocks from coarse to fine, then jitter each node around its block's position."""
    n_levels = max(1, math.ceil(math.log(graph.n_blocks or 1, MAX_PLACED_GROUPS)))
    fan_out = max(2, math.ceil(graph.n_blocks ** (1 / n_levels)))
    scale_factor = 0.5 / fan_out ** (1 / n_components)
    nodes = graph.nodes.selectExpr("graph", "node", "hub", "block AS group")
    block_links = graph.seats.join(nodes, "node").groupBy("block", "group").count()
    block_links = materialize(block_links) if n_levels > 1 else block_links
    group_positions = None
    for level in range(n_levels):
        group_size = fan_out ** (n_levels - 1 - level)
        links = block_links.groupBy(
            F.expr(f"block DIV {group_size} AS host"),
            F.expr(f"`group` DIV {group_size} AS guest"),
        )
        layout = _SiblingLayout(fan_out, scale_factor**level, n_components, seed)
        group_positions = _layout_level(
            links.agg(F.sum("count").alias("count")), group_positions, layout
        )

    jitter = [
        F.hash("node", F.lit(axis)) / 2**32 * scale_factor ** (n_levels - 1)
        for axis in range(n_components)
    ]
    position = F.array(
        *[F.col("place")[axis] + offset for axis, offset in enumerate(jitter)]
    ).cast("array<float>")
    return nodes.join(group_positions, "group").select(
        "graph", "node", "hub", position.alias("position")
    )


def _layout_level(
    links: DataFrame, parents: DataFrame | None, layout: _SiblingLayout
) -> DataFrame:
    """Compute ``(group, place)`` for one level from its ``(host, guest, count)`` links and the parent positions.

    A link to a non-sibling group is anchored at that group's parent in the first pass, and at the group in the second.
    """

    def layout_siblings(anchored_links: DataFrame) -> DataFrame:
        by_parent = anchored_links.groupBy("parent")
        return lookup(
            by_parent.applyInArrow(
                lambda table: layout.place(table), "group bigint, place array<double>"
            )
        )

    links = links.withColumn("parent", F.expr(f"host DIV {layout.fan_out}"))
    if parents is None:
        return layout_siblings(
            links.withColumns(
                dict.fromkeys(["centre", "place"], F.lit([0.0] * layout.n_components))
            )
        )
    links = links.join(parents.toDF("parent", "centre"), "parent")
    first_pass = layout_siblings(
        links.withColumn("group", F.expr(f"guest DIV {layout.fan_out}")).join(
            parents, "group"
        )
    )
    return layout_siblings(
        links.withColumn("group", F.col("guest")).join(first_pass, "group")
    )


class _ExternalLinks(NamedTuple):
    """Links to non-sibling groups: source group indices, link counts and fixed anchor positions."""

    groups: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray


@dataclass(frozen=True)
class _SiblingLayout:
    """Layout of ``fan_out`` sibling groups around their parent, at ``scale`` times the size of the top level."""

    fan_out: int
    scale: float
    n_components: int
    seed: int

    def place(self, links: pa.Table) -> pa.Table:
        """Position sibling groups from their links, each with the parent's ``centre`` and an anchor in ``place``."""
        links = links.sort_by([("host", "ascending"), ("guest", "ascending")])
        groups, sources = np.unique(links["host"], return_inverse=True)
        targets = np.asarray(links["guest"])
        counts = np.asarray(links["count"])
        centre = to_matrix(links["centre"])[0]
        internal = np.isin(targets, groups)
        adjacency = np.zeros((len(groups), len(groups)))
        adjacency[sources[internal], np.searchsorted(groups, targets[internal])] = (
            counts[internal]
        )
        external = _ExternalLinks(
            sources[~internal],
            counts[~internal],
            (to_matrix(links["place"])[~internal] - centre) / self.scale,
        )
        positions = _layout_groups(
            adjacency, external, self.n_components, np.random.default_rng(self.seed)
        )
        return pa.table(
            {"group": groups, "place": to_lists(centre + self.scale * positions)}
        )


def _layout_groups(
    adjacency: np.ndarray,
    external: _ExternalLinks,
    n_components: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Compute a force-directed layout of cell groups around the origin, using the mean force on each group's cells.

    Uses spectral initialization, rotated to align the groups with the anchors of their external links.
    """
    sizes = np.maximum(np.diag(adjacency), 1)
    fractions = sizes / sizes.sum()
    links = (adjacency + adjacency.T) / 2 * (1 - np.eye(len(sizes)))
    affinity = links + 0.01 * np.outer(sizes, fractions)
    sqrt_degree = np.sqrt(affinity.sum(axis=1))
    eigvecs = (
        np.linalg.eigh(affinity / np.outer(sqrt_degree, sqrt_degree))[1][:, ::-1][
            :, 1 : n_components + 1
        ]
        / sqrt_degree[:, None]
    )
    positions = rng.normal(scale=0.1, size=(len(sizes), n_components))
    positions[:, : eigvecs.shape[1]] += (
        10 * eigvecs / np.abs(eigvecs).max(initial=1e-12)
    )
    if len(external.groups):
        directions = external.anchors / (
            np.linalg.norm(external.anchors, axis=1, keepdims=True) + 1e-12
        )
        u, _, vt = np.linalg.svd(
            (positions[external.groups].T * external.counts) @ directions
        )
        positions = positions @ u @ vt
    for step in range(PLACEMENT_STEPS):
        deltas = positions[:, None] - positions[None]
        anchor_deltas = positions[external.groups] - external.anchors
        sq_dist = np.einsum("ijk,ijk->ij", deltas, deltas) + 0.01
        force = links / sizes[:, None] * _attractive_gradient(
            sq_dist
        ) + 6 * NEGATIVE_SAMPLES * fractions * _repulsive_gradient(sq_dist)
        updates = np.einsum("ij,ijk->ik", force, deltas)
        attraction = (
            external.counts
            / sizes[external.groups]
            * _attractive_gradient(
                np.einsum("ij,ij->i", anchor_deltas, anchor_deltas) + 0.01
            )
        )
        np.add.at(updates, external.groups, attraction[:, None] * anchor_deltas)
        positions += np.clip(updates, -1, 1) * (1 - step / PLACEMENT_STEPS)
    return positions - fractions @ positions


@dataclass(frozen=True)
class _EpochBatch:
    """The epochs that every block runs between two position synchronizations."""

    number: int
    seed: int
    n_nodes: int

    def run(self, nodes: pa.Table, positions: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("node")
        positions = positions.sort_by("node")
        replicas = positions.filter(~np.asarray(positions["guest"]))
        samples = positions.filter(positions["guest"])
        if not nodes:
            return replicas.select(["node", "hub", "position"]).append_column(
                "pull", pa.array([], pa.float64())
            )
        rng = np.random.default_rng([self.seed, self.number, nodes["block"][0].as_py()])
        local_idx = np.searchsorted(replicas["node"], nodes["node"])
        sources = np.repeat(local_idx, lengths(nodes["targets"]))
        weights = flat(nodes["weights"])
        targets = np.searchsorted(replicas["node"], flat(nodes["targets"]))
        is_hub = np.asarray(replicas["hub"])
        to_remote_hub = (
            is_hub[targets] & ~is_hub[sources] & ~np.isin(targets, local_idx)
        )
        sources, targets = np.append(sources, targets[to_remote_hub]), np.append(
            targets, sources[to_remote_hub]
        )
        weights = np.append(weights, weights[to_remote_hub])
        degree = np.bincount(sources, weights, replicas.num_rows)
        damping = MAX_STRENGTH / np.maximum(degree, MAX_STRENGTH)
        remote_samples = samples.filter(~np.isin(samples["node"], nodes["node"]))
        coords = to_matrix(
            pa.concat_tables([replicas, remote_samples])["position"]
        ).T.copy()

        def apply_gradient(
            heads: np.ndarray, tails: np.ndarray, gradient_fn, learning_rate: float
        ) -> None:
            deltas = coords.take(heads, axis=1) - coords.take(tails, axis=1)
            gradients = np.clip(
                deltas * gradient_fn((deltas * deltas).sum(axis=0)), -MAX_PUSH, MAX_PUSH
            )
            for axis_coords, gradient in zip(coords, gradients):
                axis_coords[: len(degree)] += (
                    learning_rate * damping * np.bincount(heads, gradient, len(degree))
                )

        for epoch in range(
            self.number * EPOCHS_PER_STINT, (self.number + 1) * EPOCHS_PER_STINT
        ):
            learning_rate = LEARNING_RATE * (1 - epoch / (STINTS * EPOCHS_PER_STINT))
            active = np.flatnonzero(rng.random(len(weights)) < weights)
            # Only the source of an edge is updated, so double the rate to account for both directions.
            apply_gradient(
                sources[active],
                targets[active],
                _attractive_gradient,
                2 * learning_rate,
            )
            # A uniform sample of all cells falls in this block with probability proportional to its size.
            n_local = (
                rng.binomial(PARTNER_POOL, len(local_idx) / self.n_nodes)
                if len(remote_samples)
                else PARTNER_POOL
            )
            remote_idx = replicas.num_rows + rng.choice(
                len(remote_samples), PARTNER_POOL - n_local
            )
            heads = np.repeat(sources[active], NEGATIVE_SAMPLES)
            apply_gradient(
                heads,
                rng.choice(
                    np.concatenate([rng.choice(local_idx, n_local), remote_idx]),
                    len(heads),
                ),
                _repulsive_gradient,
                learning_rate,
            )
        updated = np.union1d(local_idx, sources)
        result = (
            replicas.select(["node", "hub"])
            .take(updated)
            .append_column("position", to_lists(coords[:, updated].T))
        )
        return result.append_column(
            "pull", pa.array(degree[updated] + np.finfo(float).eps)
        )
