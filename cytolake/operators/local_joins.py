"""NN-descent local joins, run by one task on a tile and the points replicated to it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from cytolake.functions.arrays import (
    argsort_by_distance,
    paired_distances,
    position_in_run,
)
from cytolake.operators.dual_tree import compute_tree_order

NUM_INIT_TREES = 8
CANDIDATES_PER_JOIN = 500_000
# A task stops iterating once the fraction of new edges falls below this threshold.
CONVERGENCE_THRESHOLD = 0.1


class NeighborLists:
    """The current nearest neighbours of a task's points, sorted by distance with ties broken by the smaller id.

    ``slots`` holds each neighbour's local index, or -1 if it is not in this task. Empty entries have an infinite
    distance. ``fresh`` flags edges that have not been joined yet, and ``found`` flags edges discovered by this task.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        neighbors: np.ndarray,
        distances: np.ndarray,
        fresh: np.ndarray,
    ):
        self.ids = ids
        self.vectors = vectors
        self.neighbors = neighbors
        self.distances = distances
        self.fresh = fresh
        id_order = np.argsort(ids)
        local_idx = id_order.take(
            np.searchsorted(ids[id_order], neighbors), mode="clip"
        )
        self.slots = np.where(
            (ids[local_idx] == neighbors) & (distances < np.inf), local_idx, -1
        ).astype(np.int32)
        self.found = np.zeros(neighbors.shape, bool)
        self.n_compared = 0

    def seed(self, rng: np.random.Generator) -> None:
        """Seed the lists from a sliding window over random projection tree orders. The first tree fills all lists."""
        n_points, k = self.neighbors.shape
        pairs = []
        for window in [k] + [k // 3] * (NUM_INIT_TREES - 1):
            order = compute_tree_order(self.vectors, max(window, 2), rng)
            for endpoints in (
                (order[:-offset], order[offset:]) for offset in range(1, window + 1)
            ):
                pairs.append(np.minimum(*endpoints) * n_points + np.maximum(*endpoints))
        pairs = np.sort(np.concatenate(pairs))
        self._merge(
            [self._measure(*np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], n_points))]
        )

    def descend(self, n_pivots: int) -> None:
        """Run local joins on the neighbours of the first ``n_pivots`` points until convergence."""
        while self.fresh.any():
            adjacency, fresh = self._surroundings()
            self.fresh[:] = False
            self._merge(
                [
                    self._measure(*pairs)
                    for pairs in _generate_candidate_pairs(adjacency, fresh, n_pivots)
                ]
            )
            if self.fresh.mean() < CONVERGENCE_THRESHOLD:
                break

    def _surroundings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's neighbours followed by its nearest reverse-only neighbours, and their ``fresh`` flags.

        The last row is a sentinel of -1 values for missing neighbours.
        """
        n_points, k = self.slots.shape
        adjacency = np.full((n_points + 1, k + (k + 1) // 2), -1, np.int32)
        fresh = np.zeros(adjacency.shape, bool)
        adjacency[:-1, :k], fresh[:-1, :k] = self.slots, self.fresh
        sources, cols = np.nonzero(
            (self.slots >= 0) & (self.distances > self.distances[self.slots, -1])
        )
        order = argsort_by_distance(
            self.slots[sources, cols], self.distances[sources, cols], sources
        )
        sources, cols = sources[order], cols[order]
        targets = self.slots[sources, cols]
        reverse_cols = k + position_in_run(targets)
        in_bounds = reverse_cols < adjacency.shape[1]
        adjacency[targets[in_bounds], reverse_cols[in_bounds]] = sources[in_bounds]
        fresh[targets[in_bounds], reverse_cols[in_bounds]] = self.fresh[sources, cols][
            in_bounds
        ]
        return adjacency, fresh

    def _measure(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Evaluate pairs in both directions and return the row, neighbour and distance of each qualifying new edge."""
        self.n_compared += len(left)
        distances = np.tile(
            paired_distances(self.vectors, left, self.vectors, right), 2
        )
        rows = np.append(left, right)
        targets = np.append(right, left)
        in_range = np.flatnonzero(distances <= self.distances[rows, -1])
        new_edges = in_range[
            (self.slots[rows[in_range]] != targets[in_range, None]).all(axis=1)
        ]
        return rows[new_edges], targets[new_edges], distances[new_edges]

    def _merge(
        self, candidates: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    ) -> None:
        n_points, k = self.slots.shape
        rows, targets, distances = map(np.concatenate, zip(*candidates))
        _, unique_idx = np.unique(
            rows.astype(np.int64) * n_points + targets, return_index=True
        )
        rows = rows[unique_idx]
        targets = targets[unique_idx]
        distances = distances[unique_idx]
        affected_rows = rows[np.diff(rows, prepend=-1) > 0]
        is_new = np.ones(len(rows), bool)
        updates = {
            "neighbors": self.ids[targets],
            "distances": distances,
            "slots": targets,
        }
        updates |= {"fresh": is_new, "found": is_new}
        merged = {
            name: np.append(getattr(self, name)[affected_rows], values)
            for name, values in updates.items()
        }
        merged_rows = np.append(affected_rows.repeat(k), rows)
        order = argsort_by_distance(
            merged_rows, merged["distances"], merged["neighbors"]
        )
        top_k = order[position_in_run(merged_rows[order]) < k]
        for name, values in merged.items():
            getattr(self, name)[affected_rows] = values[top_k].reshape(-1, k)


def _generate_candidate_pairs(
    adjacency: np.ndarray, fresh: np.ndarray, n_pivots: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of non-adjacent pairs that share a pivot, where at least one edge to the pivot is fresh."""
    pivots = np.where(adjacency < n_pivots, adjacency, -1)
    active = np.flatnonzero((fresh | fresh.any(axis=1)[pivots]).any(axis=1))
    for rows in np.array_split(
        active, len(active) * adjacency.shape[1] ** 2 // CANDIDATES_PER_JOIN + 1
    ):
        two_hop = adjacency[pivots[rows]]
        is_candidate = (fresh[rows, :, None] | fresh[pivots[rows]]) & (
            two_hop != rows[:, None, None]
        )
        # If the pivot lists both points, emit the pair only from the lower index.
        is_candidate &= (two_hop > rows[:, None, None]) | (
            two_hop != rows[:, None, None]
        ).all(axis=2, keepdims=True)
        # An existing neighbour (2 * i) sorts just before the same point as a candidate (2 * i + 1) and filters it out.
        candidates = np.where(is_candidate, 2 * two_hop + 1, -1).reshape(
            len(rows), adjacency.shape[1] ** 2
        )
        encoded = np.sort(
            np.hstack(
                [np.full((len(rows), 1), -1, np.int32), 2 * adjacency[rows], candidates]
            )
        )
        row, column = np.nonzero(
            (encoded[:, 1:] & 1 == 1) & (encoded[:, 1:] > encoded[:, :-1] + 1)
        )
        yield rows[row], encoded[row, column + 1] >> 1
