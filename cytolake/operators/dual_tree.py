"""Count the odd ids among each point's nearest neighbours with a dual-tree traversal (Gray and Moore 2000).

Every tile has a ball tree whose nodes store their point and odd-id counts. The query tile's tree is traversed together
with that of each reference tile in range. A reference node within the ``k``-th neighbour distance of all points of a
query node is counted in bulk, one beyond it is pruned, and only leaves that straddle it are compared point by point
(as in Liu, Moore and Gray 2006). In high dimensions most leaves straddle it, so adjacent ones are compared in batches.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cytolake.functions.arrays import concatenated_ranges, paired_distances

LEAF_SIZE = 64
# Number of adjacent leaves batched into one matrix product, and the minimum fraction of candidate pairs to do so.
LEAVES_PER_RUN = 8
MIN_OPEN_SHARE = 0.5
# Number of distances computed per block, sized to fit in the CPU cache.
CACHED_DISTANCES = 65_536
POWER_STEPS = 4
# Number of low bits of a squared distance that are replaced with those of the id to break ties.
TIE_BITS = 20
# Relative tolerance on distance bounds, so that ties and rounding errors cannot affect pruning or bulk counting.
MARGIN = 1e-6

_TAG = (1 << TIE_BITS) - 1
_NOBODY = np.float64(np.inf).view(np.int64)


def get_node_offsets(n_points: int, level: int) -> np.ndarray:
    """Return the start offset of each node's points at one level of a balanced tree, plus the final end offset."""
    return np.arange((1 << level) + 1) * n_points >> level


def tree_depth(n_points: int, leaf_size: int) -> int:
    return (max(n_points - 1, 0) // leaf_size).bit_length()


def compute_tree_order(
    vectors: np.ndarray, leaf_size: int, rng: np.random.Generator, power_steps: int = 0
) -> np.ndarray:
    """Return a permutation that makes the points of each node of a balanced tree contiguous.

    Each node is split in half along the line through two random points, which power iteration refines towards the
    node's principal axis.
    """
    order = np.arange(len(vectors))
    for level in range(tree_depth(len(vectors), leaf_size)):
        offsets = get_node_offsets(len(vectors), level)
        points = vectors[order]
        node = np.repeat(np.arange(1 << level), np.diff(offsets))
        if power_steps:
            points -= (
                np.add.reduceat(points, offsets[:-1]) / np.diff(offsets)[:, None]
            )[node]
        pivots = points[rng.integers(offsets[:-1], offsets[1:], (2, 1 << level))]
        proj = np.einsum("ij,ij->i", points, (pivots[0] - pivots[1])[node])
        for _ in range(power_steps):
            proj = np.einsum(
                "ij,ij->i",
                points,
                np.add.reduceat(points * np.sign(proj)[:, None], offsets[:-1])[node],
            )
        order = order[np.lexsort((proj, node))]
    return order


def compute_ball_tree_order(vectors: np.ndarray) -> np.ndarray:
    """Return the point order that ``BallTree.around`` expects."""
    return compute_tree_order(vectors, LEAF_SIZE, np.random.default_rng(0), POWER_STEPS)


class BallTree(NamedTuple):
    """A tile's ball tree, stored in level order. Node ``n`` has the children ``2n + 1`` and ``2n + 2``."""

    n_points: np.ndarray
    n_odd: np.ndarray
    radii: np.ndarray
    centres: np.ndarray

    @staticmethod
    def around(ids: np.ndarray, vectors: np.ndarray) -> BallTree:
        """Build a ball tree from points already ordered by ``compute_ball_tree_order``."""
        levels = []
        for level in range(tree_depth(len(ids), LEAF_SIZE) + 1):
            offsets = get_node_offsets(len(ids), level)
            starts, sizes = offsets[:-1], np.diff(offsets)
            centres = np.add.reduceat(vectors, starts) / sizes[:, None]
            radii = np.maximum.reduceat(
                np.linalg.norm(vectors - centres.repeat(sizes, axis=0), axis=1), starts
            )
            levels.append(
                (sizes, np.add.reduceat(ids & 1, starts), radii * (1 + MARGIN), centres)
            )
        return BallTree(*map(np.concatenate, zip(*levels)))

    def to_bytes(self) -> bytes:
        return np.column_stack(self).astype(float).tobytes()

    @staticmethod
    def from_bytes(data: bytes, width: int) -> BallTree:
        table = np.frombuffer(data).reshape(-1, 3 + width)
        return BallTree(*table[:, :2].T.astype(np.int64), table[:, 2], table[:, 3:])

    @property
    def first_leaf(self) -> int:
        return len(self.radii) // 2

    def extremes(
        self, nodes: np.ndarray, other: BallTree, other_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the distance between the points of each pair of nodes."""
        centre_dist = paired_distances(self.centres, nodes, other.centres, other_nodes)
        combined_radii = (
            self.radii[nodes] + other.radii[other_nodes] + MARGIN * centre_dist
        )
        return centre_dist - combined_radii, centre_dist + combined_radii


class OddNeighborCounter:
    """Accumulate neighbour counts for one query tile. Call ``survey`` on all other tiles in range before any ``meet``.

    Each candidate neighbour is packed into one int64: its squared distance, followed by the low bits of its id.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        tree: BallTree,
        squared_radii: np.ndarray,
        k: int,
    ):
        self.ids, self.balls, self.k = ids, tree, k
        self.n_compared = np.zeros(len(ids), np.int64)
        self._whole = np.zeros((2, len(ids)), np.int64)
        self._limits = (
            np.abs(squared_radii) * (1 + MARGIN) + MARGIN**2 * tree.radii[0] ** 2
        )
        self._measured = np.full(
            (len(ids), 2 * k + (1 + LEAVES_PER_RUN) * LEAF_SIZE), _NOBODY
        )
        self._n_measured = np.zeros(len(ids), np.int64)

        centred = vectors - tree.centres[0]
        self._left = np.column_stack(
            [centred, np.einsum("ij,ij->i", centred, centred), np.ones(len(ids))]
        )
        self._leaves = np.arange(tree.first_leaf, len(tree.radii))
        self._leaf_of = np.repeat(
            np.arange(len(self._leaves)), tree.n_points[self._leaves]
        )
        self._nearest_leaves = np.empty((2, len(self._leaves), 0))
        self.survey(tree)

    def survey(self, ref_tree: BallTree) -> None:
        """Update each query leaf's lower bound on the ``k``-th neighbour distance with a reference tree.

        Leaves are kept in order of minimum distance until they cover ``k`` points plus the query point itself.
        The minimum distance of the last one is the lower bound.
        """
        leaves = np.arange(ref_tree.first_leaf, len(ref_tree.radii))
        n_rows = len(self._leaves)
        min_dist, _ = self.balls.extremes(
            self._leaves.repeat(len(leaves)), ref_tree, np.tile(leaves, n_rows)
        )
        candidates = np.array(
            [min_dist, np.tile(ref_tree.n_points[leaves], n_rows)]
        ).reshape(2, n_rows, -1)
        merged = np.concatenate([self._nearest_leaves, candidates], axis=2)
        merged = np.take_along_axis(merged, np.argsort(merged[:1], axis=2), axis=2)
        cutoff_idx = (np.cumsum(merged[1], axis=1) <= self.k).sum(axis=1)
        self._nearest_leaves = merged[:, :, : cutoff_idx.max() + 1]
        self._floors = np.pad(merged[0], ((0, 0), (0, 1)), constant_values=np.inf)[
            np.arange(n_rows), cutoff_idx
        ]

    def meet(
        self, ids: np.ndarray, vectors: np.ndarray, tree: BallTree, rows: np.ndarray
    ) -> None:
        """Search a reference tile, which may be the query tile itself. ``rows`` are the query points in range of it."""
        search_radii = np.full(len(self.ids), -np.inf)
        search_radii[rows] = np.sqrt(self._limits[rows])
        prev_bulk_counts = self._whole[0].copy()
        candidate_leaves = self._descend(tree, search_radii)
        # Avoid double counting: a batch of leaves could include points that were just counted in bulk.
        can_batch = (prev_bulk_counts == self._whole[0])[rows]
        offsets = get_node_offsets(len(ids), tree_depth(len(ids), LEAF_SIZE))
        radii = tree.radii[tree.first_leaf :, None]
        ref_factor = self._right(vectors)
        centre_factor = self._right(tree.centres[tree.first_leaf :])
        centre_sq_dist = (
            centre_factor @ self._left[rows].T - MARGIN * self._left[rows, -2]
        )
        for start in range(0, len(radii), LEAVES_PER_RUN):
            leaf_batch = slice(start, start + LEAVES_PER_RUN)
            is_candidate = (
                centre_sq_dist[leaf_batch]
                <= (np.sqrt(self._limits[rows]) + radii[leaf_batch]) ** 2
            )
            is_candidate &= candidate_leaves[leaf_batch].take(
                self._leaf_of[rows], axis=1
            )
            is_batched = can_batch & is_candidate.any(axis=0)
            if (
                is_candidate.sum(where=is_batched)
                >= MIN_OPEN_SHARE * len(is_candidate) * is_batched.sum()
            ):
                members = slice(offsets[start], offsets[start + len(is_candidate)])
                self._compare(rows[is_batched], ids[members], ref_factor[members])
                is_candidate &= ~is_batched
            for leaf in start + np.flatnonzero(is_candidate.any(axis=1)):
                members = slice(*offsets[leaf : leaf + 2])
                self._compare(
                    rows[is_candidate[leaf - start]], ids[members], ref_factor[members]
                )

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's neighbour count (``k`` unless there are too few points) and odd-id neighbour count."""
        top_k = np.sort(self._measured[:, : 2 * self.k + LEAF_SIZE])[:, : self.k]
        is_neighbor = (np.arange(self.k) < self.k - self._whole[0][:, None]) & (
            top_k != _NOBODY
        )
        return self._whole[0] + is_neighbor.sum(axis=1), self._whole[1] + (
            is_neighbor & top_k
        ).sum(axis=1)

    def _descend(self, ref_tree: BallTree, search_radii: np.ndarray) -> np.ndarray:
        """Count fully contained nodes in bulk, and return a mask of (reference, query) leaf pairs left to compare."""
        queries, refs, level = np.zeros(1, np.int64), np.zeros(1, np.int64), 0
        candidate_leaves = np.zeros((ref_tree.first_leaf + 1, len(self._leaves)), bool)
        node_counts = ref_tree.n_points, ref_tree.n_odd
        while len(queries):
            offsets, idx_in_level = get_node_offsets(
                len(self.ids), level
            ), queries + 1 - (1 << level)
            min_dist, max_dist = self.balls.extremes(queries, ref_tree, refs)
            is_contained = (
                max_dist
                < self._floors.reshape(1 << level, -1).min(axis=1)[idx_in_level]
            )
            is_contained &= (queries != refs) | (ref_tree is not self.balls)
            if is_contained.any():
                sums = [
                    np.bincount(idx_in_level, counts[refs] * is_contained, 1 << level)
                    for counts in node_counts
                ]
                self._whole += np.array(sums, np.int64).repeat(np.diff(offsets), axis=1)
            is_candidate = ~is_contained & (
                min_dist
                <= np.maximum.reduceat(search_radii, offsets[:-1])[idx_in_level]
            )
            queries, refs = queries[is_candidate], refs[is_candidate]

            split_queries = (queries < self.balls.first_leaf).any()
            split_refs = (refs < ref_tree.first_leaf).any()
            if not split_queries and not split_refs:
                candidate_leaves[
                    refs - ref_tree.first_leaf, queries - self.balls.first_leaf
                ] = True
                break
            if split_queries:
                queries, refs, level = (
                    np.append(2 * queries + 1, 2 * queries + 2),
                    np.tile(refs, 2),
                    level + 1,
                )
            if split_refs:
                queries, refs = np.tile(queries, 2), np.append(
                    2 * refs + 1, 2 * refs + 2
                )
        return candidate_leaves

    def _right(self, vectors: np.ndarray) -> np.ndarray:
        """Build the right-hand factor such that ``self._left @ factor.T`` gives the squared distances."""
        centred = vectors - self.balls.centres[0]
        return np.column_stack(
            [
                -2 * centred,
                np.ones(len(centred)),
                np.einsum("ij,ij->i", centred, centred),
            ]
        )

    def _compare(
        self, rows: np.ndarray, ids: np.ndarray, ref_factor: np.ndarray
    ) -> None:
        """Compute distances from query rows to one or more leaves, and buffer the points within each search radius."""
        if not len(rows):
            return
        self.n_compared[rows] += len(ids)
        block_size = CACHED_DISTANCES // len(ids) + 1
        ref_factor = np.ascontiguousarray(ref_factor.T)
        matches = []
        for start in range(0, len(rows), block_size):
            block = rows[start : start + block_size]
            sq_dist = self._left.take(block, axis=0) @ ref_factor
            match_idx = np.flatnonzero(sq_dist <= self._limits[block, None])
            matches.append((match_idx + start * len(ids), sq_dist.take(match_idx)))
        match_idx, sq_dist = map(np.concatenate, zip(*matches))
        query_idx = match_idx // len(ids)
        neighbor_ids = ids.take(match_idx - query_idx * len(ids))
        if not (is_other := self.ids[rows].take(query_idx) != neighbor_ids).all():
            query_idx = query_idx[is_other]
            neighbor_ids = neighbor_ids[is_other]
            sq_dist = sq_dist[is_other]
        n_new = np.bincount(query_idx, minlength=len(rows))
        buffer_idx = concatenated_ranges(
            rows * self._measured.shape[1] + self._n_measured[rows], n_new
        )
        self._measured.ravel()[buffer_idx] = (
            np.abs(sq_dist).view(np.int64) & ~_TAG | neighbor_ids & _TAG
        )
        self._n_measured[rows] += n_new

        full_rows = rows[self._n_measured[rows] > 2 * self.k + LEAF_SIZE]
        top_k = np.partition(self._measured[full_rows], self.k - 1)
        top_k[:, self.k :] = _NOBODY
        self._measured[full_rows], self._n_measured[full_rows] = top_k, self.k
        self._limits[full_rows] = (top_k[:, self.k - 1] | _TAG).view(float)
