"""An LSH forest (Bawa, Condie and Ganesan, 2005) for cosine similarity, stored as sorted arrays.

In each tree, a vector's hash is the sign bits of its random projections. Hashes with a common prefix are contiguous
once sorted, so a tree node is an index range found by binary search.

The probability that two vectors share a sign bit is a known function of their angle. The bottom-up search can
therefore stop as soon as it is unlikely to have missed a nearer neighbour (as in Aumüller et al., 2019).
The nearer the neighbours already found, the sooner it stops.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from cytolake.functions.arrays import concatenated_ranges
from cytolake.llm.texts import changes

HASH_BITS = 32
VECTORS_PER_BLOCK = 256


class PrefixForest:
    def __init__(self, vectors: np.ndarray, n_trees: int, seed: int):
        self._n_trees = n_trees
        self._units = _normalize_rows(vectors)
        self._planes = _random_hyperplanes(vectors.shape[1], n_trees, seed)
        hashes = np.empty((n_trees, len(vectors)), np.int64)
        for block in _block_slices(len(vectors)):
            hashes[:, block] = self._hash(self._units[block])
        self._rows = np.concatenate(
            [np.argsort(tree_hashes).astype(np.int32) for tree_hashes in hashes]
        )
        hashes.sort(axis=1)
        self._strings = hashes.ravel()

    def candidates(
        self,
        queries: np.ndarray,
        k: int,
        max_miss_prob: float,
        min_cosines: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the candidate row indices and their cosine similarities for each query.

        Each tree is descended to its longest prefix match. All trees then ascend together, level by level, each
        starting at the level of its match. The search stops once the probability of missing a row as similar as the
        ``k``-th best found, or as the query's entry in ``min_cosines``, is at most ``max_miss_prob``. The candidates
        are all rows under the nodes where it stops; no other rows are scored.
        """
        unit_queries = _normalize_rows(queries)
        min_cosines = (
            np.full(len(queries), -1.0) if min_cosines is None else min_cosines
        )
        for block in _block_slices(len(queries)):
            for cosines in self._ascend(
                unit_queries[block], k, max_miss_prob, min_cosines[block]
            ):
                rows = np.flatnonzero(~np.isnan(cosines))
                yield rows, cosines[rows]

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row of hashes per tree, prefixed with the tree index so one search covers the whole forest."""
        bits = np.packbits(vectors.astype(np.float32) @ self._planes > 0, axis=1)
        return (
            bits.view(">u4").T.astype(np.int64, order="C")
            | np.arange(self._n_trees)[:, None] << HASH_BITS
        )

    def _descend(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's insertion point and the length of its longest common prefix with an adjacent entry."""
        positions = np.searchsorted(self._strings, hashes)
        differences = [
            self._strings.take(index, mode="clip") ^ hashes
            for index in (positions - 1, positions)
        ]
        return positions, HASH_BITS - np.frexp(np.minimum(*differences))[1]

    def _ascend(
        self,
        unit_queries: np.ndarray,
        k: int,
        max_miss_prob: float,
        min_cosines: np.ndarray,
    ) -> np.ndarray:
        """Return each query's cosine similarity to the rows it visits, with NaN for unvisited rows."""
        hashes = self._hash(unit_queries)
        positions, depths = self._descend(hashes)
        bounds = np.array([positions, positions])
        cosines = np.full((len(unit_queries), len(self._units)), np.nan)
        top_k = np.full((len(unit_queries), k), -1.0)
        is_searching = np.ones(len(unit_queries), bool)
        for level in range(depths.max(), -1, -1):
            is_active = (depths >= level) & is_searching
            suffix_bits = HASH_BITS - level
            min_hashes = hashes[is_active] >> suffix_bits << suffix_bits
            prev_bounds = bounds.copy()
            bounds[:, is_active] = np.searchsorted(
                self._strings, [min_hashes, min_hashes + (1 << suffix_bits)]
            )
            starts = np.vstack([bounds[0], prev_bounds[1]]).T
            sizes = np.vstack(np.abs(bounds - prev_bounds)).T
            for query in np.flatnonzero(sizes.any(axis=1)):
                candidate_rows = self._rows[
                    concatenated_ranges(starts[query], sizes[query])
                ]
                new_rows = np.sort(
                    candidate_rows[np.isnan(cosines[query, candidate_rows])]
                )
                new_rows = new_rows[changes(new_rows)]
                cosines[query, new_rows] = scores = (
                    self._units.take(new_rows, axis=0) @ unit_queries[query]
                )
                top_k[query] = np.sort(np.append(top_k[query], scores))[-k:]
            collision_prob = (
                1 - np.arccos(np.maximum(top_k[:, 0], min_cosines).clip(-1, 1)) / np.pi
            )
            is_searching &= (1 - collision_prob**level) ** self._n_trees > max_miss_prob
            if not is_searching.any():
                break
        return cosines


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _random_hyperplanes(dimension: int, n_trees: int, seed: int) -> np.ndarray:
    """Return random hyperplane normals, one column per tree and bit.

    If the dimension allows, each tree's hyperplanes are orthogonalised to avoid redundant bits.
    """
    planes = (
        np.random.default_rng(seed)
        .normal(size=(n_trees, dimension, HASH_BITS))
        .astype(np.float32)
    )
    if dimension >= HASH_BITS:
        planes = np.linalg.qr(planes).Q
    return np.ascontiguousarray(planes.transpose(1, 0, 2)).reshape(dimension, -1)


def _block_slices(n_rows: int) -> list[slice]:
    return [
        slice(start, start + VECTORS_PER_BLOCK)
        for start in range(0, n_rows, VECTORS_PER_BLOCK)
    ]
