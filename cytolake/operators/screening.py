"""Prune distant vector pairs using a float32 matrix product, with no false negatives."""

from __future__ import annotations

import numpy as np

# Squared norms up to this limit cannot overflow float32, and underflow error is far below its reciprocal.
MAX_SQUARED_NORM = 1e30
# Number of distances per batch, chosen to fit in the CPU cache.
CACHED_DISTANCES = 200_000


class DistancePrefilter:
    """Reference vectors preprocessed for repeated radius queries.

    Vectors are mean-centred and their squared norms are shrunk by more than the worst-case rounding error, so the
    matrix product is a lower bound on the squared distance.
    """

    def __init__(self, vectors: np.ndarray):
        self._centre = vectors.mean(axis=0)
        self._shortened = 1 - 2 * (vectors.shape[1] + 8) * float(
            np.finfo(np.float32).eps
        )
        centred, squared_norms = self._centred(vectors)
        self._right = np.vstack(
            [-2 * centred.T, np.ones(len(vectors)), squared_norms]
        ).astype(np.float32)

    def pairs(
        self, vectors: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and reference indices of all pairs within the radii, possibly with a few false positives."""
        centred, squared_norms = self._centred(vectors)
        left = np.column_stack([centred, squared_norms, np.ones(len(vectors))]).astype(
            np.float32
        )
        limits = np.minimum(
            squared_radii / self._shortened + 1 / MAX_SQUARED_NORM, 8 * MAX_SQUARED_NORM
        ).astype(np.float32)
        n_references = self._right.shape[1]
        batch_size = CACHED_DISTANCES // n_references + 1
        candidates = [np.empty(0, np.int64)]
        for start in range(0, len(vectors), batch_size):
            batch = slice(start, start + batch_size)
            candidates.append(
                np.flatnonzero(left[batch] @ self._right <= limits[batch, None])
                + start * n_references
            )
        return np.divmod(np.concatenate(candidates), n_references)

    def _centred(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the centred vectors and their shrunk squared norms. Vectors that could overflow are never pruned."""
        centred = vectors - self._centre
        squared_norms = np.einsum("ij,ij->i", centred, centred) * self._shortened
        out_of_range = ~(squared_norms <= MAX_SQUARED_NORM)
        centred[out_of_range], squared_norms[out_of_range] = 0, -2 * MAX_SQUARED_NORM
        return centred, squared_norms
