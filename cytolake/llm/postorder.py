"""A Merkle tree stored as an append-only log of nodes in postorder, the order in which they are completed.

A node is identified by its level (0 for leaves) and its index within that level. Its log position is a closed-form
function of the two, so builders of aligned node ranges can write their log segments independently, and a proof can
locate the siblings it needs without searching.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

# Capped because a builder holds its nodes in memory.
MAX_BUILDER_NODES = 1 << 16


@dataclass(frozen=True)
class TreeShape:
    """The tree's branching factor and the number of levels each builder computes.

    Every ``arity`` consecutive nodes share a parent. The last sibling group of a level may be smaller.
    """

    arity: int = 16
    builder_levels: int = 3

    def __post_init__(self):
        if (
            self.arity < 2
            or self.builder_levels < 1
            or self.builder_nodes > MAX_BUILDER_NODES
        ):
            raise ValueError(
                f"The arity must be 2 or more, and a builder take 2 to {MAX_BUILDER_NODES} nodes"
            )

    @property
    def builder_nodes(self) -> int:
        return self.arity**self.builder_levels


class Node(NamedTuple):
    position: int
    level: int
    index: int
    digest: str


class ProofStep(NamedTuple):
    """The concatenated hex digests of the left and right siblings of one node on a leaf-to-root path."""

    left: str
    right: str


@dataclass(frozen=True)
class TreeLayout:
    """The layout of a tree with ``n_leaves`` leaves. In a single-leaf tree, the leaf is the root."""

    shape: TreeShape
    n_leaves: int

    def width(self, level: int) -> int:
        return -(-self.n_leaves // self.shape.arity**level)

    @property
    def height(self) -> int:
        return next(
            level for level in range(self.n_leaves + 1) if self.width(level) <= 1
        )

    def position(self, level: int, index: int) -> int:
        """Return a node's position in the log.

        A node comes ``level`` positions after its last leaf. Only full subtrees precede that leaf, and the
        base-``arity`` digits of the leaf's index give the number of subtrees of each height.
        """
        arity = self.shape.arity
        digits = min((index + 1) * arity**level, self.n_leaves) - 1
        position = level
        subtree_size = 1
        while digits:
            digits, n_subtrees = divmod(digits, arity)
            position = position + n_subtrees * subtree_size
            subtree_size = subtree_size * arity + 1
        return position

    def append(
        self, level: int, first_index: int, digests: Iterable[str]
    ) -> Iterator[Node]:
        """Yield one builder's log segment: the ancestors completed by an aligned range of nodes.

        The input nodes themselves are included only if they are leaves.
        """
        top_level = min(level + self.shape.builder_levels, self.height)
        pending_digests = defaultdict(list)
        for index, digest in enumerate(digests, first_index):
            if level == 0:
                yield Node(self.position(0, index), 0, index, digest)
            for child_level in range(level, top_level):
                pending_digests[child_level].append(digest)
                if len(
                    pending_digests[child_level]
                ) < self.shape.arity and index + 1 < self.width(child_level):
                    break
                index //= self.shape.arity
                digest = hashlib.sha256(
                    "".join(pending_digests.pop(child_level)).encode()
                ).hexdigest()
                yield Node(
                    self.position(child_level + 1, index),
                    child_level + 1,
                    index,
                    digest,
                )

    def sibling_positions(self, leaf_indices: Iterable[int]) -> list[int]:
        """Return the distinct log positions of all nodes in the sibling groups on these leaves' paths to the root."""
        positions, parents = [], leaf_indices
        for level in range(self.height):
            parents = {index // self.shape.arity for index in parents}
            positions += [
                position for parent in parents for position in self._run(level, parent)
            ]
        return positions

    def proofs(
        self, leaf_indices: Iterable[int], digests: Mapping[int, str]
    ) -> Iterator[list[ProofStep]]:
        """Yield each leaf's inclusion proof, built from the ``digests`` at its ``sibling_positions``."""
        sibling_cache, height = {}, self.height
        for index in leaf_indices:
            steps = []
            for level in range(height):
                index, child_offset = divmod(index, self.shape.arity)
                if (level, index) not in sibling_cache:
                    sibling_cache[level, index] = [
                        digests[position] for position in self._run(level, index)
                    ]
                siblings = sibling_cache[level, index]
                steps.append(
                    ProofStep(
                        "".join(siblings[:child_offset]),
                        "".join(siblings[child_offset + 1 :]),
                    )
                )
            yield steps

    def _run(self, level: int, parent: int) -> list[int]:
        start = parent * self.shape.arity
        return [
            self.position(level, index)
            for index in range(start, min(start + self.shape.arity, self.width(level)))
        ]
