"""Best-fit-decreasing bin packing of a size histogram."""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

Histogram = Sequence[tuple[int, int]]
Bin = tuple[int, int]


class Placement(NamedTuple):
    """Assignment of ``n_items`` items of the same size to a bin."""

    size: int
    n_items: int
    bin: int


@dataclass(slots=True)
class _Node:
    key: Bin
    priority: float
    left: _Node | None = None
    right: _Node | None = None


class OpenBins:
    """Open bins in a treap (a search tree balanced by random priorities), keyed by ``(free_space, bin_id)``."""

    def __init__(self):
        self._root: _Node | None = None
        self._random = random.Random(0)

    def add(self, free_space: int, bin_id: int) -> None:
        left, right = _split(self._root, (free_space, bin_id))
        self._root = _merge(
            _merge(left, _Node((free_space, bin_id), self._random.random())), right
        )

    def take_tightest(self, size: int) -> Bin | None:
        """Pop the bin with the least free space that fits ``size``, if any. Ties go to the lowest bin id."""
        best_fit, node = None, self._root
        while node:
            best_fit, node = (
                (node.key, node.left) if node.key[0] >= size else (best_fit, node.right)
            )
        if best_fit:
            left, right = _split(self._root, best_fit)
            self._root = _merge(left, _split(right, (best_fit[0], best_fit[1] + 1))[1])
        return best_fit

    def take_emptiest(self) -> Bin:
        """Pop the bin with the most free space. Ties go to the lowest bin id."""
        node = self._root
        while node.right:
            node = node.right
        return self.take_tightest(node.key[0])


def _split(node: _Node | None, key: Bin) -> tuple[_Node | None, _Node | None]:
    """Split a treap in two: keys less than ``key``, and keys greater than or equal to it."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, right = _split(node.right, key)
        return node, right
    left, node.left = _split(node.left, key)
    return left, node


def _merge(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge(left.right, right)
        return left
    right.left = _merge(left, right.left)
    return right


def best_fit_decreasing(histogram: Histogram, capacity: int) -> list[Placement]:
    """Pack items, given as ``(size, count)``, largest first. An item larger than ``capacity`` gets its own bin.

    A bin remains the best fit until an item of that size no longer fits, so equal-sized items are placed in
    bulk, with the same result as placing them one at a time.
    """
    bins, n_bins, placements = OpenBins(), 0, []
    for size, count in sorted(histogram, reverse=True):
        while count:
            free_space, bin_id = bins.take_tightest(size) or (
                max(capacity, size),
                n_bins,
            )
            n_bins = max(n_bins, bin_id + 1)
            n_items = min(count, free_space // size)
            placements.append(Placement(size, n_items, bin_id))
            count -= n_items
            if free_space > n_items * size:
                bins.add(free_space - n_items * size, bin_id)
    return placements


def fill_evenly(histogram: Histogram, n_bins: int) -> list[Placement]:
    """Balance items across ``n_bins`` bins using best-fit decreasing, with the average load as the capacity.

    Items that fit in no bin go to the least loaded one, so bin loads differ by at most the largest item size.
    """
    # Items larger than the average load each fill a bin and must not inflate the capacity of the other bins.
    total = sum(size * count for size, count in histogram)
    n_shared_bins = n_bins
    for size, count in sorted(histogram, reverse=True):
        if size * n_shared_bins <= total:
            break
        total = total - size * count
        n_shared_bins = n_shared_bins - count

    bins, placements = OpenBins(), []
    for bin_id in range(n_bins):
        bins.add(total // n_shared_bins, bin_id)
    for size, count in sorted(histogram, reverse=True):
        while count:
            free_space, bin_id = bins.take_tightest(size) or bins.take_emptiest()
            n_items = max(1, min(count, free_space // size))
            placements.append(Placement(size, n_items, bin_id))
            count -= n_items
            bins.add(free_space - n_items * size, bin_id)
    return placements
