"""Louvain and Leiden local moving, run by one task on one block of a graph.

Moves are proposed in batches. A move is accepted only if its gain stays positive when every earlier move in the
batch is also applied, so each batch improves the quality function just as sequential moves do.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from cytolake.functions.arrays import concatenated_ranges

# Minimum gain required for a move, per unit of node degree.
MIN_GAIN = 1e-10
BATCHES_PER_SWEEP = 8
MIN_BATCH = 32


@dataclass
class Subgraph:
    """Directed edges between nodes indexed from 0. Only ``movable`` nodes change community, in the order listed.

    ``penalty`` is the resolution divided by the whole graph's total degree.
    """

    sources: np.ndarray
    targets: np.ndarray
    weights: np.ndarray
    degree: np.ndarray
    movable: np.ndarray
    penalty: float

    @functools.cached_property
    def _by_source(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The edges in CSR format: each node's offset and edge count, and the edge targets and weights."""
        order = np.argsort(self.sources, kind="stable")
        counts = np.bincount(self.sources, minlength=len(self.degree))
        return (
            np.cumsum(counts) - counts,
            counts,
            self.targets[order],
            self.weights[order],
        )

    def _arcs_of(self, batch: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the source's index in the batch, the target and the weight for every outgoing edge of a batch."""
        offsets, counts, targets, weights = self._by_source
        edge_idx = concatenated_ranges(offsets[batch], counts[batch])
        return (
            np.repeat(np.arange(len(batch)), counts[batch]),
            targets[edge_idx],
            weights[edge_idx],
        )

    def _batches(self, pending: np.ndarray) -> Iterator[np.ndarray]:
        """Dequeue batches of movable nodes from ``pending`` until none remain. Callers update it between batches."""
        batch_size = max(MIN_BATCH, len(self.movable) // BATCHES_PER_SWEEP)
        while len(queue := self.movable[pending[self.movable]]):
            for chunk in np.split(queue, range(batch_size, len(queue), batch_size)):
                batch = chunk[pending[chunk]]
                pending[batch] = False
                yield batch

    def move_nodes(self, community: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Move nodes to the community with the highest modularity gain until no move improves modularity.

        ``totals`` is each community's total degree. A node that moves to a singleton community gets a new label.
        """
        community, totals, n_nodes = (
            community.copy(),
            totals.astype(float),
            len(community),
        )
        pending = np.ones(n_nodes, bool)
        move_order = np.full(n_nodes, n_nodes)
        for batch in self._batches(pending):
            source_idx, targets, weights = self._arcs_of(batch)
            current = community[batch]
            degree = self.degree[batch]
            labels = community[targets]
            costs = self.penalty * degree
            external = labels != current[source_idx]
            proposed, gain = _find_best_labels(
                source_idx[external], labels[external], weights[external], costs, totals
            )
            gain -= (
                np.bincount(source_idx, weights * ~external, len(batch))
                - costs * (totals[current] - degree)
                + MIN_GAIN * degree
            )
            has_gain = gain > 0
            if not has_gain.any():
                continue
            singletons = np.flatnonzero(has_gain & (proposed < 0))
            proposed[singletons], totals = len(totals) + np.arange(
                len(singletons)
            ), np.append(totals, np.zeros(len(singletons)))

            move_order[batch[has_gain]] = np.flatnonzero(has_gain)
            conflicts = np.flatnonzero(move_order[targets] < source_idx)
            later = source_idx[conflicts]
            earlier = move_order[targets[conflicts]]
            move_order[batch] = n_nodes
            loss_factor = (current[earlier] == proposed[later]).astype(float) + (
                proposed[earlier] == current[later]
            )
            degree_shift = _exclusive_cumsum_by_label(
                proposed, degree * has_gain
            ) + _exclusive_cumsum_by_label(current, degree * has_gain)
            accepted = (
                gain
                > np.bincount(later, loss_factor * weights[conflicts], len(batch))
                + costs * degree_shift
            )

            community[batch[accepted]] = proposed[accepted]
            np.add.at(totals, proposed[accepted], degree[accepted])
            np.subtract.at(totals, current[accepted], degree[accepted])
            pending[batch[has_gain & ~accepted]] = True
            pending[
                targets[
                    accepted[source_idx] & (community[targets] != proposed[source_idx])
                ]
            ] = True
        return community

    def refine(self, community: np.ndarray, joinable: np.ndarray) -> np.ndarray:
        """Run Leiden refinement: grow connected subcommunities within each community, labelled by their first node."""
        subcommunity = np.arange(len(community))
        totals = self.degree.astype(float)
        n_nodes = len(community)
        pending = np.ones(n_nodes, bool)
        move_order = np.full(n_nodes, n_nodes)
        for batch in self._batches(pending):
            source_idx, targets, weights = self._arcs_of(batch)
            eligible = joinable[targets] & (
                community[targets] == community[batch][source_idx]
            )
            costs = self.penalty * self.degree[batch]
            proposed, gain = _find_best_labels(
                source_idx[eligible],
                subcommunity[targets[eligible]],
                weights[eligible],
                costs,
                totals,
            )
            batch, proposed, gain, costs = (
                values[gain > 0] for values in (batch, proposed, gain, costs)
            )

            # A node cannot move once another has merged into it, so defer the later of two conflicting moves.
            order = np.arange(len(batch))
            move_order[batch] = order
            accepted = (move_order[proposed] > order) & (
                gain > costs * _exclusive_cumsum_by_label(proposed, self.degree[batch])
            )
            move_order[batch] = n_nodes
            np.minimum.at(move_order, proposed, order)
            accepted &= move_order[batch] > order
            move_order[proposed] = n_nodes

            subcommunity[batch[accepted]] = proposed[accepted]
            np.add.at(totals, proposed[accepted], self.degree[batch[accepted]])
            pending[batch[~accepted]] = True
            pending[proposed[accepted]] = False
        return subcommunity

    def contract(
        self, representative: np.ndarray, arcs: np.ndarray | bool = True
    ) -> Subgraph:
        """Merge every node into its representative, summing the weights of the selected ``arcs`` between groups."""
        n_nodes = len(representative)
        sources = representative[self.sources]
        targets = representative[self.targets]
        cut_edges = arcs & (sources != targets)
        pairs, pair_idx = np.unique(
            (sources * n_nodes + targets)[cut_edges], return_inverse=True
        )
        weights = np.bincount(pair_idx, self.weights[cut_edges]).astype(np.float64)
        movable = self.movable[representative[self.movable] == self.movable]
        return Subgraph(
            *np.divmod(pairs, n_nodes),
            weights,
            np.bincount(representative, self.degree, n_nodes),
            movable,
            self.penalty,
        )

    def connected_pieces(self, community: np.ndarray) -> np.ndarray:
        """Split every community into its connected components."""
        internal = community[self.sources] == community[self.targets]
        sources = self.sources[internal]
        targets = self.targets[internal]
        component = np.arange(len(community))
        while np.any(component[sources] != component[targets]):
            np.minimum.at(component, sources, component[targets])
            component = component[component]
        return component


def _find_best_labels(
    source_idx: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    costs: np.ndarray,
    totals: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each batch node's best neighbouring label (-1 if none has a gain) and its gain over a singleton."""
    pairs, pair_idx = np.unique(source_idx << 32 | labels, return_inverse=True)
    node, label = pairs >> 32, pairs & 0xFFFFFFFF
    gains = np.bincount(pair_idx, weights) - costs[node] * totals[label]
    best_label = np.full(len(costs), -1)
    best_gain = np.zeros(len(costs))
    np.maximum.at(best_gain, node, gains)
    is_best = (gains > 0) & (gains == best_gain[node])
    best_label[node[is_best]] = label[is_best]
    return best_label, best_gain


def _exclusive_cumsum_by_label(labels: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each element, the sum of the preceding values with the same label."""
    order = np.argsort(labels, kind="stable")
    prefix_sums = np.append(0.0, np.cumsum(values[order]))
    sums = np.empty(len(labels))
    sums[order] = (
        prefix_sums[:-1] - prefix_sums[np.searchsorted(labels[order], labels[order])]
    )
    return sums


def first_occurrence_indices(labels: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each element's label."""
    _, first_idx, inverse = np.unique(labels, return_index=True, return_inverse=True)
    return first_idx[inverse]
