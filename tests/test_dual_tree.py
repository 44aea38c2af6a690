from unittest.mock import Mock

import numpy as np
import pytest

from cytolake.operators import dual_tree
from tests import brute_force


def make_counter_with_spy(
    vectors: np.ndarray, k: int
) -> tuple[dual_tree.OddNeighborCounter, Mock]:
    """Run a neighbor counter on a single tile and return it with a spy on its `_compare` method."""
    ids = dual_tree.compute_ball_tree_order(vectors)
    tree = dual_tree.BallTree.around(ids, vectors[ids])
    counter = dual_tree.OddNeighborCounter(
        ids, vectors[ids], tree, np.full(len(ids), np.inf), k
    )
    counter._compare = Mock(wraps=counter._compare)
    counter.meet(ids, vectors[ids], tree, np.arange(len(ids)))
    return counter, counter._compare


@pytest.mark.parametrize("k", [3, 200])
def test_unprunable_leaves_are_compared_in_batches(k):
    vectors = np.random.default_rng(0).normal(size=(1024, 30))
    counter, compare_spy = make_counter_with_spy(vectors, k)
    np.testing.assert_array_equal(
        counter.counts()[1],
        (brute_force.nearest(vectors, k)[0] % 2).sum(axis=1)[counter.ids],
    )
    assert compare_spy.call_count == 2
