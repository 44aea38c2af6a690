"""Tests that compare synthetic runs, with expected values computed by hand."""

import pytest
from cytolake.operators.agreement import adjusted_rand_index
from cytolake.sources.dataset import DatasetWriter

OVERLAPS_SCHEMA = "old_cluster string, new_cluster string, count bigint"


@pytest.mark.parametrize(
    ("overlaps", "expected"),
    [
        ([("a", "x", 2), ("b", "y", 1), ("b", "z", 1)], 4 / 7),
        ([("a", "x", 1), ("a", "y", 1), ("b", "x", 1), ("b", "y", 1)], -0.5),
        ([("a", "x", 10**10), ("b", "y", 10**10)], 1.0),
        ([("a", "x", 5)], None),
        ([("a", "x", 1), ("b", "y", 1)], None),
        ([], None),
    ],
)
def test_adjusted_rand_index(table, overlaps, expected):
    assert adjusted_rand_index(table(OVERLAPS_SCHEMA, *overlaps)) == expected
