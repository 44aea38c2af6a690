"""Tests that results stay exact when shuffle output is lost and recomputed."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cytolake.operators.neighbors import count_odd_neighbors, nearest_neighbors
from cytolake.operators.ranking import add_running_totals
from cytolake.runtime import materialize
from tests import brute_force
from tests.failures import losing_shuffles
from tests.made_up import make_points_df, blobs

pytestmark = pytest.mark.usefixtures("uncoalesced")


def test_shuffle_loss_triggers_recomputation(spark):
    execution_count = spark.sparkContext.accumulator(0)

    def count_executions(batches):
        execution_count.add(1)
        yield from batches

    df = spark.range(100, numPartitions=1).mapInArrow(count_executions, "id long")
    for n_partitions in (2, 3, 4):
        df = df.repartition(n_partitions, "id").mapInArrow(
            lambda batches: batches, "id long"
        )
    with losing_shuffles(spark):
        assert sorted(row.id for row in materialize(df).collect()) == list(range(100))
    assert execution_count.value == 2


def test_running_totals_tolerate_shuffle_loss(spark):
    df = spark.range(3000, numPartitions=5).selectExpr("id % 3 AS key", "id")
    with losing_shuffles(spark):
        rows = materialize(
            add_running_totals(df, ["key"], "id", {"rows": F.lit(1)})
        ).collect()
    assert sorted((row.id, row.rows_through) for row in rows) == [
        (id_, id_ // 3 + 1) for id_ in range(3000)
    ]


def test_neighbor_search_tolerates_shuffle_loss(spark):
    vectors = blobs(900, 20, 6)
    with losing_shuffles(spark):
        rows = (
            materialize(nearest_neighbors(make_points_df(spark, vector=vectors), 14))
            .orderBy("id")
            .collect()
        )
    np.testing.assert_array_equal(
        [row.neighbors for row in rows], brute_force.nearest(vectors, 14)[0]
    )


def test_neighbor_counts_tolerate_shuffle_loss(spark):
    vectors = blobs(900, 20, 6)
    with losing_shuffles(spark):
        rows = (
            materialize(count_odd_neighbors(make_points_df(spark, vector=vectors), 14))
            .orderBy("id")
            .collect()
        )
    assert [row.n_odd for row in rows] == (brute_force.nearest(vectors, 14)[0] % 2).sum(
        axis=1
    ).tolist()
