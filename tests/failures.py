"""Fault injection helpers."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator
from unittest import mock

from pyspark.sql import DataFrame, SparkSession

from cytolake import runtime
from cytolake.sources.files import literal_path


@contextlib.contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate the loss of all shuffle output halfway through the final stage of every materialized table.

    Write the even partitions, unregister the shuffle output as Spark does on executor loss, then write the odd
    partitions from recomputed output. The failure does not depend on timing.
    """
    spark_env = spark._jsc.sc().env()
    recomputed_counts = []
    tracker = spark_env.mapOutputTracker()

    def count_map_outputs() -> int:
        shuffle_ids = tracker.shuffleStatuses().keys().mkString(" ").split()
        return sum(
            tracker.getNumAvailableOutputs(int(shuffle_id))
            for shuffle_id in shuffle_ids
        )

    def spill_with_shuffle_loss(df: DataFrame, path: str) -> DataFrame:
        last_stage = df._jdf.queryExecution().toRdd()
        stage_df = DataFrame(
            spark._jsparkSession.internalCreateDataFrame(
                last_stage, df._jdf.schema(), False
            ),
            spark,
        )
        stage_df.filter("spark_partition_id() % 2 = 0").write.parquet(path)
        tracker.removeOutputsOnExecutor(spark_env.executorId())
        stage_df.filter("spark_partition_id() % 2 = 1").write.parquet(path, "append")
        recomputed_counts.append(count_map_outputs())
        return spark.read.schema(df.schema).parquet(literal_path(path))

    with mock.patch.object(runtime, "_spill", spill_with_shuffle_loss):
        yield
    assert any(recomputed_counts), "No shuffle output was computed again"
