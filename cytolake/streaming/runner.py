"""Streaming file source and sinks that apply each micro-batch to a stored dataset exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cytolake.sources.dataset import DatasetWriter
from cytolake.sources.tables import SCHEMAS


def arrivals(
    spark: SparkSession, input_dir: str, table: str, max_files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the declared schema of the given study table."""
    reader = spark.readStream.schema(SCHEMAS[table])
    stream_df = reader.options(
        maxFilesPerTrigger=max_files_per_batch, recursiveFileLookup=True
    ).parquet(input_dir)
    return stream_df.withColumnRenamed("protein", "gene")


def start_idempotent_sink(
    changes_df: DataFrame,
    dataset_dir: str,
    apply_batch: Callable[[DataFrame, DatasetWriter], None],
) -> StreamingQuery:
    """Start a query that calls ``apply_batch(batch_df, dataset)`` for each micro-batch of ``changes_df``.

    The batch ID is committed together with the batch's tables, so a batch that Spark replays after a restart
    is either applied for the first time or skipped as already committed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dataset = DatasetWriter(batch_df.sparkSession, dataset_dir, amend=True)
        if batch_id <= dataset.notes.get("last_batch", -1):
            # A replayed batch must still be consumed so that the state store is updated.
            batch_df.write.format("noop").mode("append").save()
            return
        with dataset:
            apply_batch(batch_df, dataset)
            dataset.notes["last_batch"] = batch_id

    writer = changes_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{dataset_dir}/checkpoint"
    )
    return writer.foreachBatch(process_batch).start()


def start_upsert_sink(
    changes_df: DataFrame, dataset_dir: str, table: str, key: list[str]
) -> StreamingQuery:
    """Start a query that upserts each micro-batch into a stored table, keeping the latest row per key."""
    return start_idempotent_sink(
        changes_df,
        dataset_dir,
        lambda batch_df, dataset: dataset.upsert(table, batch_df, key),
    )
