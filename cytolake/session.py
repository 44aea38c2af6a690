"""Spark session configuration tuned for count matrices."""

from __future__ import annotations

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    # Count rows compress to about two bytes each, so an input split takes far more work than its size suggests.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    # Let joins skip the sort for buckets that are already sorted.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Concurrent writers avoid sorting all rows by partition column when there are few output partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "48",
    # Per-cell streaming state never expires, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default SQL settings without overriding any that the user has set."""
    defaults = dict(SQL_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("cytolake").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            # Recording a Python call site for every column expression triples the time to build a plan.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Iterative jobs reuse more distinct plans than the default codegen cache can hold.
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Bypass the TCP stack when exchanging Arrow batches with Python workers.
            "spark.python.unix.domain.socket.enabled": "true",
            # Every sort and aggregation first zeroes a full memory page (up to 64 MB by default), even for few rows.
            "spark.buffer.pageSize": "4m",
            # Huge pages greatly reduce page faults as the heap grows. Only applies when Python launches the JVM.
            "spark.driver.defaultJavaOptions": "-XX:+UseTransparentHugePages",
            **(settings or {}),
        }
    )
    return apply_defaults((builder.master(master) if master else builder).getOrCreate())
