"""Read and write matrices bucketed and sorted by ``cell_id``.

A join on ``cell_id`` shuffles only the other side, regardless of its size, and the result is written bucket by bucket
without a shuffle. The files are plain Parquet. Spark reads bucketing metadata only from its catalog, so each folder
is temporarily registered as an external table while it is being written or opened.
"""

from __future__ import annotations

import contextlib
import math
import re
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cytolake.runtime import new_scratch_path

BUCKET_KEY = "cell_id"
# About ten million values per bucket. Smaller studies use smaller buckets to maintain parallelism.
CELLS_PER_BUCKET = 25_000
MIN_CELLS_PER_BUCKET = 500

# Spark treats paths as glob patterns unless this option is disabled.
_GLOB_OPTION = "__globPaths__"


def choose_bucket_count(spark: SparkSession, n_cells: int) -> int:
    """Choose a bucket count for ``n_cells``, preferring the shuffle partition count, which a new matrix already has."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_cells // MIN_CELLS_PER_BUCKET
    )
    target_buckets = max(1, parallelism, math.ceil(n_cells / CELLS_PER_BUCKET))
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        shuffle_partitions
        if target_buckets / 2 <= shuffle_partitions <= 4 * target_buckets
        else target_buckets
    )


def write_bucketed(
    df: DataFrame, path: str, n_buckets: int, mode: str = "error"
) -> None:
    """Write one sorted file per bucket. Input that already has matching partitioning is not shuffled."""
    with _temporary_table_name(df.sparkSession) as name:
        writer = (
            df.repartition(n_buckets, BUCKET_KEY)
            .write.bucketBy(n_buckets, BUCKET_KEY)
            .sortBy(BUCKET_KEY)
        )
        writer.option(_GLOB_OPTION, False).saveAsTable(name, "parquet", mode, path=path)


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, n_buckets: int
) -> DataFrame:
    """Read the output of ``write_bucketed``, exposing its bucketing and sort order to the planner."""
    location = re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", path)
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet OPTIONS ('{_GLOB_OPTION}' 'false') "
            f"CLUSTERED BY ({BUCKET_KEY}) SORTED BY ({BUCKET_KEY}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)


def materialize_bucketed(df: DataFrame, n_buckets: int) -> DataFrame:
    """Materialize a matrix like ``runtime.materialize``, but bucketed for joins with cell tables."""
    path = new_scratch_path(df.sparkSession, "matrix")
    write_bucketed(df, path, n_buckets)
    return read_bucketed(df.sparkSession, path, df.schema, n_buckets)


@contextlib.contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Dropping an external table does not affect its files or existing DataFrames that read it.
    """
    name = f"cytolake_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
