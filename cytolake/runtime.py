"""Cluster-safe helpers for materializing intermediate results and size-checking broadcasts and collects."""

from __future__ import annotations

import contextlib
import contextvars
import pathlib
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cytolake.session import is_local
from cytolake.sources.files import HadoopFileSystem, TemporaryFolder, literal_path

MAX_BROADCAST_BYTES = 8 << 20
BLOCKS_PER_TASK = 16
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_folders: dict[SparkContext, str] = {}
_shuffle_cleanup_ref_counts: dict[SparkSession, int] = {}
_scopes_lock = threading.Lock()
_scope_folder: contextvars.ContextVar[str | None] = contextvars.ContextVar(
    "scope_folder", default=None
)


class TooManyRowsError(ValueError):
    """Raised when a table to be held in memory exceeds the job's row limit."""


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to the system temp folder in local mode only."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir is None and not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return checkpoint_dir or pathlib.Path(tempfile.gettempdir()).as_uri()


def _get_scratch_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc not in _scratch_folders:
        _scratch_folders[sc] = TemporaryFolder(
            spark, get_checkpoint_folder(spark), "cytolake-"
        ).path
    return _scope_folder.get() or _scratch_folders[sc]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint folder, valid until the scratch scope or application ends."""
    return f"{_get_scratch_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate data created in this context on exit. Final results must be stored elsewhere."""
    with TemporaryFolder(
        spark, _get_scratch_folder(spark), "scope-"
    ) as folder, _shuffle_cleanup_scope(spark):
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


@contextlib.contextmanager
def _shuffle_cleanup_scope(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, unless the user has configured it explicitly.

    Without cleanup, the shuffle files of a whole chain of jobs stay on disk until the driver runs garbage collection.
    """
    with _scopes_lock:
        owns_setting = (
            spark in _shuffle_cleanup_ref_counts
            or spark.conf.get(SHUFFLE_CLEANUP, None) is None
        )
        if owns_setting:
            _shuffle_cleanup_ref_counts[spark] = (
                _shuffle_cleanup_ref_counts.get(spark, 0) + 1
            )
            spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _scopes_lock:
            if owns_setting and (
                ref_count := _shuffle_cleanup_ref_counts.pop(spark) - 1
            ):
                _shuffle_cleanup_ref_counts[spark] = ref_count
            elif owns_setting:
                spark.conf.unset(SHUFFLE_CLEANUP)


def _spill(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it is computed only once.

    This truncates the lineage and survives executor loss. Unlike an RDD checkpoint, the Parquet copy supports
    column pruning and gives the planner accurate size statistics.
    """
    return _spill(df, new_scratch_path(df.sparkSession, "table"))


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate data it created."""
    path = new_scratch_path(spark, "table")
    with scratch_scope(spark):
        return _spill(build_fn(), path)


def lookup(df: DataFrame, *, hashed: bool = False) -> DataFrame:
    """Materialize a lookup table for a join. It is broadcast if small enough, and shuffled otherwise.

    With ``hashed``, the fallback is a shuffle hash join, which holds the lookup table in memory one partition
    at a time and avoids sorting the much larger side.
    """
    path = new_scratch_path(df.sparkSession, "lookup")
    return _broadcast_if_small(_spill(df, path), path, hashed)


def build_lookup_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` as a ``lookup`` and delete the intermediate data it created."""
    path = new_scratch_path(spark, "lookup")
    with scratch_scope(spark):
        return _broadcast_if_small(_spill(build_fn(), path), path)


def lookup_with_broadcast_flag(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return a hashed ``lookup`` and whether it is broadcast, in which case the other side needs no shuffle."""
    path = new_scratch_path(df.sparkSession, "lookup")
    return _broadcast_if_small(_spill(df, path), path, hashed=True), _is_broadcastable(
        df.sparkSession, path
    )


def _is_broadcastable(spark: SparkSession, path: str) -> bool:
    return HadoopFileSystem(spark).total_bytes(path) <= MAX_BROADCAST_BYTES


def _broadcast_if_small(
    materialized_df: DataFrame, path: str, hashed: bool = False
) -> DataFrame:
    if _is_broadcastable(materialized_df.sparkSession, path):
        return F.broadcast(materialized_df)
    return materialized_df.hint("shuffle_hash") if hashed else materialized_df


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a DataFrame as an Arrow table, raising rather than truncating if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise TooManyRowsError(f"More than {max_rows} {description}")
    return table


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python tuples as a local relation, without starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def spread(df: DataFrame, block: str, n_blocks: int) -> DataFrame:
    """Repartition by a zero-based block ID so that blocks are distributed evenly across tasks.

    Blocks are few, small and expensive to process: hash partitioning would cause skew, and adaptive query
    execution would coalesce them into one partition.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionById(
        max(1, min(n_blocks, parallelism), n_blocks // BLOCKS_PER_TASK), block
    )


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], max_workers: int | None = None
) -> list:
    """Run independent chains of Spark jobs concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers or max(1, len(steps))) as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [
            pool.submit(contextvars.copy_context().run, wrap_target(step))
            for step in steps
        ]
        return [future.result() for future in futures]
