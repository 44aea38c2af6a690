"""DataFrame utilities shared by the text operators."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cytolake.llm.texts import (
    Texts,
    batched,
    changes,
    find_runs,
    stable_argsort,
    text_batches,
)
from cytolake.sources.files import literal_path

BUNDLE_SCHEMA = "bucket long, records binary"
# Approximate number of records a task buffers before bundling, and the target number of records per bucket.
BUCKET_RECORDS = 1 << 19
# With more buckets than this, a task's bundles would be tiny, so records are shuffled in two stages.
MAX_FAN_OUT = 2048
ARROW_BATCH_BYTES = 6 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(
        literal_path(f"{str(tables_dir).rstrip('/')}/{name}.parquet")
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    Both the JVM and Python hold several off-heap copies of a batch, which can be 64 MB by default.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, ARROW_BATCH_BYTES)


def utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to binary, treating null as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b""))


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().int}"


def deduplicate_by_id(rows: DataFrame, id_col: str, priority: Column) -> DataFrame:
    """Keep one row per id, choosing one with the highest ``priority``. All rows with a null id are kept.

    Ids are almost always unique, so the id column is checked for duplicates first to avoid shuffling full rows.
    """
    key = F.col(id_col)
    rows_with_id = rows.where(key.isNotNull())
    if rows_with_id.groupBy(key.alias("id")).count().where("count > 1").count() == 0:
        return rows
    candidates = rows_with_id.select(
        key.alias("id"), F.struct("*").alias("row"), priority.alias("preference")
    )
    deduplicated = candidates.groupBy("id").agg(
        F.max_by("row", "preference").alias("row")
    )
    return deduplicated.select("row.*").union(rows.where(key.isNull()))


def with_computed_columns(
    rows: DataFrame, compute: Callable[..., pa.Array], schema: str, *inputs: Column
) -> DataFrame:
    """Apply ``compute`` to ``inputs`` as an Arrow UDF, and add or replace a column for each struct field it returns.

    Only the inputs are sent to Python, and only once, however often the new columns are referenced.
    """
    struct_type = StructType.fromDDL(schema)
    result_col = temp_column_name()
    compute_udf = F.arrow_udf(
        lambda *columns: compute(*columns), struct_type
    ).asNondeterministic()
    computed = rows.withColumn(result_col, compute_udf(*inputs))
    return (
        computed.drop(*struct_type.names)
        .select("*", f"{result_col}.*")
        .drop(result_col)
    )


def with_text_metrics(
    rows: DataFrame,
    text: Column | str,
    metrics_fn: Callable[[Texts], list],
    schema: str,
) -> DataFrame:
    """Apply ``metrics_fn`` to each batch of texts and add the columns it returns, which must be in ``schema`` order."""
    struct_type = to_arrow_type(StructType.fromDDL(schema))

    def compute(column: pa.Array) -> pa.Array:
        parts = [
            pa.StructArray.from_arrays(metrics_fn(texts), struct_type.names)
            for _, texts in text_batches(column)
        ]
        return pa.chunked_array(
            [part.cast(struct_type) for part in parts], struct_type
        ).combine_chunks()

    return with_computed_columns(rows, compute, schema, utf8_bytes(text))


def iter_single_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield single-row batches, for tables in which each row is a unit of work."""
    return (
        batch.slice(index, 1) for batch in batches for index in range(batch.num_rows)
    )


def bundle_records(
    records: np.ndarray, hashes: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Hash-partition fixed-width records into buckets, packing each bucket into one row (a bundle).

    Shuffling billions of tiny rows is dominated by per-row overhead. A bundle stores the first byte of all its
    records, then the second, and so on, so that shuffle compression can remove the redundancy between them.

    Above ``MAX_FAN_OUT`` buckets, each row covers a range of buckets and each record is tagged with its bucket id,
    which ``group_by_bucket`` uses to route it to its final bucket.
    """
    buckets = (hashes % np.uint64(n_buckets)).view(np.int64)
    raw = records.view(np.uint8).reshape(len(records), records.itemsize)
    if n_buckets <= MAX_FAN_OUT:
        return _pack_by_bucket(raw, buckets)
    bucket_id_bytes = buckets.astype(np.uint32).view(np.uint8).reshape(-1, 4)
    return _pack_by_bucket(
        np.hstack([raw, bucket_id_bytes]), buckets // math.isqrt(n_buckets)
    )


def group_by_bucket(bundled: DataFrame, dtype: np.dtype, n_buckets: int) -> GroupedData:
    """Group the output of ``bundle_records`` by final bucket. ``dtype`` is the type of the bundled records."""

    def rebucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = (value.as_py() for batch in batches for value in batch["records"])
        for bundles in batched(packed, len, BUCKET_RECORDS * (dtype.itemsize + 4)):
            raw = _unpack_records(bundles, dtype.itemsize + 4)
            yield _pack_by_bucket(
                raw[:, :-4], raw[:, -4:].copy().view(np.uint32).ravel().astype(np.int64)
            )

    if n_buckets > MAX_FAN_OUT:
        salt = F.pmod(F.xxhash64("records"), F.lit(math.isqrt(n_buckets)))
        bundled = (
            bundled.repartition("bucket", salt)
            .sortWithinPartitions("bucket")
            .mapInArrow(rebucket, BUNDLE_SCHEMA)
        )
    return bundled.groupBy("bucket")


def unbundle_records(bucket: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack all of a bucket's bundles into one record array."""
    return (
        _unpack_records(bucket["records"].to_pylist(), dtype.itemsize)
        .view(dtype)
        .ravel()
    )


def _pack_by_bucket(raw: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    order = stable_argsort(buckets)
    starts, sizes = find_runs(changes(buckets[order]))
    raw = raw.take(order, axis=0)
    packed = [
        raw[start : start + size].T.tobytes()
        for start, size in zip(starts.tolist(), sizes.tolist())
    ]
    return pa.record_batch(
        {"bucket": buckets[order[starts]], "records": pa.array(packed, pa.binary())}
    )


def _unpack_records(packed: list[bytes], width: int) -> np.ndarray:
    byte_planes = [
        np.frombuffer(bundle, np.uint8).reshape(width, -1) for bundle in packed
    ]
    return np.ascontiguousarray(np.concatenate(byte_planes, axis=1).T)


def coalesce_records(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small record arrays into batches large enough to bundle efficiently."""
    return (np.concatenate(batch) for batch in batched(parts, len, BUCKET_RECORDS))


def make_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a record array from field values. The first field determines the length."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def choose_bucket_count(
    spark: SparkSession, n_records: int, per_bucket: int = BUCKET_RECORDS
) -> int:
    """Return a bucket count that bounds the bucket size and provides at least one bucket per core."""
    return max(spark.sparkContext.defaultParallelism, -(-n_records // per_bucket))
