"""Element-wise aggregation of fixed-size arrays produced by tasks, such as Gram matrices and gradients."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAN_IN = 64
STRIPE_SIZE = 131_072
# Partial sums with at most this many elements in total are collected to the driver without tree aggregation.
MAX_FETCHED_NUMBERS = 8_000_000


def _sum_binary_arrays(column: pa.ChunkedArray) -> np.ndarray:
    return sum(np.frombuffer(value.as_buffer()) for value in column)


def tree_sum(partials: DataFrame, n_partials: int) -> DataFrame:
    """Sum the serialised float64 arrays in ``numbers`` by ``key``.

    ``origin`` indexes each key's rows in the range ``[0, n_partials)``. Uses tree aggregation, so that no
    task sums more than ``FAN_IN`` arrays at a time.
    """

    def sum_group(group: pa.Table) -> pa.Table:
        total = _sum_binary_arrays(group.sort_by("origin")["numbers"])
        return pa.table(
            {
                "key": group["key"][:1],
                "origin": group["parent"][:1],
                "numbers": [total.tobytes()],
            }
        )

    while n_partials > 1:
        grouped = partials.withColumn(
            "parent", F.expr(f"int(origin DIV {FAN_IN})")
        ).groupBy("key", "parent")
        partials = grouped.applyInArrow(
            sum_group, "key int, origin int, numbers binary"
        )
        n_partials = math.ceil(n_partials / FAN_IN)
    return partials


def sum_over_partitions(
    rows: DataFrame,
    partition_func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Apply ``partition_func`` to each partition and sum the resulting arrays, each of ``size`` elements."""

    def compute_partial_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = np.ravel(partition_func(batches))
        for start in range(0, size, STRIPE_SIZE):
            chunk = values[start : start + STRIPE_SIZE].tobytes()
            yield pa.record_batch(
                {"key": pa.array([start], pa.int32()), "numbers": [chunk]}
            )

    partials = rows.mapInArrow(
        compute_partial_chunks, "key int, numbers binary"
    ).withColumn("origin", F.spark_partition_id())
    n_partitions = rows.rdd.getNumPartitions()
    if n_partitions * size > MAX_FETCHED_NUMBERS:
        partials = tree_sum(partials, n_partitions)
    collected = partials.toArrow()
    total = np.zeros(size)
    for start, chunk in zip(collected["key"].to_pylist(), collected["numbers"]):
        total[start : start + STRIPE_SIZE] += np.frombuffer(chunk.as_buffer())
    return total
