"""Exact ranks and quantiles within groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cytolake.runtime import lookup, materialize

# Groups up to these sizes are processed in a single task; larger ones are range-partitioned.
MAX_WINDOW_ROWS = 2_000_000
MAX_PERCENTILE_ROWS = 200_000
# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def fits_single_window(n_rows: int | None) -> bool:
    return n_rows is not None and n_rows <= MAX_WINDOW_ROWS


def add_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    weights: dict[str, Column],
    largest_group: int | None = None,
) -> DataFrame:
    """Add running totals of ``weights``, ordered by ``order``, within each group of non-null ``keys``.

    For each name in ``weights``, add ``<name>_through``, the cumulative sum including all rows tied with
    the current row, and ``<name>_tied``, the sum over only those tied rows.

    Tied rows go to the same partition, so pre-aggregate them if they could cause skew.

    Unless ``largest_group`` shows that every group fits in one task, rows are range-partitioned, summed within
    each partition and offset by the totals of preceding partitions. Only groups that cross a partition
    boundary need an offset, so there is at most one per partition.
    """
    if fits_single_window(largest_group):
        return add_window_running_totals(rows, keys, order, weights)

    partitioned = materialize(
        rows.repartitionByRange(*keys, order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(*[F.sum(weight).alias(f"_{name}") for name, weight in weights.items()])
        .withColumns(
            {f"_{name}": F.sum(f"_{name}").over(preceding_window) for name in weights}
        )
        .dropna()
    )
    local_totals = add_window_running_totals(
        partitioned, [*keys, "_slice"], order, weights
    )
    global_totals = {
        f"{name}_through": F.expr(f"{name}_through + coalesce(_{name}, 0)")
        for name in weights
    }
    joined = local_totals.join(lookup(offsets), [*keys, "_slice"], "left")
    return joined.withColumns(global_totals).drop(
        "_slice", *[f"_{name}" for name in weights]
    )


def add_window_running_totals(
    rows: DataFrame, keys: Sequence[str], order: str, weights: dict[str, Column]
) -> DataFrame:
    """Add the same columns as ``add_running_totals`` for groups known to fit in a single task."""
    window = Window.partitionBy(*keys).orderBy(order)
    frames = {
        "through": window.rangeBetween(Window.unboundedPreceding, Window.currentRow),
        "tied": window.rangeBetween(Window.currentRow, Window.currentRow),
    }
    return rows.withColumns(
        {
            f"{name}_{suffix}": F.sum(weight).over(frame)
            for name, weight in weights.items()
            for suffix, frame in frames.items()
        }
    )


def get_max_group_size(rows: DataFrame, keys: Sequence[str]) -> int:
    return rows.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def add_row_index(
    rows: DataFrame, keys: Sequence[str], order: str, name: str
) -> DataFrame:
    """Add a 0-based row index within each group, ordered by the unique column ``order``."""
    ranked = add_running_totals(
        rows, keys, order, {"rows": F.lit(1)}, get_max_group_size(rows, keys)
    )
    return ranked.withColumn(name, F.col("rows_through") - 1).drop(
        "rows_through", "rows_tied"
    )


def aggregate_with_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    quantiles: dict[str, float],
    *aggregates: Column,
    exact: bool = True,
    largest_group: int | None = None,
) -> DataFrame:
    """Return one row per group with the named quantiles of the ``value`` column and any additional aggregates.

    Exact quantiles use linear interpolation. Spark's ``percentile`` buffers a group's values in one task, so it
    is used only when the largest group is small; otherwise the values are ranked across tasks.
    """
    probabilities = list(quantiles.values())
    if not exact:
        quantiles_expr = F.percentile_approx("value", probabilities, SKETCH_ACCURACY)
    elif (largest_group or get_max_group_size(values, keys)) <= MAX_PERCENTILE_ROWS:
        quantiles_expr = F.percentile("value", probabilities)
    else:
        quantiles_df = _compute_quantiles_by_rank(values, keys, quantiles)
        return (
            quantiles_df.join(values.groupBy(*keys).agg(*aggregates), list(keys))
            if aggregates
            else quantiles_df
        )
    summary = values.groupBy(*keys).agg(quantiles_expr.alias("_quantiles"), *aggregates)
    quantile_columns = {
        name: F.col("_quantiles")[i] for i, name in enumerate(quantiles)
    }
    return summary.withColumns(quantile_columns).drop("_quantiles")


def _compute_quantiles_by_rank(
    values: DataFrame, keys: Sequence[str], quantiles: dict[str, float]
) -> DataFrame:
    value_counts = materialize(values.groupBy(*keys, "value").count())
    group_sizes = lookup(value_counts.groupBy(*keys).agg(F.sum("count").alias("size")))
    ranked = add_running_totals(
        value_counts, keys, "value", {"n": F.col("count")}
    ).join(group_sizes, list(keys))

    def get_value_at_rank(rank: Column) -> Column:
        contains_rank = (F.col("n_through") - F.col("n_tied") <= rank) & (
            rank < F.col("n_through")
        )
        return F.max(F.when(contains_rank, F.col("value")))

    def interpolate_quantile(probability: float) -> Column:
        position = (F.col("size") - 1) * probability
        low = get_value_at_rank(F.floor(position))
        high = get_value_at_rank(F.ceil(position))
        fraction = F.max(position - F.floor(position))
        return F.when(low == high, low).otherwise(
            low * (1 - fraction) + high * fraction
        )

    return ranked.groupBy(*keys).agg(
        *[interpolate_quantile(p).alias(name) for name, p in quantiles.items()]
    )
