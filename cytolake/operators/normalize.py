"""Cleaning, normalising and standardising matrices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytolake.functions.layers import (
    TARGET_SUM,
    log_normalized,
    mean_with_zeros,
    row_sum,
    scaling_sd,
    variance_with_zeros,
)
from cytolake.functions.values import array_literal, finite_or_zero, clipped_z_score
from cytolake.operators.matrix import (
    MAX_DENSE_GENES,
    densify,
    collect_distinct_entries,
    entries,
)
from cytolake.operators.ranking import aggregate_with_quantiles
from cytolake.runtime import collect_bounded, lookup, materialize

# Maximum relative deviation of the median cell total from the target before the report warns.
TOTAL_TOLERANCE = 0.25


def clean_values(count_rows: DataFrame) -> DataFrame:
    """Drop zero, null and non-finite counts, deduplicate entries, and keep only genes with a positive total."""
    nonzero = count_rows.filter(finite_or_zero(F.col("raw_count")) != 0)
    by_cell = materialize(
        nonzero.groupBy("cell_id").agg(collect_distinct_entries().alias("entries"))
    )
    values = by_cell.select("cell_id", F.inline("entries")).withColumnRenamed(
        "raw_count", "clean_value"
    )
    totals = (
        values.groupBy("gene")
        .agg(F.sum("clean_value").alias("gene_total"))
        .filter("gene_total > 0")
    )
    return values.join(lookup(totals), "gene").select(
        "cell_id", "gene", "clean_value", "gene_total"
    )


def log_normalize(matrix: DataFrame) -> DataFrame:
    """Add the layer ``norm_data``: counts scaled to 10,000 per cell, then ``ln(1 + x)``."""
    return matrix.withColumn("norm_data", log_normalized("counts"))


def select_expression_layer(matrix: DataFrame) -> tuple[DataFrame, str]:
    """Return the matrix with ``norm_data`` set for annotation and marker detection, and the source layer's name.

    Prefers an existing ``norm_data`` layer, then log-normalised ``counts``, then ``main`` without normalisation.
    """
    for layer in ("norm_data", "counts", "main"):
        if layer in matrix.columns:
            cleaned = F.transform(layer, finite_or_zero)
            values = log_normalized(cleaned) if layer == "counts" else cleaned
            return matrix.withColumn("norm_data", values), layer
    raise ValueError(
        f"The matrix has no layer norm_data, counts or main, only {matrix.columns}"
    )


def build_normalization_report(matrix: DataFrame, n_genes: int) -> DataFrame:
    """Build a one-row report on whether the values chosen by ``select_expression_layer`` look normalised.

    Log-transformed values cannot sum to the target, so ``median_unlogged_total`` inverts the transform first.
    """
    matrix, source_layer = select_expression_layer(matrix)
    implicit_zero = F.when(F.size("genes") < n_genes, 0.0)
    totals = {"total": row_sum("norm_data")}
    if source_layer != "main":
        totals["unlogged"] = row_sum(
            F.transform("norm_data", lambda value: F.expm1(value))
        )
    per_cell = materialize(
        matrix.select(
            F.least(F.array_min("norm_data"), implicit_zero).alias("low"),
            F.greatest(F.array_max("norm_data"), implicit_zero).alias("high"),
            *[total.alias(name) for name, total in totals.items()],
        )
    )
    values = per_cell.unpivot(["low", "high"], list(totals), "kind", "value")
    medians = aggregate_with_quantiles(
        values,
        ["kind"],
        {"median": 0.5},
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    median_total = F.expr("max(median) FILTER (WHERE kind = 'total')")
    return medians.agg(
        F.lit(source_layer).alias("chosen"),
        median_total.alias("median_total"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
        (F.abs(median_total - TARGET_SUM) > TOTAL_TOLERANCE * TARGET_SUM).alias("warn"),
        F.expr("max(median) FILTER (WHERE kind = 'unlogged') AS median_unlogged_total"),
    )


def scaling_aggregates(value_column: str, n_cells: Column) -> list[Column]:
    """Return the per-gene aggregate expressions ``gene_mean`` and ``gene_sd``, including implicit zeros."""
    return [
        mean_with_zeros(value_column, n_cells).alias("gene_mean"),
        scaling_sd(variance_with_zeros(value_column, n_cells)).alias("gene_sd"),
    ]


def compute_gene_scaling(matrix: DataFrame, layer: str, n_cells: int) -> DataFrame:
    """Compute a layer's ``gene_mean`` and ``gene_sd`` for each gene with at least one entry."""
    return (
        entries(matrix, layer, keep=())
        .groupBy("gene")
        .agg(*scaling_aggregates(layer, F.lit(n_cells)))
    )


def scale_entries(matrix: DataFrame, layer: str = "norm_data") -> DataFrame:
    """Standardise and clip each gene without densifying the matrix.

    Returns one row per stored entry. ``zero_scaled`` is the scaled value for cells with no entry for the gene.
    """
    mean, sd = F.col("gene_mean"), F.col("gene_sd")
    scaling = lookup(compute_gene_scaling(matrix, layer, matrix.count()))
    return (
        entries(matrix, layer)
        .join(scaling, "gene")
        .select(
            "cell_id",
            "gene",
            clipped_z_score(F.col(layer), mean, sd).alias("scaled"),
            clipped_z_score(F.lit(0.0), mean, sd).alias("zero_scaled"),
            mean,
            sd,
        )
    )


def _compute_geometric_means(matrix: DataFrame, n_cells: int) -> DataFrame:
    mean_log = mean_with_zeros(F.log1p("counts"), F.lit(n_cells))
    return (
        entries(matrix, "counts", keep=())
        .groupBy("gene")
        .agg(F.exp(mean_log).alias("geometric_mean"))
    )


def _centred_log_ratio(count: Column, geometric_mean: Column) -> Column:
    return F.log1p(count / geometric_mean)


def compute_clr_entries(matrix: DataFrame) -> DataFrame:
    """Return each stored count with ``clr``, its centred log ratio computed across cells."""
    joined = entries(matrix, "counts").join(
        lookup(_compute_geometric_means(matrix, matrix.count())), "gene"
    )
    clr = _centred_log_ratio(F.col("counts"), F.col("geometric_mean"))
    return joined.select("cell_id", "gene", "counts", clr.alias("clr"))


def scale_proteins(matrix: DataFrame, proteins: list[str]) -> DataFrame:
    """Return a dense matrix for an antibody panel, with the layers ``counts``, ``clr`` and ``scaled``."""
    n_cells = matrix.count()

    def collect_in_panel_order(statistics: DataFrame) -> Column:
        stats_by_gene = {
            row["gene"]: row
            for row in collect_bounded(
                statistics, MAX_DENSE_GENES, "proteins"
            ).to_pylist()
        }
        return array_literal(
            [stats_by_gene.get(name) for name in proteins],
            statistics.schema.simpleString(),
        )

    dense = densify(matrix, proteins)
    geometric_means = collect_in_panel_order(_compute_geometric_means(dense, n_cells))[
        "geometric_mean"
    ]
    dense = dense.withColumn(
        "clr", F.zip_with("counts", geometric_means, _centred_log_ratio)
    )
    scaling = collect_in_panel_order(compute_gene_scaling(dense, "clr", n_cells))
    scaled = F.zip_with(
        "clr",
        scaling,
        lambda value, stats: clipped_z_score(
            value, stats["gene_mean"], stats["gene_sd"]
        ),
    )
    return dense.withColumn("scaled", scaled)
