"""Highly variable gene selection, based on dispersion relative to mean expression (Satija et al. 2015)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cytolake.functions.layers import mean_with_zeros, variance_with_zeros
from cytolake.operators.matrix import entries
from cytolake.operators.normalize import scaling_aggregates
from cytolake.runtime import materialize

NUM_MEAN_BINS = 20


def find_variable_genes(matrix: DataFrame, n_top_genes: int) -> DataFrame:
    """Score every gene of a log-normalised matrix and flag the top ``n_top_genes`` as ``highly_variable``.

    Log dispersions are standardised within bins of similar mean expression. All ties at the cutoff are included.
    The same pass over the matrix computes ``n_cells``, as well as ``gene_mean`` and ``gene_sd`` for scaling.
    """
    moments = materialize(_compute_gene_moments(matrix))
    min_mean, max_mean = moments.agg(F.min("means"), F.max("means")).first()
    bin_width = (max_mean - min_mean) / NUM_MEAN_BINS if min_mean != max_mean else 1.0
    right_closed_bin = F.ceil((F.col("means") - F.lit(min_mean)) / bin_width) - 1
    binned = moments.withColumn(
        "mean_bin",
        F.greatest(F.lit(0), F.least(right_closed_bin, F.lit(NUM_MEAN_BINS - 1))).cast(
            "int"
        ),
    )

    dispersion = F.col("dispersions")
    window = Window.partitionBy("mean_bin")
    is_singleton = dispersion.isNotNull() & (F.count(dispersion).over(window) == 1)
    z_score = F.try_divide(
        dispersion - F.avg(dispersion).over(window),
        F.stddev_samp(dispersion).over(window),
    )
    scored = materialize(
        binned.withColumn(
            "dispersions_norm", F.when(is_singleton, 1.0).otherwise(z_score)
        )
    )

    score = F.col("dispersions_norm")
    cutoff = (
        scored.orderBy(score.desc_nulls_last())
        .limit(n_top_genes)
        .agg(F.min(score))
        .first()[0]
    )
    return scored.withColumn(
        "highly_variable", F.coalesce(score >= F.lit(cutoff), F.lit(False))
    )


def _compute_gene_moments(matrix: DataFrame) -> DataFrame:
    n_cells = F.lit(matrix.count())
    values = entries(matrix, "norm_data", keep=()).withColumn(
        "unlogged", F.expm1("norm_data")
    )
    mean = mean_with_zeros("unlogged", n_cells)
    variance = variance_with_zeros("unlogged", n_cells)
    return values.groupBy("gene").agg(
        F.count("*").alias("n_cells"),
        F.log1p(mean).alias("means"),
        F.when(variance > 0, F.log(variance / mean)).alias("dispersions"),
        *scaling_aggregates("norm_data", n_cells),
    )
