"""Aggregations for comparing samples in an annotated dataset: pseudobulk counts and cell-type composition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.operators.samples import (
    PROFILE_KEYS,
    assign_profiles,
    compute_composition,
    aggregate_profile_counts,
)
from cytolake.plans.preprocess import get_raw_counts
from cytolake.runtime import scratch_scope
from cytolake.sources.dataset import Dataset, DatasetWriter


def pseudobulk(spark: SparkSession, source: str, output: str, model: str) -> Dataset:
    """Sum the raw counts of the dataset at ``source`` by file, sample and the cell type predicted by ``model``.

    The result contains the aggregated matrix ``sums``, with one row per profile and gene, and the ``profiles`` table.
    No minimum profile size is applied.
    """
    annotated = Dataset.open(spark, source)
    matrix = get_raw_counts(annotated)
    with scratch_scope(spark), DatasetWriter(spark, output) as dataset:
        profiles, assignments = assign_profiles(annotated["cells"], model)
        sums = dataset.put("sums", aggregate_profile_counts(matrix, assignments))
        padded_counts = sums.select("profile_id", "sum_counts").union(
            profiles.select("profile_id", F.lit(0.0))
        )
        totals = padded_counts.groupBy("profile_id").agg(
            F.sum("sum_counts").alias("profile_counts")
        )
        dataset.put(
            "profiles",
            profiles.join(totals, "profile_id").withColumn("model", F.lit(model)),
        )
    return dataset


def get_profile_entries(dataset: Dataset) -> DataFrame:
    """Return the entries of a ``pseudobulk`` dataset joined with their profile keys and totals."""
    joined = dataset["sums"].join(dataset["profiles"], "profile_id")
    return joined.select(
        *PROFILE_KEYS,
        "gene",
        "model",
        "n_cells",
        "n_detected",
        "sum_counts",
        "profile_counts",
    )


def build_metadata_report(
    spark: SparkSession, source: str, group_cols: Sequence[str]
) -> DataFrame:
    """Report cell types and sequencing depth for the annotated dataset at ``source`` by ``group_cols`` (e.g. donor)."""
    return compute_composition(Dataset.open(spark, source)["cells"], group_cols)
