"""Aggregations for comparing samples, donors and other groups of annotated cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cytolake.functions.names import column, label_text
from cytolake.operators.celltypes import (
    LABEL_SUFFIX,
    annotated_models,
    unpivot_annotations,
)
from cytolake.operators.matrix import entries
from cytolake.operators.qc import ensure_source_file
from cytolake.runtime import lookup

PROFILE_KEYS = ["source_file", "sample_name", "predicted_labels"]


def assign_profiles(cells: DataFrame, model: str) -> tuple[DataFrame, DataFrame]:
    """Return the pseudobulk profiles with their ``n_cells``, and a mapping from ``cell_id`` to ``profile_id``.

    A profile groups cells by file, sample and the cell type predicted by ``model``. Its id is its minimum cell id,
    which keeps long names out of the aggregation keys. Missing names and labels are treated as ``nan``.
    """
    if model not in annotated_models(cells):
        raise ValueError(
            f"The cells have no labels of the model {model!r}; available are {annotated_models(cells)}"
        )
    sample = F.col("sample_name") if "sample_name" in cells.columns else F.lit(None)
    keys = map(
        label_text, [F.col("source_file"), sample, column(f"{model}{LABEL_SUFFIX}")]
    )
    cell_keys = (
        ensure_source_file(cells)
        .select("cell_id", *keys)
        .toDF("cell_id", *PROFILE_KEYS)
    )
    grouped = cell_keys.groupBy(PROFILE_KEYS)
    profiles = lookup(
        grouped.agg(F.min("cell_id").alias("profile_id"), F.count("*").alias("n_cells"))
    )
    return profiles, cell_keys.join(profiles, PROFILE_KEYS).select(
        "cell_id", "profile_id"
    )


def aggregate_profile_counts(matrix: DataFrame, assignments: DataFrame) -> DataFrame:
    """Count expressing cells and sum raw counts for each profile and gene with a stored entry.

    Map-side aggregation limits the shuffle to one row per profile, gene and task, regardless of profile size.
    """
    joined = matrix.select("cell_id", "genes", "counts").join(
        lookup(assignments), "cell_id"
    )
    grouped = entries(joined, "counts", keep=["profile_id"]).groupBy(
        "profile_id", "gene"
    )
    return grouped.agg(
        F.count("*").alias("n_detected"), F.sum("counts").alias("sum_counts")
    )


def compute_composition(cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute cell count, file count, mean depth and within-group fraction per model, group and predicted cell type.

    Each of ``group_cols`` is grouped separately. Values are compared as strings, with missing values as ``nan``.
    Depth is null for cells without QC metrics.
    """
    if not group_cols or not set(group_cols) <= set(cells.columns):
        raise ValueError(
            f"Cannot group by {list(group_cols)}; the cells have the columns {cells.columns}"
        )
    groups = [
        F.struct(F.lit(name), label_text(column(name)))
        for name in dict.fromkeys(group_cols)
    ]
    enriched = ensure_source_file(cells).withColumns(
        {
            "groups": F.array(
                *[
                    group.cast("struct<group_col string, group_value string>")
                    for group in groups
                ]
            ),
            "depth": (
                F.col("total_counts")
                if "total_counts" in cells.columns
                else F.lit(None).cast("double")
            ),
        }
    )
    exploded = unpivot_annotations(
        enriched, keep=["source_file", "depth", "groups"]
    ).select("*", F.inline("groups"))
    keys = ["model", "group_col", "group_value"]
    counts = exploded.groupBy(*keys, "predicted_labels").agg(
        F.count("*").alias("n_cells"),
        F.count_distinct("source_file").alias("n_files"),
        F.avg("depth").alias("mean_total_counts"),
    )
    return counts.withColumn(
        "fraction", F.col("n_cells") / F.sum("n_cells").over(Window.partitionBy(*keys))
    )
