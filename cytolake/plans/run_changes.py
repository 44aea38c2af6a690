"""Compare two completed runs of a study using only their stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.operators.agreement import adjusted_rand_index, match_clusters
from cytolake.operators.markers import get_clustering_columns
from cytolake.plans.preprocess import JOINT_GRAPH_NAME
from cytolake.plans.results import LATEST, RunResults, open_results
from cytolake.plans.study import cell_outcomes
from cytolake.runtime import lookup, materialize, scratch_scope
from cytolake.sources.dataset import Dataset, DatasetWriter

DEFAULT_CLUSTERING = "leiden_1.0"
OUTCOME_SQL = """CASE
    WHEN old_cluster IS NULL AND new_cluster IS NULL THEN 'excluded'
    WHEN new_cluster IS NULL THEN 'lost'
    WHEN old_cluster IS NULL THEN 'gained'
    WHEN old_type <=> new_type THEN 'same'
    ELSE 'relabelled'
END"""


def compare_runs(
    spark: SparkSession,
    old_results_dir: str,
    new_results_dir: str,
    output: str,
    clustering: str = DEFAULT_CLUSTERING,
    old_run: str = LATEST,
    new_run: str = LATEST,
) -> Dataset:
    """Record which cells were lost, gained or relabelled, and match each new cluster to an old one.

    The result contains ``cells``, with one row per cell merged by either run, and ``overlaps``, the contingency table
    of cells retained by both. Removed doublets do not count as retained. Cell types come from each run's first model.
    In a multimodal run, ``clustering`` also resolves to its joint-graph equivalent. Neither run is modified.
    """
    old_cells = _select_prefixed_cells(
        open_results(spark, old_results_dir, old_run), clustering, "old"
    )
    new_cells = _select_prefixed_cells(
        open_results(spark, new_results_dir, new_run), clustering, "new"
    )
    with scratch_scope(spark), DatasetWriter(spark, output) as changes:
        compare_cols = [
            f"{prefix}_{name}"
            for name in ("status", "cluster", "type")
            for prefix in ("old", "new")
        ]
        joined = old_cells.join(new_cells, "cell_id", "full")
        cells = materialize(
            joined.selectExpr("cell_id", *compare_cols, f"{OUTCOME_SQL} AS outcome")
        )
        overlaps = changes.put(
            "overlaps", cells.groupBy("old_cluster", "new_cluster").count().dropna()
        )
        ari = changes.notes["adjusted_rand"] = adjusted_rand_index(overlaps)
        matched = cells.join(lookup(match_clusters(overlaps)), "new_cluster", "left")
        ari_col = F.lit(ari).cast("double").alias("adjusted_rand")
        changes.put(
            "cells",
            matched.select(
                *cells.columns, "matched_cluster", "match_fraction", ari_col
            ),
        )
    return changes


def _select_prefixed_cells(
    results: RunResults, clustering: str, prefix: str
) -> DataFrame:
    available = get_clustering_columns(results.dataset["cells"])
    cluster_col = next(
        (
            name
            for name in (clustering, f"{clustering}_{JOINT_GRAPH_NAME}")
            if name in available
        ),
        None,
    )
    if cluster_col is None:
        raise ValueError(
            f"The run {results.folder} has no clustering {clustering!r}, only {available}"
        )
    cells = cell_outcomes(results, cluster_col).select(
        "cell_id", "qc_status", "cluster", "cell_type"
    )
    return cells.toDF(
        "cell_id", f"{prefix}_status", f"{prefix}_cluster", f"{prefix}_type"
    )
