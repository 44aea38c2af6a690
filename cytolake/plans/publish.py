"""Write the report tables for a run."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.functions.names import column, label_text
from cytolake.operators import reports
from cytolake.operators.celltypes import (
    LABEL_SUFFIX,
    annotated_models,
    unpivot_annotations,
)
from cytolake.operators.markers import (
    get_clustering_columns,
    compute_dotplot_stats,
    select_top_markers,
)
from cytolake.operators.matrix import collect_gene_names
from cytolake.plans.explore import feature_points, layout_points
from cytolake.plans.results import LATEST, open_results
from cytolake.runtime import run_concurrently
from cytolake.sources.dataset import Dataset, DatasetWriter

REPORTS_DIR = "reports"
# Marker genes for the main blood cell types, used as the default panel.
BLOOD_MARKERS = {
    "T cells": ("CD3D", "CD3E", "IL7R", "LTB"),
    "cytotoxic T cells": ("NKG7", "GNLY", "GZMB", "CD8A"),
    "NK cells": ("KLRD1", "FCGR3A", "KLRF1"),
    "B cells": ("MS4A1", "CD79A"),
    "monocytes": ("LYZ", "S100A8", "S100A9", "CTSD", "CD14"),
    "dendritic cells": ("FCER1A", "CST3"),
    "platelets": ("PPBP", "PF4"),
}
DEFAULT_PANEL = tuple(gene for genes in BLOOD_MARKERS.values() for gene in genes)
# Cell count reconciliation per table: (grouping columns across which cells repeat, cell count expression per group).
CELL_COUNT_CHECKS = {
    "qc_distribution_by_file": (["metric"], "sum(n_cells)"),
    "doublet_qc_distribution": (["metric"], "sum(n_cells)"),
    "cells_per_file": ([], "sum(n_cells)"),
    "cells_per_file_and_sample": ([], "nvl(sum(n_cells), 0)"),
    "cells_per_cluster": (["cluster_col"], "sum(n_cells)"),
    "celltype_composition": (["model"], "sum(n_cells)"),
    "embedding_points_annotated": ([], "count(*)"),
    "gene_expression_points": ([], "count(DISTINCT cell_id)"),
    "protein_expression_points": ([], "count(DISTINCT cell_id)"),
    "marker_dotplot": ([], "bigint(NULL)"),
}


def publish_reports(
    spark: SparkSession,
    results_dir: str,
    run: str = LATEST,
    panel: Sequence[str] = DEFAULT_PANEL,
) -> Dataset:
    """Write a completed run's report tables to its ``reports`` folder.

    Points are coloured by the first clustering and the first model. Marker, doublet and protein tables
    are written only if the run has the corresponding data.
    """
    results = open_results(spark, results_dir, run)
    study = results.dataset
    cells = study["cells"]
    matrix = study["rna/matrix"]
    with DatasetWriter(spark, f"{results.folder}/{REPORTS_DIR}") as published:
        labels = unpivot_annotations(cells, keep=["source_file", "sample_name"])
        builders = {
            "qc_distribution_by_file": lambda: reports.compute_qc_distribution(cells),
            "cells_per_file": lambda: reports.cells_per_file(cells),
            "cells_per_file_and_sample": lambda: reports.cells_per_file_and_sample(
                cells
            ),
            "cells_per_cluster": lambda: reports.cells_per_cluster(cells),
            "celltype_composition": lambda: reports.celltype_composition(labels),
            "embedding_points_annotated": lambda: _get_annotated_points(study),
            "gene_expression_points": lambda: feature_points(study, list(panel)),
        }
        if results.markers is not None:
            builders["marker_dotplot"] = lambda: compute_dotplot_stats(
                matrix, cells, select_top_markers(results.markers)
            )
        if results.doublet_qc is not None:
            group_cols = ["source_file", "predicted_doublet"]
            builders["doublet_qc_distribution"] = (
                lambda: reports.compute_qc_distribution(results.doublet_qc, group_cols)
            )
        if "prot" in study.modalities:
            proteins = collect_gene_names(study["prot/features"])
            builders["protein_expression_points"] = lambda: feature_points(
                study, proteins, "prot"
            )

        def write_report(name: str) -> None:
            published.put(name, builders[name]())

        run_concurrently(
            spark, *[functools.partial(write_report, name) for name in builders]
        )
    return published


def _get_annotated_points(study: Dataset) -> DataFrame:
    cells = study["cells"]
    cell_annotations = cells.select(
        "cell_id",
        "total_counts",
        "pct_counts_mt",
        label_text(column(min(get_clustering_columns(cells)))).alias("cluster"),
        column(f"{annotated_models(cells)[0]}{LABEL_SUFFIX}").alias("predicted_labels"),
    )
    return layout_points(study).join(cell_annotations, "cell_id")


def summarize_reports(published: Dataset) -> DataFrame:
    """Return row and cell counts for each published table, to check that no cells were dropped."""

    def summarize_table(name: str) -> DataFrame:
        group_cols, count_sql = CELL_COUNT_CHECKS[name]
        counts = (
            published[name]
            .groupBy(*group_cols)
            .agg(F.expr("count(*) AS n_rows"), F.expr(f"{count_sql} AS n_cells"))
        )
        return counts.selectExpr(
            f"'{name}' AS report",
            "nvl(sum(n_rows), 0) AS n_rows",
            "max(n_cells) AS n_cells",
        )

    return functools.reduce(
        DataFrame.unionByName, map(summarize_table, published.names)
    )
