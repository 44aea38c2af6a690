"""First half of preprocessing: quality control, doublet removal and normalisation, in that order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.config import DoubletConfig, PreprocessConfig, QcConfig
from cytolake.operators import qc
from cytolake.operators.doublets import score_doublets, with_doublet_report
from cytolake.operators.matrix import filter_genes, get_distinct_genes
from cytolake.operators.normalize import log_normalize
from cytolake.runtime import run_concurrently, lookup, materialize
from cytolake.sources.csv_exports import select_doublet_qc_columns
from cytolake.sources.dataset import DatasetWriter

DOUBLET_CSV = "doublet_qc.csv"
PRE_DOUBLET_SNAPSHOT = "before_doublet_removal"


@dataclass(frozen=True)
class QCResult:
    """All cells with their QC metrics and ``qc_status``, plus the thresholds computed in ``auto`` mode."""

    cells: DataFrame
    thresholds: DataFrame | None


def run_cell_qc(cells: DataFrame, matrix: DataFrame, config: QcConfig) -> QCResult:
    """Compute QC metrics and assign a QC status to every cell in a materialized count matrix."""
    metrics = qc.compute_cell_metrics(matrix.select("cell_id", "genes", "counts"))
    metrics = metrics.withColumn("n_genes", F.col("n_genes_by_counts"))
    with_metrics = (
        qc.ensure_source_file(cells)
        .drop(*metrics.columns[1:], "predicted_doublet")
        .join(metrics, "cell_id")
    )
    with_status, thresholds = qc.assign_qc_status(materialize(with_metrics), config)
    return QCResult(materialize(with_status), thresholds)


def filter_and_normalize(
    cells: DataFrame,
    matrix: DataFrame,
    config: PreprocessConfig,
    dataset: DatasetWriter,
) -> None:
    """Write the filtered ``cells``, their ``rna/matrix`` and ``rna/features``, and the ``qc/`` reports.

    QC metrics use all genes, thresholds use all cells with a valid sample tag, the gene filter uses cells that
    passed QC, doublet detection uses raw counts, and normalisation uses only the remaining data. A ``matrix``
    bucketed like the dataset is never shuffled: each cell subset is materialized and then joined to it.
    """
    qc_result = run_cell_qc(cells, matrix, config.qc)
    cells = qc.passed(qc_result.cells).drop("qc_status")
    counts = matrix.select("cell_id", "genes", "counts")

    def filter_matrix() -> DataFrame:
        passed_counts = counts.join(
            lookup(cells.select("cell_id", "source_file")), "cell_id"
        )
        return filter_genes(passed_counts, config.qc.min_cells)

    filtered, gene_metrics, _ = run_concurrently(
        dataset.spark,
        filter_matrix,
        lambda: _compute_valid_sample_gene_metrics(counts, qc_result),
        lambda: _write_qc_reports(qc_result, dataset),
    )
    qc_cells = qc_result.cells.withColumn(
        "predicted_doublet", F.lit(None).cast("boolean")
    )
    if config.doublets.enabled:
        cells, filtered = _detect_doublets(
            cells, filtered, gene_metrics, config.doublets, dataset
        )
        qc_cells = qc_result.cells.join(
            cells.select("cell_id", "predicted_doublet"), "cell_id", "left"
        )
        if config.doublets.remove_after_detection:
            filtered = filtered.join(
                cells.filter("predicted_doublet").select("cell_id"),
                "cell_id",
                "left_anti",
            )
            cells = cells.filter("NOT predicted_doublet")

    def write_matrix() -> None:
        normalized = log_normalize(filtered)
        stored = dataset.put_matrix(
            "rna/matrix",
            normalized if config.store_raw_counts else normalized.drop("counts"),
        )
        dataset.put(
            "rna/features", gene_metrics.join(get_distinct_genes(stored), "gene")
        )

    run_concurrently(
        dataset.spark,
        write_matrix,
        lambda: dataset.put("cells", cells),
        lambda: dataset.put("qc/cells", qc_cells),
    )
    dataset.notes["n_cells"] = dataset["cells"].count()


def _compute_valid_sample_gene_metrics(
    counts: DataFrame, qc_result: QCResult
) -> DataFrame:
    valid_cells = qc.filter_valid_samples(qc_result.cells).select("cell_id")
    return materialize(
        qc.compute_gene_metrics(
            counts.join(valid_cells, "cell_id", "left_semi"), valid_cells.count()
        )
    )


def _write_qc_reports(qc_result: QCResult, dataset: DatasetWriter) -> None:
    dataset.put(
        "qc/removed",
        qc.summarize_removals(
            qc_result.cells.withColumn("keep", F.expr("qc_status = 'passed'"))
        ),
    )
    if qc_result.thresholds is not None:
        dataset.put("qc/thresholds", qc_result.thresholds)


def _detect_doublets(
    cells: DataFrame,
    matrix: DataFrame,
    genes: DataFrame,
    config: DoubletConfig,
    dataset: DatasetWriter,
) -> tuple[DataFrame, DataFrame]:
    """Detect doublets, and write the doublet QC export and a snapshot taken before doublet removal."""
    matrix = dataset.put_matrix(f"{PRE_DOUBLET_SNAPSHOT}/rna/matrix", matrix)
    predictions, _ = run_concurrently(
        dataset.spark,
        lambda: materialize(
            score_doublets(matrix, config).withColumnRenamed(
                "threshold", "doublet_threshold"
            )
        ),
        lambda: dataset.put(
            f"{PRE_DOUBLET_SNAPSHOT}/rna/features",
            genes.join(get_distinct_genes(matrix), "gene"),
        ),
    )
    predictions = with_doublet_report(predictions, config).drop("source_file")
    cells = cells.drop(*predictions.drop("cell_id").columns).join(
        predictions, "cell_id"
    )
    cells = dataset.put(f"{PRE_DOUBLET_SNAPSHOT}/cells", cells)
    dataset.put_csv(DOUBLET_CSV, select_doublet_qc_columns(cells))
    return cells, matrix
