"""Quality control (QC) metrics and filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.config import DoubletConfig
from cytolake.operators import qc
from cytolake.operators.doublets import score_doublets
from cytolake.operators.matrix import entries, filter_cells, compute_gene_totals
from cytolake.queries.common import (
    ENTRIES_SQL,
    METRICS_SQL,
    QC,
    VALID_SAMPLE_SQL,
    WELL_COVERED_SQL,
    build_bucketed_rna_matrix,
    build_rna_matrix,
    materialize_qc_metrics,
    filter_by_coverage,
)
from cytolake.runtime import lookup, materialize
from cytolake.sources.dataset import MODALITIES
from cytolake.sources.tables import StudyTables


def filter_invalid_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the cells not tagged as multiplet or undetermined, with distinct feature counts per modality."""
    tables = StudyTables(spark, tables_dir)
    cells = qc.filter_valid_samples(tables["cells"]).select(
        "cell_id", "source_file", "sample_name"
    )
    for modality in MODALITIES:
        n_rows = (
            F.size(F.collect_set("gene")).cast("bigint").alias(f"n_{modality}_rows")
        )
        cells = cells.join(
            tables.counts(modality).groupBy("cell_id").agg(n_rows), "cell_id", "left"
        )
    return cells.fillna(0)


FILTER_INVALID_SAMPLES_SQL = f"""
SELECT cell_id, source_file, sample_name,
    (SELECT count(DISTINCT gene) FROM rna_counts WHERE cell_id = cells.cell_id) AS n_rna_rows,
    (SELECT count(DISTINCT protein) FROM protein_counts WHERE cell_id = cells.cell_id) AS n_prot_rows
FROM cells WHERE {VALID_SAMPLE_SQL}
"""


def qc_cell_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute per-cell depth, detected genes, and top-20-gene, mitochondrial, ribosomal and haemoglobin percentages."""
    return qc.compute_cell_metrics(
        build_rna_matrix(StudyTables(spark, tables_dir), "source_file")
    )


QC_CELL_METRICS_SQL = f"WITH {METRICS_SQL} SELECT * EXCLUDE (sample_name) FROM metrics"


def qc_gene_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute group flags, expressing cell count, total, mean and dropout rate for each gene in the feature table."""
    tables = StudyTables(spark, tables_dir)
    return qc.compute_gene_metrics(
        build_rna_matrix(tables), tables["cells"].count(), tables.features("rna")
    )


QC_GENE_METRICS_SQL = f"""
WITH {ENTRIES_SQL},
totals AS (
    SELECT gene, count(cell_id) AS detected, coalesce(sum(raw_count), 0) AS total, (SELECT count(*) FROM cells) AS n
    FROM features LEFT JOIN entries USING (gene) WHERE modality = 'rna' GROUP BY gene
)
SELECT gene, upper(gene) LIKE 'MT-%' AS mt, upper(gene)[:3] IN ('RPS', 'RPL') AS ribo,
    regexp_matches(upper(gene), '^HB[^(P)]') AS hb, detected AS n_cells_by_counts,
    total AS total_counts, ln(1 + total) AS log1p_total_counts,
    total / n AS mean_counts, ln(1 + total / n) AS log1p_mean_counts, 100 * (1 - detected / n) AS pct_dropout_by_counts
FROM totals
"""


def qc_mad_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute per-file outlier thresholds for six metrics, five median absolute deviations (MADs) from the median."""
    return qc.compute_mad_thresholds(
        materialize_qc_metrics(StudyTables(spark, tables_dir))
    ).drop("n_cells")


# Requires a preceding CTE `judged` with the metrics that the thresholds are computed from and applied to.
OUTLIERS_SQL = """
measured AS (
    UNPIVOT judged ON log1p_total_counts, log1p_n_genes_by_counts, pct_counts_in_top_20_genes,
        pct_counts_mt, pct_counts_ribo, pct_counts_hb INTO NAME metric VALUE amount
),
centred AS (
    SELECT *, if(bool_or(isnan(amount)) OVER file, NULL, median(amount) OVER file) AS median_value
    FROM measured WINDOW file AS (PARTITION BY source_file, metric)
),
thresholds AS (
    SELECT source_file, metric, median_value, median(abs(amount - median_value)) AS mad,
        if(metric IN ('pct_counts_mt', 'pct_counts_ribo', 'pct_counts_hb'), NULL, median_value - 5 * nullif(mad, 0))
            AS lower_bound,
        median_value + 5 * nullif(mad, 0) AS upper_bound
    FROM centred GROUP BY 1, 2, 3
),
outliers AS (
    SELECT cell_id, source_file, coalesce(
        string_agg(metric, ',' ORDER BY metric) FILTER (amount < lower_bound OR amount > upper_bound), ''
    ) AS failed_metrics
    FROM measured JOIN thresholds USING (source_file, metric) GROUP BY ALL
)"""
ALL_CELLS_JUDGED_SQL = f"{METRICS_SQL}, judged AS (FROM metrics), {OUTLIERS_SQL}"
VALID_CELLS_JUDGED_SQL = (
    f"{METRICS_SQL}, judged AS (FROM metrics WHERE {VALID_SAMPLE_SQL}), {OUTLIERS_SQL}"
)

QC_MAD_THRESHOLDS_SQL = f"WITH {ALL_CELLS_JUDGED_SQL} SELECT * FROM thresholds"


def qc_thresholds_approximate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the MAD thresholds with quantile sketches, which avoid a sort regardless of file size."""
    return qc.compute_mad_thresholds(
        materialize_qc_metrics(StudyTables(spark, tables_dir)), exact=False
    )


def qc_auto_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag whether each cell is within its file's MAD thresholds and list the metrics it fails."""
    metrics = materialize_qc_metrics(StudyTables(spark, tables_dir))
    flagged = qc.flag_outliers(metrics, qc.compute_mad_thresholds(metrics))
    return flagged.select("cell_id", "source_file", "keep", "failed_metrics")


QC_AUTO_FILTER_SQL = f"""
WITH {ALL_CELLS_JUDGED_SQL} SELECT cell_id, source_file, failed_metrics = '' AS keep, failed_metrics FROM outliers
"""


def qc_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the cells with valid sample tags that each MAD multiplier would retain, for tuning before a run."""
    metrics = qc.filter_valid_samples(
        materialize_qc_metrics(StudyTables(spark, tables_dir), "sample_name")
    )
    return qc.sweep_thresholds(metrics, qc.compute_mad_thresholds(metrics))


QC_THRESHOLD_SWEEP_SQL = f"""
WITH {VALID_CELLS_JUDGED_SQL},
verdicts AS (
    SELECT cell_id, source_file, nmads, coalesce(list(metric) FILTER (
        amount > median_value + nmads * nullif(mad, 0)
        OR lower_bound IS NOT NULL AND amount < median_value - nmads * mad
    ), []) AS failed
    FROM measured JOIN thresholds USING (source_file, metric), unnest({list(qc.NMADS_SWEEP_VALUES)}::DOUBLE[]) choices(nmads)
    GROUP BY ALL
)
SELECT nmads, grouping(v.source_file) = 1 AS is_total, coalesce(v.source_file, 'TOTAL') AS source_file,
    count(*) AS n_cells, count(*) FILTER (failed = []) AS n_kept,
    {", ".join(f"count(*) FILTER (list_contains(failed, '{m}')) AS n_failed_{m}" for m in qc.OUTLIER_METRICS)},
    n_kept / n_cells AS kept_fraction
FROM verdicts v GROUP BY GROUPING SETS ((nmads, v.source_file), (nmads))
"""


def qc_filter_ignore_nan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag cells with and without ignoring NaNs; by default, NaNs from empty cells disable their file's thresholds."""
    metrics = materialize_qc_metrics(StudyTables(spark, tables_dir))
    default_flagged = qc.flag_outliers(
        metrics, qc.compute_mad_thresholds(metrics)
    ).withColumnRenamed("keep", "keep_default")
    flagged = qc.flag_outliers(
        default_flagged, qc.compute_mad_thresholds(metrics, ignore_nan=True)
    )
    return flagged.select(
        "cell_id", "source_file", "keep", "failed_metrics", "keep_default"
    )


QC_FILTER_IGNORE_NAN_SQL = f"""
WITH {ALL_CELLS_JUDGED_SQL},
defined AS (
    SELECT *, median(amount) OVER (PARTITION BY source_file, metric) AS centre FROM measured WHERE NOT isnan(amount)
),
spreads AS (
    SELECT source_file, metric, centre, 5 * median(abs(amount - centre)) AS reach FROM defined GROUP BY ALL
),
verdicts AS (
    SELECT cell_id, coalesce(string_agg(metric, ',' ORDER BY metric) FILTER (reach > 0 AND (
        isnan(amount) OR amount > centre + reach
        OR amount < centre - reach AND metric NOT IN ('pct_counts_mt', 'pct_counts_ribo', 'pct_counts_hb')
    )), '') AS failed
    FROM measured LEFT JOIN spreads USING (source_file, metric) GROUP BY cell_id
)
SELECT cell_id, source_file, failed = '' AS keep, failed AS failed_metrics, outliers.failed_metrics = '' AS keep_default
FROM verdicts JOIN outliers USING (cell_id)
"""


def qc_failures_by_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the cells below and above the automatic QC thresholds, per file and metric."""
    metrics = materialize_qc_metrics(StudyTables(spark, tables_dir))
    return qc.count_failures_by_metric(metrics, qc.compute_mad_thresholds(metrics))


QC_FAILURES_BY_METRIC_SQL = f"""
WITH {ALL_CELLS_JUDGED_SQL}
SELECT source_file, metric, lower_bound, upper_bound, count(*) AS n_cells,
    count(*) FILTER (amount < lower_bound) AS n_below, count(*) FILTER (amount > upper_bound) AS n_above
FROM measured JOIN thresholds USING (source_file, metric) GROUP BY ALL
"""


def qc_manual_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag whether each cell passes the fixed cut-offs and report the first one it fails."""
    flagged = qc.flag_cutoffs(qc_cell_metrics(spark, tables_dir), QC)
    return flagged.select("cell_id", "source_file", "keep", "first_failed")


QC_MANUAL_FILTER_SQL = f"""
WITH {METRICS_SQL},
broken AS (
    SELECT cell_id, source_file, CASE WHEN n_genes_by_counts < 200 THEN 'min_genes'
        WHEN total_counts < 500 THEN 'min_counts' WHEN total_counts > 60000 THEN 'max_counts'
        WHEN pct_counts_mt > 15 THEN 'max_mito' WHEN pct_counts_ribo > 60 THEN 'max_ribo'
        WHEN pct_counts_hb > 1 THEN 'max_hb' END AS first_failed
    FROM metrics
)
SELECT cell_id, source_file, first_failed IS NULL AS keep, first_failed FROM broken
"""


def qc_removal_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the cells that automatic and manual QC would each remove, per file and overall."""
    metrics = materialize_qc_metrics(StudyTables(spark, tables_dir))
    flagged_by_mode = {
        "auto": qc.flag_outliers(metrics, qc.compute_mad_thresholds(metrics)),
        "manual": qc.flag_cutoffs(metrics, QC),
    }
    auto_summary, manual_summary = (
        qc.summarize_removals(flagged).select(F.lit(mode).alias("qc_mode"), "*")
        for mode, flagged in flagged_by_mode.items()
    )
    return auto_summary.unionByName(manual_summary)


QC_REMOVAL_SUMMARY_SQL = f"""
WITH flagged AS (
    SELECT 'auto' AS qc_mode, source_file AS file, keep FROM ({QC_AUTO_FILTER_SQL})
    UNION ALL SELECT 'manual', source_file, keep FROM ({QC_MANUAL_FILTER_SQL})
)
SELECT qc_mode, file IS NULL AS is_total, coalesce(file, 'TOTAL') AS source_file, count(*) AS n_cells,
    count(*) FILTER (NOT keep) AS n_removed, n_removed / n_cells AS removed_fraction
FROM flagged GROUP BY qc_mode, ROLLUP (file)
"""


def filter_min_genes_min_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the matrix entries after filtering cells by ``min_genes`` and then genes by ``min_cells``."""
    matrix = materialize(
        filter_cells(build_rna_matrix(StudyTables(spark, tables_dir)), QC.min_genes)
    )
    genes = (
        compute_gene_totals(matrix)
        .filter(F.col("n_cells") >= QC.min_cells)
        .select("gene", "n_cells")
    )
    matrix_with_n_genes = matrix.withColumn("n_genes", F.size("genes").cast("bigint"))
    filtered_entries = entries(
        matrix_with_n_genes, "counts", keep=["cell_id", "n_genes"]
    ).join(lookup(genes), "gene")
    return filtered_entries.selectExpr(
        "cell_id", "gene", "counts AS raw_count", "n_genes", "n_cells"
    )


FILTER_MIN_GENES_MIN_CELLS_SQL = f"WITH {WELL_COVERED_SQL} SELECT * FROM covered"


def qc_strict_mito_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run simplified QC: apply the coverage filters, then a strict mitochondrial cut-off on the remaining counts."""
    matrix = qc.filter_valid_samples(
        build_rna_matrix(StudyTables(spark, tables_dir), "sample_name")
    )
    return qc.apply_strict_mito_filter(
        filter_by_coverage(materialize(matrix)), QC.max_mito
    )


QC_STRICT_MITO_FILTER_SQL = f"""
WITH {ENTRIES_SQL},
rich_cells AS (
    FROM entries WHERE cell_id IN (SELECT cell_id FROM cells WHERE {VALID_SAMPLE_SQL})
    QUALIFY count(*) OVER (PARTITION BY cell_id) >= 200
),
masked AS (SELECT cell_id, gene, if(count(*) OVER (PARTITION BY gene) >= 5, raw_count, 0) AS kept FROM rich_cells)
SELECT cell_id, count(*) FILTER (kept > 0) AS n_genes_by_counts, sum(kept) AS total_counts,
    if(total_counts = 0, 0, 100 * sum(if(upper(gene) LIKE 'MT-%', kept, 0)) / total_counts) AS pct_counts_mt
FROM masked GROUP BY cell_id HAVING pct_counts_mt < 15
"""


def qc_attrition_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return per-file cell counts after each successive filter, with median genes and counts of passing cells."""
    cells_with_status, _ = qc.assign_qc_status(
        materialize_qc_metrics(StudyTables(spark, tables_dir), "sample_name"), QC
    )
    return qc.compute_attrition_funnel(cells_with_status)


QC_ATTRITION_FUNNEL_SQL = f"""
WITH {VALID_CELLS_JUDGED_SQL},
staged AS (
    SELECT *, failed_metrics = '' AND n_genes_by_counts >= 200 AS passed
    FROM metrics LEFT JOIN outliers USING (cell_id, source_file)
)
SELECT source_file, count(*) AS n_loaded, count(failed_metrics) AS n_valid_sample,
    count(*) FILTER (failed_metrics = '') AS n_within_bounds, count(*) FILTER (passed) AS n_passed,
    median(n_genes_by_counts) FILTER (passed) AS median_genes, median(total_counts) FILTER (passed) AS median_counts
FROM staged GROUP BY ALL
"""


def doublet_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute doublet scores and calls for coverage-filtered cells, independently for each file."""
    matrix = filter_by_coverage(
        build_bucketed_rna_matrix(StudyTables(spark, tables_dir), "source_file")
    )
    return score_doublets(matrix, DoubletConfig())
