"""Queries that build plot-ready tables for reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.functions.names import label_text
from cytolake.functions.values import is_valid_count
from cytolake.operators import qc, reports
from cytolake.operators.celltypes import predict
from cytolake.operators.matrix import collect_gene_names
from cytolake.operators.normalize import log_normalize
from cytolake.operators.pca import project
from cytolake.queries.common import (
    METRICS_SQL,
    PREDICTIONS_SQL,
    build_bucketed_rna_matrix,
    load_models_for_measured_genes,
    fit_protein_pca,
    build_rna_matrix,
    compute_rna_scores,
    materialize_qc_metrics,
    filter_by_coverage,
)
from cytolake.runtime import lookup
from cytolake.sources.dataset import MODALITIES
from cytolake.sources.tables import StudyTables

REPORT_VALUES_SQL = f"""{METRICS_SQL},
report_values AS (
    FROM (
        UNPIVOT (SELECT *, n_genes_by_counts::DOUBLE AS n_genes FROM metrics)
        ON total_counts, log1p_total_counts, n_genes, log1p_n_genes_by_counts,
            pct_counts_mt, pct_counts_ribo, pct_counts_hb
        INTO NAME metric VALUE amount
    ) WHERE NOT isnan(amount)
)"""

BOX_STATISTICS_SQL = """
count(*) AS n_cells, min(amount) AS min_value, quantile_cont(amount, 0.25) AS q1, median(amount) AS median_value,
quantile_cont(amount, 0.75) AS q3, max(amount) AS max_value, avg(amount) AS mean_value
"""


def qc_distribution_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute box-plot statistics for each QC metric per input file."""
    return reports.compute_qc_distribution(
        materialize_qc_metrics(StudyTables(spark, tables_dir))
    )


QC_DISTRIBUTION_BY_FILE_SQL = f"""
WITH {REPORT_VALUES_SQL} SELECT source_file, metric, {BOX_STATISTICS_SQL} FROM report_values GROUP BY ALL
"""


def qc_quartiles_approximate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the quartiles of each QC metric per file and for the whole study in a single pass."""
    return reports.compute_approximate_quartiles(
        materialize_qc_metrics(StudyTables(spark, tables_dir))
    )


def qc_histogram_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a 50-bin histogram per QC metric and input file for violin plots, sharing bin edges across files."""
    return reports.compute_qc_histogram(
        materialize_qc_metrics(StudyTables(spark, tables_dir))
    )


QC_HISTOGRAM_BY_FILE_SQL = f"""
WITH {REPORT_VALUES_SQL},
axes AS (SELECT metric, min(amount) AS lo, max(amount) AS hi FROM report_values GROUP BY ALL),
bins AS (
    SELECT source_file, metric, lo, (hi - lo) / 50 AS width,
        if(hi = lo, 0, least(49, floor(50 * (amount - lo) / (hi - lo) + 1e-9)))::INT AS bin_no, count(*) AS n_cells
    FROM report_values JOIN axes USING (metric) GROUP BY ALL
)
SELECT source_file, metric, bin_no, lo + bin_no * width AS bin_low, bin_low + width AS bin_high, n_cells,
    n_cells / sum(n_cells) OVER (PARTITION BY source_file, metric) AS fraction
FROM bins
"""


def cells_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the cells and samples in each input file and assign each file a deterministic colour index."""
    return reports.cells_per_file(StudyTables(spark, tables_dir)["cells"])


CELLS_PER_FILE_SQL = """
SELECT source_file, count(*) AS n_cells, count(DISTINCT sample_name) AS n_samples,
    (row_number() OVER (ORDER BY source_file) - 1)::INT AS file_no, file_no % 10 AS color_index
FROM cells GROUP BY source_file
"""


def cells_per_file_and_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count cells per input file and sample, including empty combinations, for stacked bar charts."""
    return reports.cells_per_file_and_sample(StudyTables(spark, tables_dir)["cells"])


CELLS_PER_FILE_AND_SAMPLE_SQL = """
WITH grid AS (
    FROM (SELECT DISTINCT source_file FROM cells),
        (SELECT DISTINCT sample_name FROM cells WHERE sample_name IS NOT NULL)
)
SELECT source_file, sample_name, count(cell_id) AS n_cells
FROM grid LEFT JOIN cells USING (source_file, sample_name) GROUP BY ALL
"""


def celltype_composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute counts and fractions of predicted cell types per model and sample."""
    tables = StudyTables(spark, tables_dir)
    matrix = log_normalize(build_rna_matrix(tables, "source_file", "sample_name"))
    return reports.celltype_composition(
        predict(matrix, load_models_for_measured_genes(tables))
    )


CELLTYPE_COMPOSITION_SQL = f"""
WITH {PREDICTIONS_SQL}
SELECT model, source_file || ' | ' || coalesce(sample_name, 'nan') AS source_sample, predicted_labels,
    count(*) AS n_cells, n_cells / sum(n_cells) OVER (PARTITION BY model, source_sample) AS fraction
FROM predictions JOIN cells USING (cell_id) GROUP BY 1, 2, 3
"""


def embedding_sample_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deterministically sample up to 15,000 atlas points for plotting, using RNA coordinates if available."""
    return reports.sample_embedding_points(
        StudyTables(spark, tables_dir)["atlas_cells"],
        ["rna_vec", "prot_vec"],
        "atlas_id",
    )


def _sample_xy_points(scores: DataFrame) -> DataFrame:
    return reports.sample_points(
        scores.select("cell_id", *reports.xy_columns("vector"))
    )


def embedding_points_annotated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return sampled cells on the first two RNA components, with QC metrics and curated and predicted cell types."""
    tables = StudyTables(spark, tables_dir)
    matrix = build_bucketed_rna_matrix(tables)
    models = load_models_for_measured_genes(tables)
    sampled_matrix = matrix.join(
        lookup(
            _sample_xy_points(
                compute_rna_scores(log_normalize(filter_by_coverage(matrix)))
            )
        ),
        "cell_id",
    )
    labels = predict(
        log_normalize(sampled_matrix), models.select(models.names[:1])
    ).select("cell_id", "predicted_labels")
    points = (
        qc.compute_cell_metrics(sampled_matrix)
        .join(labels, "cell_id", "left")
        .join(tables["cell_labels"], "cell_id", "left")
    )
    cluster = label_text(F.col("cell_type")).alias("cluster")
    return points.select(
        "cell_id",
        "x",
        "y",
        "total_counts",
        "pct_counts_mt",
        cluster,
        "predicted_labels",
    )


def gene_expression_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each marker-panel gene's expression for sampled cells on the first two RNA components."""
    tables = StudyTables(spark, tables_dir)
    matrix = build_bucketed_rna_matrix(tables)
    points = _sample_xy_points(
        compute_rna_scores(log_normalize(filter_by_coverage(matrix)))
    )
    panel_genes = collect_gene_names(tables.features("rna").dropna(subset="panel_no"))
    return reports.get_expression_at_points(
        points, log_normalize(matrix), "norm_data", panel_genes
    )


def protein_expression_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each protein's scaled expression for sampled cells on the first two protein components."""
    scaled_matrix, components = fit_protein_pca(StudyTables(spark, tables_dir))
    points = _sample_xy_points(project(scaled_matrix, components))
    expression = reports.get_expression_at_points(
        points, scaled_matrix, "scaled", components.scaling.genes.to_pylist()
    )
    return expression.withColumnRenamed("gene", "protein")


def feature_menu(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the genes and proteins selectable in reports, with a default flag and the number of expressing cells."""
    tables = StudyTables(spark, tables_dir)
    rna, prot = (
        tables.counts(modality).withColumn("modality", F.lit(modality))
        for modality in MODALITIES
    )
    count_rows = rna.unionByName(prot).filter(is_valid_count(F.col("raw_count")))
    return reports.build_feature_menu(tables["features"], count_rows, tables["cells"])


FEATURE_MENU_SQL = """
WITH shown AS (
    FROM (SELECT 'rna' AS modality, * FROM rna_counts UNION ALL SELECT 'prot', * FROM protein_counts)
    WHERE raw_count > 0 AND isfinite(raw_count) AND cell_id IN (SELECT cell_id FROM cells)
),
menu AS (
    SELECT modality, gene,
        row_number() OVER (PARTITION BY modality ORDER BY if(modality = 'rna', panel_no, 0), gene)::INT AS menu_no
    FROM features WHERE modality = 'prot' OR modality = 'rna' AND panel_no IS NOT NULL
)
SELECT modality, gene, menu_no, menu_no = 1 AS is_default, count(DISTINCT cell_id) AS n_cells
FROM menu LEFT JOIN shown USING (modality, gene) GROUP BY ALL
"""
