"""Matrix and model helpers shared across queries, and their equivalent SQL CTEs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cytolake.config import EmbeddingConfig, QcConfig
from cytolake.operators import qc
from cytolake.operators.celltypes import CellTypeModels
from cytolake.operators.matrix import (
    build_matrix,
    filter_cells,
    filter_genes,
    collect_gene_names,
)
from cytolake.operators.merge import cells_with_rows
from cytolake.operators.normalize import log_normalize, scale_proteins
from cytolake.operators.pca import (
    PCAModel,
    GeneScaling,
    fit_components,
    fit_pca_on_variable_genes,
    project,
)
from cytolake.runtime import materialize
from cytolake.sources.bucketing import choose_bucket_count, materialize_bucketed
from cytolake.sources.models import read_models
from cytolake.sources.tables import StudyTables

QC, EMBEDDING = QcConfig(), EmbeddingConfig()


def build_rna_matrix(tables: StudyTables, *cell_columns: str) -> DataFrame:
    """Build the RNA count matrix for all cells. Materialize it before reading it more than once."""
    return build_matrix(
        tables.counts("rna"), tables["cells"].select("cell_id", *cell_columns)
    )


def n_buckets(tables: StudyTables) -> int:
    return choose_bucket_count(tables.spark, tables["cells"].count())


def build_bucketed_rna_matrix(tables: StudyTables, *cell_columns: str) -> DataFrame:
    """Build and materialize the RNA count matrix, bucketed so that joins with cell tables do not shuffle it."""
    cells = tables["cells"].select("cell_id", *cell_columns)
    bucket_count = n_buckets(tables)
    return materialize_bucketed(
        build_matrix(tables.counts("rna"), cells, bucket_count), bucket_count
    )


def materialize_qc_metrics(tables: StudyTables, *cell_columns: str) -> DataFrame:
    """Compute and materialize QC metrics for all cells."""
    return materialize(
        qc.compute_cell_metrics(build_rna_matrix(tables, "source_file", *cell_columns))
    )


def filter_by_coverage(stored_matrix: DataFrame) -> DataFrame:
    """Keep cells with at least ``QC.min_genes`` genes, then genes detected in at least ``QC.min_cells`` of them."""
    return filter_genes(filter_cells(stored_matrix, QC.min_genes), QC.min_cells)


def build_filtered_expression(tables: StudyTables) -> DataFrame:
    """Build the log-normalised expression matrix for cells and genes that pass the coverage filters."""
    return log_normalize(filter_by_coverage(build_bucketed_rna_matrix(tables)))


def fit_rna_pca(expression: DataFrame) -> PCAModel:
    return fit_pca_on_variable_genes(
        expression, EMBEDDING.n_top_genes, EMBEDDING.n_pcs
    )[0]


def compute_rna_scores(expression: DataFrame) -> DataFrame:
    return project(expression, fit_rna_pca(expression))


def build_protein_matrix(
    tables: StudyTables, cells: DataFrame | None = None
) -> DataFrame:
    """Materialize the protein count matrix for ``cells`` (default: all), excluding cells with no protein rows."""
    cells = (tables["cells"] if cells is None else cells).select("cell_id")
    return materialize(
        build_matrix(
            tables.counts("prot"), cells_with_rows(cells, tables.counts("prot"))
        )
    )


def fit_protein_pca(
    tables: StudyTables, cells: DataFrame | None = None
) -> tuple[DataFrame, PCAModel]:
    """Return the scaled protein matrix and the PCA model fitted on it."""
    proteins = collect_gene_names(tables.features("prot"))
    scaled = scale_proteins(build_protein_matrix(tables, cells), proteins)
    return scaled, fit_components(
        scaled, GeneScaling.already_scaled(proteins, "scaled"), EMBEDDING.n_pcs_prot
    )


def load_models_for_measured_genes(tables: StudyTables) -> CellTypeModels:
    """Load the stored models, restricted to the genes measured in the study."""
    return read_models(tables.spark, tables.folder).restricted_to(
        tables.features("rna")
    )


VALID_SAMPLE_SQL = (
    "NOT regexp_matches(lower(coalesce(sample_name, '')), 'multiplet|undetermined')"
)

ENTRIES_SQL = """
entries AS (
    SELECT DISTINCT cell_id, gene, raw_count FROM rna_counts
    WHERE raw_count > 0 AND isfinite(raw_count) AND cell_id IN (SELECT cell_id FROM cells)
)"""

NORMALIZED_SQL = f"""{ENTRIES_SQL},
normalized AS (
    SELECT *, raw_count / sum(raw_count) OVER (PARTITION BY cell_id) AS share, ln(1 + 10000 * share) AS x
    FROM entries
)"""

WELL_COVERED_SQL = f"""{ENTRIES_SQL},
rich_cells AS (SELECT *, count(*) OVER (PARTITION BY cell_id) AS n_genes FROM entries QUALIFY n_genes >= 200),
covered AS (SELECT *, count(*) OVER (PARTITION BY gene) AS n_cells FROM rich_cells QUALIFY n_cells >= 5)"""

METRICS_SQL = f"""{ENTRIES_SQL},
placed AS (SELECT *, row_number() OVER (PARTITION BY cell_id ORDER BY raw_count DESC) AS place FROM entries),
sums AS (
    SELECT cell_id, source_file, sample_name, count(gene) AS n, coalesce(sum(raw_count), 0) AS total,
        sum(if(place <= 20, raw_count, 0)) AS top,
        sum(if(upper(gene) LIKE 'MT-%', raw_count, 0)) AS mt,
        sum(if(upper(gene)[:3] IN ('RPS', 'RPL'), raw_count, 0)) AS ribo,
        sum(if(regexp_matches(upper(gene), '^HB[^(P)]'), raw_count, 0)) AS hb
    FROM cells LEFT JOIN placed USING (cell_id) GROUP BY ALL
),
metrics AS (
    SELECT cell_id, source_file, sample_name, n AS n_genes_by_counts, ln(1 + n) AS log1p_n_genes_by_counts,
        total AS total_counts, ln(1 + total) AS log1p_total_counts,
        100 * top / total AS pct_counts_in_top_20_genes,
        mt AS total_counts_mt, 100 * mt / total AS pct_counts_mt,
        ribo AS total_counts_ribo, 100 * ribo / total AS pct_counts_ribo,
        hb AS total_counts_hb, 100 * hb / total AS pct_counts_hb
    FROM sums
)"""

PREDICTIONS_SQL = f"""{NORMALIZED_SQL},
used_weights AS (
    SELECT *, weight * least(-mean / sd, 10) AS at_zero FROM model_weights
    WHERE gene IN (SELECT gene FROM features WHERE modality = 'rna')
),
empty_cell AS (
    SELECT model, label, any_value(bias) + coalesce(sum(at_zero), 0) AS start
    FROM model_bias LEFT JOIN used_weights USING (model, label) GROUP BY ALL
),
changes AS (
    SELECT cell_id, model, label, sum(weight * least((x - mean) / sd, 10) - at_zero) AS change
    FROM normalized JOIN used_weights USING (gene) GROUP BY ALL
),
decisions AS (
    SELECT cell_id, model, label, start + coalesce(change, 0) AS decision, 1 / (1 + exp(-decision)) AS probability,
        row_number() OVER (PARTITION BY cell_id, model ORDER BY decision DESC, label)::INT AS label_rank
    FROM (SELECT cell_id, empty_cell.* FROM cells, empty_cell) LEFT JOIN changes USING (cell_id, model, label)
),
predictions AS (
    SELECT cell_id, model, label AS predicted_labels, probability AS conf_score FROM decisions WHERE label_rank = 1
)"""
