"""Queries that clean, normalise and standardise count matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cytolake.config import DoubletConfig, PreprocessConfig
from cytolake.operators import normalize
from cytolake.operators.matrix import entries, collect_gene_names
from cytolake.operators.variable_genes import find_variable_genes
from cytolake.plans.filtering import filter_and_normalize
from cytolake.queries.common import (
    EMBEDDING,
    NORMALIZED_SQL,
    WELL_COVERED_SQL,
    build_bucketed_rna_matrix,
    build_filtered_expression,
    n_buckets,
    build_protein_matrix,
    build_rna_matrix,
)
from cytolake.queries.qc import VALID_CELLS_JUDGED_SQL
from cytolake.runtime import materialize, new_scratch_path
from cytolake.sources.dataset import DatasetWriter
from cytolake.sources.tables import StudyTables


def clean_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop null, non-finite and zero values, then keep the entries of genes with a positive total."""
    return normalize.clean_values(StudyTables(spark, tables_dir).counts("rna"))


CLEAN_MATRIX_SQL = """
SELECT cell_id, gene, raw_count AS clean_value, sum(raw_count) OVER (PARTITION BY gene) AS gene_total
FROM (SELECT DISTINCT * FROM rna_counts WHERE isfinite(raw_count) AND raw_count != 0) QUALIFY gene_total > 0
"""


def normalize_log_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each entry's raw count and its log1p value after normalising to 10,000 counts per cell."""
    return entries(
        normalize.log_normalize(build_rna_matrix(StudyTables(spark, tables_dir))),
        "counts",
        "norm_data",
    )


NORMALIZE_LOG_COUNTS_SQL = f"""
WITH {NORMALIZED_SQL} SELECT cell_id, gene, raw_count AS counts, x AS norm_data FROM normalized
"""


def preprocess_layers(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Apply all QC filters except doublet removal, write the dataset, and return its matrix entries."""
    tables = StudyTables(spark, tables_dir)
    config = PreprocessConfig(doublets=DoubletConfig(enabled=False))
    with DatasetWriter(
        spark,
        output or new_scratch_path(spark, "filtered"),
        n_buckets=n_buckets(tables),
    ) as dataset:
        filter_and_normalize(
            tables["cells"], build_bucketed_rna_matrix(tables), config, dataset
        )
    return entries(dataset["rna/matrix"], "counts", "norm_data")


PREPROCESS_LAYERS_SQL = f"""
WITH {VALID_CELLS_JUDGED_SQL},
passed AS (
    SELECT cell_id FROM judged JOIN outliers USING (cell_id) WHERE failed_metrics = '' AND n_genes_by_counts >= 200
),
remaining AS (FROM entries SEMI JOIN passed USING (cell_id) QUALIFY count(*) OVER (PARTITION BY gene) >= 5)
SELECT cell_id, gene, raw_count AS counts,
    ln(1 + 10000 * raw_count / sum(raw_count) OVER (PARTITION BY cell_id)) AS norm_data
FROM remaining
"""


def highly_variable_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute dispersions of coverage-filtered genes and flag the top 2,000, normalised by mean-expression bin."""
    genes = find_variable_genes(
        build_filtered_expression(StudyTables(spark, tables_dir)), EMBEDDING.n_top_genes
    )
    return genes.select(
        "gene",
        "means",
        "dispersions",
        "mean_bin",
        "dispersions_norm",
        "highly_variable",
    )


HIGHLY_VARIABLE_GENES_SQL = f"""
WITH {WELL_COVERED_SQL},
rescaled AS (
    SELECT gene, 10000 * raw_count / sum(raw_count) OVER (PARTITION BY cell_id) AS r,
        (SELECT count(DISTINCT cell_id) FROM rich_cells) AS n
    FROM covered
),
moments AS (
    SELECT gene, sum(r) / n AS m, (sum(r * r) - n * m * m) / (n - 1) AS v, ln(1 + m) AS means,
        CASE WHEN v > 1e-9 THEN ln(v / m) END AS dispersions
    FROM rescaled GROUP BY gene, n
),
binned AS (
    SELECT gene, means, dispersions,
        least(19, greatest(0, ceil(20 * (means - min(means) OVER ()) / (max(means) OVER () - min(means) OVER ())) - 1))
            ::INT AS mean_bin
    FROM moments
),
scored AS (
    SELECT *, CASE WHEN dispersions IS NOT NULL AND count(dispersions) OVER peers = 1 THEN 1
        ELSE (dispersions - avg(dispersions) OVER peers) / nullif(stddev_samp(dispersions) OVER peers, 0)
        END AS dispersions_norm
    FROM binned WINDOW peers AS (PARTITION BY mean_bin)
)
SELECT *, dispersions_norm IS NOT NULL AND rank() OVER (ORDER BY dispersions_norm DESC NULLS LAST) <= 2000
    AS highly_variable
FROM scored
"""


def scale_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardise and clip each gene across all cells; each row includes the gene's scaled value for zero counts."""
    return normalize.scale_entries(
        normalize.log_normalize(
            materialize(build_rna_matrix(StudyTables(spark, tables_dir)))
        )
    )


SCALE_GENES_SQL = f"""
WITH {NORMALIZED_SQL},
moments AS (
    SELECT gene, sum(x) / n AS gene_mean, (sum(x * x) - n * gene_mean * gene_mean) / nullif(n - 1, 0) AS v,
        CASE WHEN v > 1e-12 THEN sqrt(v) ELSE 1 END AS gene_sd
    FROM (SELECT *, (SELECT count(*) FROM cells) AS n FROM normalized) GROUP BY gene, n
)
SELECT cell_id, gene, greatest(-10, least(10, (x - gene_mean) / gene_sd)) AS scaled,
    greatest(-10, -gene_mean / gene_sd) AS zero_scaled, gene_mean, gene_sd
FROM normalized JOIN moments USING (gene)
"""


def protein_clr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return protein counts for the RNA cells, with centred log ratios (CLR) computed across cells."""
    clr_entries = normalize.compute_clr_entries(
        build_protein_matrix(StudyTables(spark, tables_dir))
    )
    return clr_entries.toDF("cell_id", "protein", "prot_counts", "clr")


PROTEIN_CLR_SQL = """
WITH aligned AS (SELECT DISTINCT * FROM protein_counts WHERE cell_id IN (SELECT cell_id FROM cells))
SELECT cell_id, protein, raw_count AS prot_counts, ln(1 + raw_count / exp(
    sum(ln(1 + raw_count)) OVER (PARTITION BY protein) / (SELECT count(DISTINCT cell_id) FROM aligned)
)) AS clr
FROM aligned WHERE raw_count > 0 AND isfinite(raw_count)
"""


def protein_scaled_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the dense, standardised protein matrix used for dimensionality reduction and reports."""
    tables = StudyTables(spark, tables_dir)
    scaled_matrix = normalize.scale_proteins(
        build_protein_matrix(tables), collect_gene_names(tables.features("prot"))
    )
    return entries(scaled_matrix, "scaled").withColumnRenamed("gene", "protein")


PROTEIN_SCALED_MATRIX_SQL = f"""
WITH grid AS (
    SELECT cell_id, gene AS protein FROM cells, features
    WHERE modality = 'prot' AND cell_id IN (SELECT cell_id FROM protein_counts)
),
dense AS (SELECT *, coalesce(clr, 0) AS x FROM grid LEFT JOIN ({PROTEIN_CLR_SQL}) USING (cell_id, protein))
SELECT cell_id, protein,
    greatest(-10, least(10, (x - avg(x) OVER same) / coalesce(nullif(stddev_samp(x) OVER same, 0), 1))) AS scaled
FROM dense WINDOW same AS (PARTITION BY protein)
"""
