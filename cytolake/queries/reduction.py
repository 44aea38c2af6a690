"""PCA and nearest-neighbour queries for each modality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.functions.values import array_literal
from cytolake.operators import pca, qc
from cytolake.operators.neighbors import nearest_neighbors, explode_neighbors
from cytolake.operators.normalize import compute_gene_scaling
from cytolake.queries.common import (
    EMBEDDING,
    QC,
    build_filtered_expression,
    fit_protein_pca,
    fit_rna_pca,
    compute_rna_scores,
    materialize_qc_metrics,
)
from cytolake.runtime import materialize
from cytolake.sources.tables import StudyTables


def rna_pca_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project coverage-filtered cells onto 20 principal components of the standardised highly variable genes."""
    return pca.explode_scores(
        compute_rna_scores(build_filtered_expression(StudyTables(spark, tables_dir)))
    )


def rna_pca_loadings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the gene loadings and explained variance of the RNA principal components."""
    return fit_rna_pca(build_filtered_expression(StudyTables(spark, tables_dir))).table(
        spark
    )


def rna_pca_approximate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the top 20 principal components of all coverage-filtered genes without building a covariance matrix."""
    matrix = build_filtered_expression(StudyTables(spark, tables_dir))
    scaling = pca.GeneScaling.of(
        compute_gene_scaling(matrix, "norm_data", matrix.count()), "norm_data"
    )
    return (
        pca.fit_components_iteratively(matrix, scaling, EMBEDDING.n_pcs)
        .table(spark)
        .drop("variance_ratio")
    )


def protein_pca_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return cell scores and explained variance for ten principal components of all scaled proteins."""
    scaled_matrix, components = fit_protein_pca(StudyTables(spark, tables_dir))
    variance = F.element_at(
        array_literal(components.variances.tolist(), "double"), F.col("component")
    )
    return pca.explode_scores(pca.project(scaled_matrix, components)).withColumn(
        "explained_variance", variance
    )


def _find_cell_neighbors(scores: DataFrame) -> DataFrame:
    points = materialize(scores.withColumnRenamed("cell_id", "id"))
    return explode_neighbors(
        nearest_neighbors(points, EMBEDDING.n_neighbors - 1), "cell_id"
    )


def rna_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each coverage-filtered cell's 14 nearest neighbours in RNA PCA space, starting from raw counts."""
    return _find_cell_neighbors(
        compute_rna_scores(build_filtered_expression(StudyTables(spark, tables_dir)))
    )


def protein_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each cell's 14 nearest neighbours in protein PCA space, using only cells that passed RNA QC."""
    tables = StudyTables(spark, tables_dir)
    cells_with_status, _ = qc.assign_qc_status(
        materialize_qc_metrics(tables, "sample_name"), QC
    )
    return _find_cell_neighbors(
        pca.project(*fit_protein_pca(tables, qc.passed(cells_with_status)))
    )
