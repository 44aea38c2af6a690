import numpy as np
import pandas as pd

from cytolake.operators.reports import sample_embedding_points, sample_points
from cytolake.queries import reports
from cytolake.queries.celltypes import CELLTYPE_PREDICT_SQL
from cytolake.queries.normalization import PROTEIN_SCALED_MATRIX_SQL
from cytolake.queries.reduction import rna_pca_scores
from tests import brute_force
from tests.compare import assert_same_rows, run_sql


def test_sample_is_uniform_and_independent_of_row_order(spark):
    cells_df = spark.range(60_000).selectExpr("id AS cell_id", "id < 20000 AS hot")
    sample, repartitioned_sample = (
        sample_points(df).toPandas() for df in (cells_df, cells_df.repartition(7))
    )
    assert len(sample) == 15_000
    assert set(sample.cell_id) == set(repartitioned_sample.cell_id)
    assert abs(sample.hot.mean() - 1 / 3) < 0.02


def test_first_valid_embedding_is_plotted(table):
    schema = "cell_id bigint, source_file string, sample_name string, joint array<float>, rna array<float>"
    cells_df = table(
        schema,
        (1, "a", "s", [1.0], None),
        (2, "b", None, [np.nan, 1.0], [3.0, 4.0, np.nan]),
    )
    assert sample_embedding_points(cells_df, ["joint", "rna"]).collect() == [
        (2, "rna", 3.0, 4.0, "b", "b | nan", 1)
    ]
    assert (
        sample_embedding_points(cells_df, ["rna", "joint"]).first().embedding == "rna"
    )


def test_points_include_unfiltered_metrics_and_labels_from_first_model(
    spark, odd_study
):
    points = (
        reports.embedding_points_annotated(spark, odd_study)
        .toPandas()
        .set_index("cell_id")
        .sort_index()
    )
    scores = (
        rna_pca_scores(spark, odd_study)
        .toPandas()
        .pivot(index="cell_id", columns="component", values="score")
    )
    np.testing.assert_allclose(points[["x", "y"]], scores[[1, 2]], atol=1e-9)
    np.testing.assert_allclose(
        points.total_counts,
        brute_force.load_dense_counts(odd_study).sum(axis=1)[points.index],
    )
    predicted_labels = (
        run_sql(CELLTYPE_PREDICT_SQL, odd_study)
        .to_pandas()
        .set_index(["model", "cell_id"])
        .predicted_labels
    )
    assert points.predicted_labels.equals(predicted_labels["Fine.v2"][points.index])
    curated_labels = (
        pd.read_parquet(f"{odd_study}/cell_labels.parquet")
        .set_index("cell_id")
        .cell_type
    )
    assert (
        points.cluster.tolist()
        == curated_labels.reindex(points.index).fillna("nan").tolist()
    )


def test_gene_points_include_zeros_and_undetected_genes(spark, odd_study):
    points = reports.gene_expression_points(spark, odd_study).toPandas()
    expression = points.pivot(index="cell_id", columns="gene", values="expr")
    counts = brute_force.load_dense_counts(odd_study)
    assert expression.shape == (len(brute_force.filter_detected_genes(counts)), 7)
    np.testing.assert_allclose(
        expression, brute_force.log_normalize(counts).reindex_like(expression).fillna(0)
    )


def test_protein_log1p_is_null_at_or_below_minus_one(spark, odd_study):
    points = reports.protein_expression_points(spark, odd_study).toArrow()
    expression = points.select(["cell_id", "protein", "expr"]).rename_columns(
        {"expr": "scaled"}
    )
    assert_same_rows(expression, run_sql(PROTEIN_SCALED_MATRIX_SQL, odd_study))
    points = points.to_pandas()
    assert points.expr_log1p.isna().any()
    assert points.expr_log1p.isna().equals(points.expr <= -1)
