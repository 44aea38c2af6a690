import numpy as np
import pytest

from cytolake.operators import pca
from cytolake.operators.normalize import compute_gene_scaling
from cytolake.queries import reduction
from cytolake.queries.normalization import (
    HIGHLY_VARIABLE_GENES_SQL,
    PREPROCESS_LAYERS_SQL,
    PROTEIN_SCALED_MATRIX_SQL,
)
from tests import brute_force
from tests.compare import run_sql
from tests.made_up import make_matrix_df, simulate_counts


def pivot_to_pandas(df, index, columns, values):
    return df.toPandas().pivot(index=index, columns=columns, values=values)


def make_matrix_and_scaling(spark, counts):
    matrix_df = make_matrix_df(spark, counts)
    return matrix_df, pca.GeneScaling.of(
        compute_gene_scaling(matrix_df, "counts", len(counts)), "counts"
    )


def expected_protein_scores(sql, study_dir):
    scaled = (
        run_sql(sql, study_dir)
        .to_pandas()
        .pivot(index="cell_id", columns="protein", values="scaled")
    )
    centred = scaled - scaled.mean()
    return centred @ brute_force.principal_components(centred.to_numpy(), 10)[0]


def test_rna_components_and_neighbors_match_dense_computation(spark, odd_study):
    genes = run_sql(HIGHLY_VARIABLE_GENES_SQL, odd_study).to_pandas()
    expression = brute_force.log_normalize(
        brute_force.filter_detected_genes(brute_force.load_dense_counts(odd_study))
    )
    centred = brute_force.standardize(
        expression[sorted(genes.gene[genes.highly_variable])].to_numpy()
    )
    loadings, variances = brute_force.principal_components(centred, 20)

    loadings_df = reduction.rna_pca_loadings(spark, odd_study)
    np.testing.assert_allclose(
        pivot_to_pandas(loadings_df, "gene", "component", "loading"),
        loadings,
        atol=1e-9,
    )
    variance_ratios = pivot_to_pandas(
        loadings_df, "gene", "component", "variance_ratio"
    ).iloc[0]
    np.testing.assert_allclose(
        variance_ratios, variances / centred.var(axis=0, ddof=1).sum()
    )
    scores = pivot_to_pandas(
        reduction.rna_pca_scores(spark, odd_study), "cell_id", "component", "score"
    )
    np.testing.assert_allclose(scores, centred @ loadings, atol=1e-8)
    distances = pivot_to_pandas(
        reduction.rna_neighbors(spark, odd_study),
        "cell_id",
        "neighbor_rank",
        "distance",
    )
    np.testing.assert_allclose(
        distances, brute_force.nearest(centred @ loadings, 14)[1], atol=1e-8
    )


def test_protein_components_match_dense_computation(spark, odd_study):
    expected = expected_protein_scores(PROTEIN_SCALED_MATRIX_SQL, odd_study)
    scores_df = reduction.protein_pca_scores(spark, odd_study)
    np.testing.assert_allclose(
        pivot_to_pandas(scores_df, "cell_id", "component", "score"), expected, atol=1e-8
    )
    np.testing.assert_allclose(
        pivot_to_pandas(scores_df, "cell_id", "component", "explained_variance").iloc[
            0
        ],
        expected.var(),
    )


def test_protein_neighbors_ignore_cells_that_failed_rna_qc(spark, odd_study):
    sql = f"""WITH passing AS ({PREPROCESS_LAYERS_SQL})
              FROM (WITH cells AS (SELECT DISTINCT cell_id FROM passing) FROM ({PROTEIN_SCALED_MATRIX_SQL}))"""
    scores = expected_protein_scores(sql, odd_study)
    neighbor_ids = pivot_to_pandas(
        reduction.protein_neighbors(spark, odd_study),
        "cell_id",
        "neighbor_rank",
        "neighbor_id",
    )
    np.testing.assert_array_equal(
        neighbor_ids,
        scores.index.to_numpy()[brute_force.nearest(scores.to_numpy(), 14)[0]],
    )


def test_iterative_pca_components_are_orthonormal_and_nearly_optimal(
    spark, small_study
):
    expression = brute_force.log_normalize(
        brute_force.filter_detected_genes(brute_force.load_dense_counts(small_study))
    )
    centred = brute_force.standardize(expression.to_numpy())
    loadings_df = reduction.rna_pca_approximate(spark, small_study)
    loadings = pivot_to_pandas(loadings_df, "gene", "component", "loading").to_numpy()
    variances = pivot_to_pandas(
        loadings_df, "gene", "component", "explained_variance"
    ).iloc[0]
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(20), atol=1e-9)
    np.testing.assert_allclose((centred @ loadings).var(axis=0, ddof=1), variances)
    assert variances.is_monotonic_decreasing
    assert (
        variances.sum() >= 0.98 * brute_force.principal_components(centred, 20)[1].sum()
    )


def test_components_match_dense_computation_above_covariance_gene_limit(
    spark, monkeypatch
):
    counts = simulate_counts(np.arange(150) % 4, 120, np.random.default_rng(0)) + 1
    monkeypatch.setattr(pca, "MAX_EXACT_GENES", 10)
    monkeypatch.setattr(pca, "MAX_BLOCKS", 4)
    components = pca.fit_components(*make_matrix_and_scaling(spark, counts), 5)
    expected, _ = brute_force.principal_components(brute_force.standardize(counts), 5)
    np.testing.assert_allclose(components.loadings, expected, atol=1e-9, rtol=0)


@pytest.mark.parametrize("fit", [pca.fit_components, pca.fit_components_iteratively])
@pytest.mark.parametrize("n_cells", [0, 1, 3])
def test_component_count_is_capped_at_matrix_rank(spark, fit, n_cells):
    matrix_df, scaling = make_matrix_and_scaling(
        spark, np.random.default_rng(0).uniform(1, 9, (n_cells, 6))
    )
    components = fit(matrix_df, scaling, 20)
    rank = max(n_cells - 1, 0)
    assert components.table(spark).count() == 6 * rank
    assert [
        len(row.vector) for row in pca.project(matrix_df, components).collect()
    ] == [rank] * n_cells
