import itertools

import numpy as np
import pandas as pd
import pytest

from cytolake.config import DoubletConfig
from cytolake.operators import doublets, tiling
from cytolake.queries.qc import doublet_scores
from tests import brute_force
from tests.made_up import make_matrix_df, simulate_counts
from tests.plans import parse_exchanges

N_SINGLETS, N_PLANTED = 540, 60


@pytest.fixture(scope="module")
def matrix(spark):
    """Build a matrix of three source files: doublets injected per cell type pair, nine cells, and identical cells."""
    parent_types = np.resize(list(itertools.combinations(range(6), 2)), 2 * N_PLANTED)
    singlets = simulate_counts(
        np.concatenate([np.arange(N_SINGLETS) % 6, parent_types]),
        200,
        np.random.default_rng(0),
    )
    doublet_counts = singlets[N_SINGLETS::2] + singlets[N_SINGLETS + 1 :: 2]
    counts = np.vstack(
        [
            singlets[:N_SINGLETS],
            doublet_counts,
            singlets[:9],
            np.tile(singlets[0], (120, 1)),
        ]
    )
    return make_matrix_df(
        spark,
        counts,
        ["mixed"] * (N_SINGLETS + N_PLANTED) + ["tiny"] * 9 + ["clones"] * 120,
    )


@pytest.mark.parametrize("limits", [{}, {"SHARD_CELLS": 100}], ids=str)
def test_detects_injected_doublets_regardless_of_shard_size(
    matrix, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(doublets, name, value)
    predictions = doublets.score_doublets(matrix, DoubletConfig()).toPandas()
    assert sorted(predictions.cell_id) == list(range(matrix.count()))
    assert (
        predictions.predicted_doublet
        == (predictions.doublet_score > predictions.threshold)
    ).all()

    mixed = predictions[predictions.source_file == "mixed"]
    assert mixed.threshold.nunique() == 1
    is_doublet = (mixed.cell_id >= N_SINGLETS).to_numpy()
    assert brute_force.roc_auc(mixed.doublet_score.to_numpy(), is_doublet) > 0.95
    assert mixed.predicted_doublet[is_doublet].mean() > 0.8
    assert mixed.predicted_doublet[~is_doublet].mean() < 0.05
    assert predictions.doublet_score.isna().equals(predictions.source_file == "tiny")
    assert not predictions.predicted_doublet[predictions.source_file != "mixed"].any()


def test_large_file_has_single_threshold_and_accurate_predictions(spark):
    n_singlets = 10 * N_SINGLETS
    n_doublets = 10 * N_PLANTED
    parent_types = np.resize(list(itertools.combinations(range(6), 2)), 2 * n_doublets)
    singlets = simulate_counts(
        np.concatenate([np.arange(n_singlets) % 6, parent_types]),
        200,
        np.random.default_rng(1),
    )
    counts = np.vstack(
        [singlets[:n_singlets], singlets[n_singlets::2] + singlets[n_singlets + 1 :: 2]]
    )
    predictions = doublets.score_doublets(
        make_matrix_df(spark, counts), DoubletConfig()
    ).toPandas()
    is_doublet = predictions.cell_id >= n_singlets
    assert predictions.threshold.nunique() == 1
    assert (
        predictions.predicted_doublet[is_doublet].mean() > 0.8
        and predictions.predicted_doublet[~is_doublet].mean() < 0.05
    )


def test_scores_derive_from_knn_counts_regardless_of_partitioning(matrix):
    baseline, repartitioned = (
        doublets.score_doublets(df, DoubletConfig())
        .where("source_file = 'mixed'")
        .orderBy("cell_id")
        .toPandas()
        for df in (matrix, matrix.where("source_file = 'mixed'").repartition(3))
    )
    assert baseline.equals(repartitioned)
    k = 36
    fractions = (np.arange(k + 1) + 1) / (k + 2)
    possible_scores = 0.05 * fractions / (0.9 - 0.85 * fractions)
    assert (
        np.isclose(baseline.doublet_score.to_numpy()[:, None], possible_scores)
        .any(axis=1)
        .all()
    )


def test_finds_valley_only_in_bimodal_histogram():
    bins = np.arange(100)
    low_peak = np.exp(-(((bins - 20) / 8) ** 2))
    high_peak = 0.5 * np.exp(-(((bins - 70) / 8) ** 2))
    assert (
        40
        < doublets.find_histogram_valley(
            low_peak + high_peak + np.random.default_rng(0).uniform(0, 0.01, 100)
        )
        < 55
    )
    assert doublets.find_histogram_valley(low_peak) is None
    assert doublets.find_histogram_valley(np.zeros(100)) is None


def test_scores_with_small_shards_and_tiles_match_whole_file_brute_force(
    matrix, monkeypatch
):
    monkeypatch.setattr(doublets, "SHARD_CELLS", 50)
    monkeypatch.setattr(tiling, "TILE_SIZE", 200)
    mixed_df = matrix.where("source_file = 'mixed'")
    config = DoubletConfig(n_genes=80, n_components=12)
    points = doublets._embed_profiles(
        mixed_df, doublets._plan_shards(mixed_df), config
    ).toPandas()
    vectors = np.stack(points.vector)
    is_synthetic = points.cell_id.isna().to_numpy()
    assert vectors.shape == (3 * (N_SINGLETS + N_PLANTED), 12)
    expected = doublets.doublet_score(
        is_synthetic[brute_force.nearest(vectors, 36)[0]].sum(axis=1), 36, config
    )
    actual = dict(
        doublets.score_doublets(mixed_df, config)
        .select("cell_id", "doublet_score")
        .collect()
    )
    assert actual == pytest.approx(
        dict(zip(points.cell_id[~is_synthetic].astype(int), expected[~is_synthetic]))
    )


def test_detects_doublets_when_doublet_rate_is_underestimated(matrix):
    predictions_df = doublets.score_doublets(
        matrix.where("source_file = 'mixed'"), DoubletConfig(doublet_rate=0.02)
    )
    assert predictions_df.where("predicted_doublet").count() > 0.6 * N_PLANTED


def test_scores_separate_tagged_multiplets_and_flag_few_cells(spark, large_study):
    predictions = doublet_scores(spark, large_study).toPandas()
    assert list(predictions) == [
        "cell_id",
        "source_file",
        "doublet_score",
        "threshold",
        "predicted_doublet",
    ]
    assert (
        predictions.cell_id.is_unique
        and 0 < predictions.predicted_doublet.mean() <= 0.25
    )
    large_file_cells = predictions[
        predictions.groupby("source_file").cell_id.transform("size") >= 300
    ]
    tags = (
        pd.read_parquet(f"{large_study}/cells.parquet")
        .set_index("cell_id")
        .sample_name[large_file_cells.cell_id]
    )
    is_multiplet = tags.str.contains("multiplet", case=False, na=False).to_numpy()
    assert (
        brute_force.roc_auc(large_file_cells.doublet_score.to_numpy(), is_multiplet)
        >= 0.9
    )


def test_shuffles_only_panel_counts_to_shards(matrix, written_plans):
    config = DoubletConfig(n_genes=10, n_components=5)
    assert doublets._embed_profiles(
        matrix, doublets._plan_shards(matrix), config
    ).count() == 3 * (N_SINGLETS + N_PLANTED + 120)
    shuffled_columns = [
        exchange.columns
        for plan in written_plans
        for exchange in parse_exchanges(plan)
        if "shard" in exchange.columns
    ]
    assert any("counts" in columns for columns in shuffled_columns) and not any(
        "genes" in columns for columns in shuffled_columns
    )
