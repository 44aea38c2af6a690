import numpy as np
import pandas as pd
import pytest

from cytolake.operators import celltypes
from cytolake.queries.celltypes import (
    CELLTYPE_PROBABILITIES_SQL,
    celltype_probabilities,
    celltype_train_models,
)
from cytolake.sources.models import read_models
from tests import brute_force
from tests.compare import assert_same_rows, run_sql


@pytest.mark.parametrize("limit", ["MAX_WEIGHT_ROWS", "MAX_DENSE_WEIGHTS"])
def test_models_too_large_to_broadcast_fall_back_to_equivalent_join(
    spark, odd_study, monkeypatch, limit
):
    monkeypatch.setattr(celltypes, limit, 10)
    assert read_models(spark, odd_study).dense is None
    assert_same_rows(
        celltype_probabilities(spark, odd_study).toArrow(),
        run_sql(CELLTYPE_PROBABILITIES_SQL, odd_study),
    )


def test_unknown_model_is_rejected(spark, odd_study):
    with pytest.raises(ValueError, match="Unknown cell-type models.*Coarse"):
        read_models(spark, odd_study).select(["coarse", "Coarse"])


def test_majority_vote_breaks_ties_by_label_order(table):
    rows = [(1, "x", "b"), (2, "x", "b"), (3, "x", "a"), (4, "y", "b"), (5, "y", "a")]
    predictions_df = table(
        "cell_id bigint, over_clustering string, predicted_labels string", *rows
    )
    result_df = celltypes.majority_vote(
        predictions_df.selectExpr("*", "'m' AS model")
    ).orderBy("cell_id")
    assert [row.majority_voting for row in result_df.collect()] == list("bbbaa")


def test_trained_models_classify_held_out_cells_and_saved_weights_reproduce_predictions(
    spark, medium_study, tmp_path
):
    result = (
        celltype_train_models(spark, medium_study, str(tmp_path))
        .toPandas()
        .sort_values("cell_id")
    )
    weights, bias = (
        pd.read_parquet(tmp_path / f"model_{name}.parquet")
        for name in ("weights", "bias")
    )
    expression = brute_force.log_normalize(brute_force.load_dense_counts(medium_study))
    assert set(result.model) == {"lineage", "cell_type"}
    for model, predictions in result.groupby("model"):
        held_out = predictions[predictions.held_out]
        assert 0.1 <= len(held_out) / predictions.true_label.count() <= 0.3
        assert (held_out.predicted_labels == held_out.true_label).mean() >= 0.85

        params = weights[weights.model == model].pivot(index="gene", columns="label")
        mean = params["mean"].iloc[:, 0]
        std = params["sd"].iloc[:, 0]
        scaled = (
            (expression.loc[predictions.cell_id, params.index] - mean) / std
        ).clip(upper=10)
        logits = (
            scaled @ params["weight"]
            + bias[bias.model == model].set_index("label").bias
        )
        assert logits.idxmax(axis=1).tolist() == predictions.predicted_labels.tolist()
        np.testing.assert_allclose(
            predictions.conf_score, 1 / (1 + np.exp(-logits.max(axis=1)))
        )
