import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cytolake.operators import markers, ranking, value_bins
from cytolake.operators.matrix import entries, get_distinct_genes
from cytolake.operators.normalize import log_normalize
from cytolake.queries.markers import RANK_SUM_SCORES_SQL, marker_rank_sum_tests
from cytolake.runtime import materialize
from cytolake.sources.csv_exports import (
    MARKER_COLUMNS,
    read_marker_csv,
    write_marker_csv,
)
from tests import brute_force
from tests.compare import assert_same_rows, run_sql
from tests.made_up import make_matrix_df
from tests.plans import parse_exchanges


def test_sparse_rank_sums_match_dense_when_clusterings_cover_different_cells(
    spark, table
):
    rng = np.random.default_rng(0)
    counts = rng.poisson(0.5, (80, 6)).astype(float)
    labels = pd.DataFrame(
        {
            "leiden_0.2": rng.choice(list("ab"), 80),
            "louvain_1.0": rng.choice([*"xyz", None], 80),
        }
    )
    cells_df = table(
        "cell_id bigint, `leiden_0.2` string, `louvain_1.0` string",
        *labels.itertuples(),
    )
    matrix_df = log_normalize(make_matrix_df(spark, counts))
    result = markers.compute_cluster_statistics(
        matrix_df, get_distinct_genes(matrix_df), cells_df, list(labels)
    ).collect()

    expression = pd.DataFrame(brute_force.log_normalize(counts))
    assert len(result) == 5 * 6
    for row in result:
        cluster = labels[row.cluster_col].dropna()
        values = expression.loc[cluster.index, int(row.gene[1:])]
        in_cluster = cluster == row.cluster
        assert row.rank_sum == values.rank()[in_cluster].sum()
        assert row.mean_in == pytest.approx(values[in_cluster].mean())
        assert row.pct_out_cluster == pytest.approx((values[~in_cluster] > 0).mean())


def test_binned_ranking_is_exact_and_shuffles_values_once(
    spark, table, monkeypatch, written_plans
):
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", 0)
    monkeypatch.setattr(value_bins, "BIN_VALUES", 50)
    rng = np.random.default_rng(0)
    counts = rng.poisson([30, 9, 2, 0.5, 0.02], (900, 5)).astype(float)
    counts[::3] = counts[0]
    labels = pd.DataFrame(
        {"all": rng.choice(list("ab"), 900), "some": rng.choice([*"xyz", None], 900)}
    )
    cells_df = table("cell_id bigint, all string, some string", *labels.itertuples())
    matrix_df = log_normalize(make_matrix_df(spark, counts))

    bins = value_bins.assign_bins(
        entries(matrix_df, "norm_data"), matrix_df, "norm_data", 900
    ).groupBy("gene", "bin")
    sizes = bins.agg(
        F.count("*").alias("n"), F.count_distinct("norm_data").alias("n_distinct")
    ).toPandas()
    is_tie_bin = sizes.bin % 2 == 1
    assert sizes.n[~is_tie_bin].max() < 150 <= sizes.n[is_tie_bin].max() and set(
        sizes.n_distinct[is_tie_bin]
    ) == {1}

    written_plans.clear()
    result = materialize(
        markers.compute_cluster_statistics(
            matrix_df, get_distinct_genes(matrix_df), cells_df, list(labels)
        )
    ).collect()
    assert (
        sum(
            "norm_data" in exchange.columns
            for plan in written_plans
            for exchange in parse_exchanges(plan)
        )
        == 1
    )
    expression = pd.DataFrame(brute_force.log_normalize(counts))
    assert len(result) == 5 * 5
    for row in result:
        cluster = labels[row.cluster_col].dropna()
        values = expression.loc[cluster.index, int(row.gene[1:])]
        in_cluster = cluster == row.cluster
        assert (row.rank_sum, row.mean_in) == (
            values.rank()[in_cluster].sum(),
            pytest.approx(values[in_cluster].mean()),
        )


def test_scores_and_adjusted_p_values(spark, odd_study):
    result = marker_rank_sum_tests(spark, odd_study).toArrow()
    assert_same_rows(
        result.drop_columns(["pval", "pval_adj"]),
        run_sql(RANK_SUM_SCORES_SQL, odd_study),
    )
    for _, rows in result.to_pandas().sort_values("pval").groupby("cluster"):
        np.testing.assert_allclose(
            rows.pval, [math.erfc(abs(score) / math.sqrt(2)) for score in rows.score]
        )
        scaled_pvals = rows.pval.to_numpy() * len(rows) / np.arange(1, len(rows) + 1)
        np.testing.assert_allclose(
            rows.pval_adj, np.minimum.accumulate(scaled_pvals[::-1])[::-1].clip(max=1)
        )


def test_clusterings_are_detected_by_prefix_and_require_rna_cells(table):
    schema = "cell_id bigint, `leiden_0.2_wnn` int, louvain_fine string, curated_leiden string"
    joint_df = table(schema, (1, 7, None, "c"), (2, 8, "x", "c"))
    rna_df = table("cell_id bigint", (1,))
    assert sorted(
        markers.propagate_clusterings(joint_df, {"rna": rna_df}).collect()
    ) == [
        (1, "leiden_0.2_wnn", "leiden", 0.2, "7"),
        (1, "louvain_fine", "louvain", None, None),
    ]
    with pytest.raises(ValueError, match="RNA cells"):
        markers.propagate_clusterings(joint_df, {"prot": rna_df})
    with pytest.raises(ValueError, match="no clustering"):
        markers.propagate_clusterings(rna_df, {"rna": rna_df})


def test_marker_csv_preserves_strings_and_order_and_is_overwritten(
    spark, table, tmp_path
):
    genes = ["2E4", 'a,"b"', " 007 ", "é"]
    schema = (
        ", ".join(f"{name.lower()} {dtype}" for name, dtype in MARKER_COLUMNS.items())
        + ", marker_rank int"
    )
    rows = [
        ("leiden_1.0", "leiden", 1.0, "01", gene, rank // 2, 0.5, 0.1, rank)
        for rank, gene in enumerate(genes)
    ]
    path = tmp_path / "markers.csv"
    write_marker_csv(table(schema, *rows, *rows), str(path))
    write_marker_csv(table(schema, *reversed(rows)), str(path))

    assert path.read_text().splitlines()[0] == ",".join(MARKER_COLUMNS)
    markers_df = read_marker_csv(spark, str(path))
    assert markers_df.collect() == [row[:-1] for row in rows]
    marker_lists_df = markers.collect_marker_lists(
        markers.select_top_markers(markers_df, clustering="leiden_1.0")
    )
    assert marker_lists_df.collect() == [
        ("leiden_1.0", "01", [" 007 ", "é", "2E4"], 1.0)
    ]
    with pytest.raises(ValueError, match="no markers for the clustering 'leiden_9'"):
        markers.select_top_markers(markers_df, clustering="leiden_9")

    write_marker_csv(table(schema), str(path))
    assert read_marker_csv(spark, str(path)).count() == 0


def test_values_are_shuffled_in_packed_chunks_and_ranked_globally(
    spark, table, written_plans
):
    counts = np.random.default_rng(1).poisson([9, 2, 0.3], (200, 3)).astype(float)
    clusters = pd.Series(np.resize(list("abc"), 200))
    cells_df = table("cell_id bigint, leiden string", *clusters.items())
    matrix_df = materialize(log_normalize(make_matrix_df(spark, counts)).repartition(5))
    written_plans.clear()
    result = materialize(
        markers.compute_cluster_statistics(
            matrix_df, get_distinct_genes(matrix_df), cells_df, ["leiden"]
        )
    ).collect()

    shuffled_columns = [
        exchange.columns
        for plan in written_plans
        for exchange in parse_exchanges(plan)
        if "norm_data" in exchange.columns
    ]
    assert shuffled_columns == [["gene", "kinds", "norm_data", "covered"]]
    expected_rank_sums = (
        pd.DataFrame(brute_force.log_normalize(counts)).rank().groupby(clusters).sum()
    )
    assert {
        (row.cluster, int(row.gene[1:])): row.rank_sum for row in result
    } == expected_rank_sums.stack().to_dict()
