import numpy as np
import pytest
from pyspark.sql import functions as F

from cytolake.operators import ranking
from cytolake.queries import markers, qc, reports
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def all_groups_too_large(monkeypatch, uncoalesced):
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", 0)
    monkeypatch.setattr(ranking, "MAX_PERCENTILE_ROWS", 0)


def test_row_index_of_skewed_group_is_consecutive_across_partitions(
    table, all_groups_too_large
):
    rows = [("hot", i * 7 % 500) for i in range(500)] + [("a", 3), ("z", 9), ("z", 8)]
    indexed_df = ranking.add_row_index(
        table("key string, id int", *rows), ["key"], "id", "place"
    )
    expected = [
        ("a", 3, 0),
        *(("hot", i, i) for i in range(500)),
        ("z", 8, 0),
        ("z", 9, 1),
    ]
    assert sorted(indexed_df.select("key", "id", "place").collect()) == expected


def test_quantiles_of_skewed_group_are_exact(table, all_groups_too_large):
    rng = np.random.default_rng(0)
    groups = {
        "hot": rng.normal(size=999).round(1),
        "spread": rng.normal(size=200),
        "one": [4.0],
        "two": [1.0, 2.0],
    }
    values_df = table(
        "key string, value double",
        *[(key, value) for key in groups for value in groups[key]]
    )
    summary_df = ranking.aggregate_with_quantiles(
        values_df, ["key"], {"low": 0, "q1": 0.25, "mid": 0.5, "high": 1}, F.count("*")
    )
    assert summary_df.count() == len(groups)
    for key, *quantiles, n_rows in summary_df.collect():
        assert n_rows == len(groups[key])
        assert quantiles == pytest.approx(np.quantile(groups[key], [0, 0.25, 0.5, 1]))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (qc.qc_mad_thresholds, qc.QC_MAD_THRESHOLDS_SQL),
        (reports.qc_distribution_by_file, reports.QC_DISTRIBUTION_BY_FILE_SQL),
        (markers.markers_of_predicted_types, markers.MARKERS_OF_PREDICTED_TYPES_SQL),
    ],
    ids=["thresholds", "quartiles", "markers"],
)
def test_results_do_not_change_when_groups_are_split(
    spark, odd_study, all_groups_too_large, query, sql
):
    assert_same_rows(query(spark, odd_study).toArrow(), run_sql(sql, odd_study))
