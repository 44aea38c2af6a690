import math

import numpy as np
import pytest

from cytolake.config import QcConfig
from cytolake.operators import normalize, qc
from cytolake.operators.matrix import build_matrix, entries, filter_cells, filter_genes
from cytolake.operators.validation import estimate_sizes
from cytolake.operators.variable_genes import find_variable_genes
from cytolake.queries.inputs import matrix_size_approximate
from cytolake.queries.qc import QC_CELL_METRICS_SQL, qc_thresholds_approximate
from cytolake.queries.reports import qc_quartiles_approximate
from tests.compare import run_sql
from tests.made_up import make_matrix_df
from tests.plans import capture_plan

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
COUNT_SCHEMA = "cell_id bigint, gene string, raw_count double"


def make_cells_with_equal_metrics(table, *rows):
    """Build one cell per ``(source_file, value)`` row, with all six outlier metrics set to that value."""
    schema = ", ".join(
        [
            "cell_id bigint",
            "source_file string",
            *(f"{name} double" for name in qc.OUTLIER_METRICS),
        ]
    )
    return table(
        schema,
        *[(cell_id, file, *[value] * 6) for cell_id, (file, value) in enumerate(rows)],
    )


def test_build_matrix_keeps_empty_cells_and_distinct_valid_entries(table):
    invalid_rows = [
        (1, f"bad{i}", value)
        for i, value in enumerate([None, math.nan, math.inf, -1.0, 0.0])
    ]
    counts_df = table(
        COUNT_SCHEMA,
        (1, "a", 2.0),
        (1, "a", 2.0),
        (1, "A", 0.5),
        (9, "a", 1.0),
        *invalid_rows,
    )
    matrix_df = build_matrix(counts_df, table("cell_id bigint", (1,), (2,)))
    assert {
        row.cell_id: sorted(zip(row.genes, row.counts)) for row in matrix_df.collect()
    } == {
        1: [("A", 0.5), ("a", 2.0)],
        2: [],
    }


def test_gene_filter_applies_to_every_layer_without_dropping_cells(spark):
    counts = np.array(
        [[1, 2, 3, 0, 0], [4, 0, 5, 0, 0], [0, 0, 0, 6, 7], [0, 8, 0, 0, 0]], float
    )
    matrix_df = make_matrix_df(spark, counts).selectExpr(
        "*", "transform(counts, count -> -count) AS negated"
    )
    filtered_df = filter_genes(filter_cells(matrix_df, 2), 2)
    assert filtered_df.count() == 3
    assert sorted(entries(filtered_df, "counts", "negated").collect()) == [
        (0, "g000", 1, -1),
        (0, "g002", 3, -3),
        (1, "g000", 4, -4),
        (1, "g002", 5, -5),
    ]


def test_gene_groups_are_case_insensitive_and_exclude_similar_names(spark, table):
    genes_df = table(
        "gene string",
        *zip(
            [
                "mt-co1",
                "MTOR",
                "RPS6",
                "rpl3",
                "HBA1",
                "HBP1",
                "hbp1",
                "HB",
                "HB(",
                " MT-A",
            ]
        ),
    )
    flags = qc.compute_gene_metrics(
        make_matrix_df(spark, np.ones((1, 1))), 1, genes_df
    ).toPandas()
    assert {
        group: sorted(flags.gene[flags[group]]) for group in ("mt", "ribo", "hb")
    } == {
        "mt": ["mt-co1"],
        "ribo": ["RPS6", "rpl3"],
        "hb": ["HBA1"],
    }


def test_threshold_sweep_counts_retained_cells_per_multiplier(table):
    # File "a" has median 10 and MAD 1. File "b" has MAD 0, so it gets no bounds.
    rows = [
        *(("a", float(value)) for value in (6, 9, 10, 10, 11, 12, 30)),
        ("b", 1.0),
        ("b", 1.0),
        ("b", 50.0),
    ]
    metrics_df = make_cells_with_equal_metrics(
        table, *rows, ("a", math.nan)
    ).selectExpr("*", "0 AS nmads", "0 AS bounds")
    thresholds_df = qc.compute_mad_thresholds(metrics_df, ignore_nan=True)
    sweep_df = qc.sweep_thresholds(metrics_df, thresholds_df, [4, 1, 2, 2.0])
    counts_df = sweep_df.select(
        "source_file",
        "nmads",
        "n_kept",
        "n_failed_log1p_total_counts",
        "n_failed_pct_counts_mt",
    )
    assert sorted(counts_df.collect()) == [
        *[("TOTAL", 1, 7, 4, 3), ("TOTAL", 2, 8, 3, 2), ("TOTAL", 4, 9, 2, 2)],
        *[("a", 1, 4, 4, 3), ("a", 2, 5, 3, 2), ("a", 4, 6, 2, 2)],
        *[("b", 1, 3, 0, 0), ("b", 2, 3, 0, 0), ("b", 4, 3, 0, 0)],
    ]
    assert qc.sweep_thresholds(metrics_df.limit(0), thresholds_df).collect() == []
    with pytest.raises(ValueError):
        qc.sweep_thresholds(metrics_df, thresholds_df, [3, 0])


def test_bounds_are_per_file_inclusive_and_null_when_mad_is_zero(table):
    values_by_file = {
        "spread": [1, 2, 3, 10],
        "edge": [1, 2, 3, 7.5],
        "flat": [4, 4, 4, 9],
        "empty cell": [1, 2, 90, math.nan],
    }
    metrics_df = make_cells_with_equal_metrics(
        table,
        *[(file, value) for file in values_by_file for value in values_by_file[file]],
    )
    thresholds_df = qc.compute_mad_thresholds(metrics_df)
    rows = (
        thresholds_df.where("metric = 'log1p_total_counts'")
        .drop("metric", "n_cells")
        .collect()
    )
    assert {file: tuple(stats) for file, *stats in rows} == {
        "spread": (2.5, 1.0, -2.5, 7.5),
        "edge": (2.5, 1.0, -2.5, 7.5),
        "flat": (4.0, 0.0, None, None),
        "empty cell": (None, None, None, None),
    }
    assert [
        row.cell_id
        for row in qc.flag_outliers(metrics_df, thresholds_df)
        .where("NOT keep")
        .collect()
    ] == [3]


def test_cells_without_file_or_sample_columns_are_one_valid_group(table):
    metrics_df = make_cells_with_equal_metrics(table, *zip("abcd", [1, 2, 3, 10])).drop(
        "source_file"
    )
    assert qc.filter_valid_samples(metrics_df).count() == 4
    assert (
        qc.flag_outliers(metrics_df, qc.compute_mad_thresholds(metrics_df))
        .where("keep")
        .count()
        == 3
    )


def test_manual_cutoffs_are_inclusive_and_optional(spark):
    metrics_df = qc.compute_cell_metrics(
        make_matrix_df(
            spark, np.array([[5, 5, 0], [1, 1, 9], [9, 0, 0], [4, 5, 0]], float)
        )
    )
    config = QcConfig(
        mode="manual", min_genes=2, max_genes=2, min_counts=10, max_counts=None
    )
    first_failed_by_cell = dict(
        qc.flag_cutoffs(metrics_df, config).select("cell_id", "first_failed").collect()
    )
    assert first_failed_by_cell == {
        0: None,
        1: "max_genes",
        2: "min_genes",
        3: "min_counts",
    }
    status_df, thresholds_df = qc.assign_qc_status(metrics_df, config)
    assert thresholds_df is None
    assert qc.passed(status_df).count() == 1


def test_strict_mito_filter_is_exclusive_and_optional(table):
    matrix_df = build_matrix(
        table(COUNT_SCHEMA, (1, "MT-A", 15.0), (1, "B", 85.0)),
        table("cell_id bigint", (1,), (2,)),
    )
    assert qc.apply_strict_mito_filter(matrix_df, 15).collect() == [(2, 0, 0.0, 0.0)]
    assert qc.apply_strict_mito_filter(matrix_df, None).count() == 2


def test_annotation_values_prefer_norm_data_then_counts_then_main(table):
    schema = "cell_id bigint, genes array<string>, main array<double>, counts array<double>, norm_data array<double>"
    matrix_df = table(
        schema, (1, ["a", "b"], [9000.0, math.nan], [1.0, 3.0], [0.5, 0.25])
    )
    reports = [
        normalize.build_normalization_report(
            matrix_df.drop(*missing_layers), n_genes=2
        ).first()
        for missing_layers in ([], ["norm_data"], ["norm_data", "counts"])
    ]
    assert [(row.chosen, row.warn) for row in reports] == [
        ("norm_data", True),
        ("counts", True),
        ("main", False),
    ]
    assert (
        reports[0].min_value,
        reports[2].min_value,
        reports[2].median_unlogged_total,
    ) == (0.25, 0.0, None)
    assert reports[1].median_unlogged_total == pytest.approx(10_000)


def test_constant_gene_has_null_dispersion_and_selection_includes_ties(spark):
    counts = np.array([[7, 1, 1, 3, 9], [7, 5, 5, 2, 2], [7, 0, 0, 1, 13]], float)
    genes = (
        find_variable_genes(normalize.log_normalize(make_matrix_df(spark, counts)), 2)
        .toPandas()
        .set_index("gene")
    )
    assert genes.loc["g000", ["dispersions", "dispersions_norm"]].isna().all()
    assert genes.dispersions_norm["g004"] == 1
    assert sorted(genes.index[genes.highly_variable]) == ["g001", "g002", "g004"]


def is_approx_quantile(estimate, values, p):
    rank_tolerance = 0.01 * len(values) + 1
    n_below = (values < estimate - 1e-9).sum()
    n_above = (values > estimate + 1e-9).sum()
    return (
        n_below <= p * len(values) + rank_tolerance
        and n_above <= (1 - p) * len(values) + rank_tolerance
    )


def test_approximate_quantile_rank_error_is_within_one_percent(spark, medium_study):
    metrics = (
        run_sql(QC_CELL_METRICS_SQL, medium_study)
        .to_pandas()
        .rename(columns={"n_genes_by_counts": "n_genes"})
    )
    for row in qc_quartiles_approximate(spark, medium_study).collect():
        values = metrics[row.metric][
            row.is_total | (metrics.source_file == row.source_file)
        ].dropna()
        assert (row.n_cells, row.min_value, row.max_value) == pytest.approx(
            (len(values), values.min(), values.max())
        )
        assert all(
            is_approx_quantile(row[name], values, p) for name, p in QUARTILES.items()
        )
    for row in qc_thresholds_approximate(spark, medium_study).collect():
        values = metrics[row.metric][metrics.source_file == row.source_file]
        assert (row.mad is None) == values.isna().any()
        if row.mad is not None:
            assert is_approx_quantile(row.median_value, values, 0.5)
            assert is_approx_quantile(row.mad, (values - row.median_value).abs(), 0.5)


def test_size_estimates_are_within_five_percent(spark, medium_study):
    sql = """SELECT coalesce(source_file, 'TOTAL'), count(*), count(DISTINCT cell_id), count(DISTINCT gene)
             FROM rna_counts WHERE raw_count > 0 AND isfinite(raw_count) GROUP BY ROLLUP (source_file)"""
    exact_sizes = {
        file: sizes
        for file, *sizes in zip(*run_sql(sql, medium_study).to_pydict().values())
    }
    for _, file, n_rows, *estimates in matrix_size_approximate(
        spark, medium_study
    ).collect():
        sizes = exact_sizes.pop(file)
        assert n_rows == sizes[0]
        assert estimates == pytest.approx(sizes[1:], rel=0.05, abs=2)
    assert not exact_sizes


def test_size_estimates_ignore_duplicates_and_row_order(spark):
    counts_df = spark.range(9000, numPartitions=1)
    counts_df = counts_df.selectExpr(
        "id AS cell_id",
        "'f' AS source_file",
        "string(id % 5000) AS gene",
        "1d AS raw_count",
    )
    expected_df, actual_df = (
        estimate_sizes(df).drop("n_rows")
        for df in (counts_df, counts_df.union(counts_df).repartition(30))
    )
    assert sorted(expected_df.collect()) == sorted(actual_df.collect())


def test_gene_group_totals_are_computed_in_a_single_pass(table):
    genes = ["mt-1", "MTOR", "RPS3", "rpl4", "HBP1", "HBB", None, "", "x-MT-"]
    rows = (1, genes, [2.0**i for i in range(len(genes))]), (2, [], [])
    matrix_df = table(
        "cell_id long, genes array<string>, counts array<double>", *rows
    ).repartition(1)
    metrics_df = qc.compute_cell_metrics(matrix_df).selectExpr(
        "total_counts_mt", "total_counts_ribo", "total_counts_hb"
    )
    assert (
        sum(
            capture_plan(metrics_df).count(f"{func_name}(genes#")
            for func_name in ("arrays_zip", "zip_with")
        )
        == 1
    )
    assert metrics_df.collect() == [(1, 12, 32), (0, 0, 0)]

    overlapping_df = qc.compute_cell_metrics(matrix_df, {"m": "MT", "either": "x|mt-"})
    assert overlapping_df.select("total_counts_m", "total_counts_either").first() == (
        3,
        257,
    )
    assert qc.compute_cell_metrics(matrix_df, {}).first().total_counts == 511
