"""Tests that long-format tables are shuffled only once, even with automatic broadcast joins disabled."""

import pytest

from cytolake.operators.validation import classify_count_rows
from cytolake.sources.inputs import parse_input_specs, read_inputs
from cytolake.sources.matrix_market import BANNER, MatrixMarket
from tests.plans import parse_exchanges, capture_plan


@pytest.fixture
def no_planned_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_matrix_market_name_lookup_shuffles_once_without_sort_merge_join(
    table, no_planned_broadcasts
):
    files = {
        "matrix.mtx": [BANNER, "1 1 2", "1 1 3", "2 1 4"],
        "features.tsv": ["c\tg"],
        "barcodes.tsv": ["b"],
    }
    rows = [
        ("f", name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    parsed = MatrixMarket.parse(
        table("folder string, file_name string, line_no long, line_text string", *rows)
    )
    entries_df = parsed.entry_lines.select("value", "gene", "barcode", "problem")
    plan = capture_plan(entries_df)
    assert (
        sum("value" in exchange.columns for exchange in parse_exchanges(plan)) == 1
        and "SortMergeJoin" not in plan
    )
    assert sorted(entries_df.collect()) == [
        (3.0, "g", "b", None),
        (4.0, None, "b", "unknown_feature"),
    ]


def test_count_rows_are_classified_in_one_shuffle(table, no_planned_broadcasts):
    rows = [
        (1, "g", 1.0),
        (1, "g", 1.0),
        (1, "h", 2.0),
        (2, "g", 3.0),
        (None, "g", 4.0),
    ]
    counts_df = table("cell_id long, gene string, raw_count double", *rows)
    classified_df = classify_count_rows(
        counts_df, table("cell_id long", (1,), (None,)), table("gene string", ("g",))
    )
    assert (
        sum(
            "raw_count" in exchange.columns
            for exchange in parse_exchanges(capture_plan(classified_df))
        )
        == 1
    )
    expected = [
        (1.0, "ok"),
        (1.0, "repeat"),
        (2.0, "unknown_feature"),
        (3.0, "unknown_cell"),
        (4.0, "unknown_cell"),
    ]
    assert (
        sorted((row.raw_count, row.verdict) for row in classified_df.collect())
        == expected
    )


def test_count_rows_are_renumbered_without_sort_merge_join(
    spark, table, tmp_path, no_broadcasts
):
    paths = [f"{tmp_path}/{name}.counts" for name in "ab"]
    for count, path in enumerate(paths, start=1):
        table(
            "cell_id long, barcode string, sample_name string", (1, "b", "s")
        ).write.parquet(f"{path}/cells")
        table(
            "cell_id long, gene string, raw_count double", (1, "g", float(count))
        ).write.parquet(f"{path}/rna")
    raw = read_inputs(spark, parse_input_specs(paths), renumber=True)
    assert "SortMergeJoin" not in capture_plan(raw.counts["rna"])
    joined_df = (
        raw.counts["rna"].join(raw.cells, "cell_id").select("source_file", "raw_count")
    )
    assert sorted(joined_df.collect()) == [("a", 1.0), ("b", 2.0)]
