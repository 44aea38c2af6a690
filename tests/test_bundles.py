"""Test that count rows are packed losslessly into a small number of bundle rows."""

import math

import pytest
from pyspark.sql import functions as F

from cytolake.streaming import bundles
from tests.plans import parse_exchanges, capture_plan

COUNT_SCHEMA = "cell_id long, source_file string, gene string, raw_count double"


def round_trip(counts_df) -> list[str]:
    select_all_mask = F.unhex(
        F.repeat(
            F.lit("01"), (F.length("entries") / bundles.ENTRY.itemsize).cast("int")
        )
    )
    unpacked_df = bundles.unpack_bundles(
        bundles.pack_bundles(counts_df).withColumn("chosen", select_all_mask), "chosen"
    )
    return sorted(
        repr(tuple(row)) for row in unpacked_df.select(counts_df.columns).collect()
    )


@pytest.mark.parametrize("rows_per_packing", [1, 1 << 19])
def test_edge_case_keys_and_counts_round_trip(table, monkeypatch, rows_per_packing):
    monkeypatch.setattr(bundles, "ROWS_PER_PACKING", rows_per_packing)
    ids = [None, -(2**63), -129, -1, 0, 127, 128, 2**63 - 1]
    genes = [None, "", "é" * 4000, *map(str, range(1500))]
    files = [None, "", "lane"]
    counts = [None, math.nan, math.inf, -0.0, -1.5, 2.0, 5e-324]
    keys = enumerate((cell_id, gene) for gene in genes for cell_id in ids)
    rows = [(cell_id, files[i % 3], gene, counts[i % 7]) for i, (cell_id, gene) in keys]
    assert round_trip(table(COUNT_SCHEMA, *rows).coalesce(1)) == sorted(map(repr, rows))


def test_empty_input_produces_no_bundles(table):
    assert bundles.pack_bundles(table(COUNT_SCHEMA)).count() == 0
    assert round_trip(table(COUNT_SCHEMA)) == []


def test_deduplication_keeps_first_row(table):
    rows = [(5, "lane", "g", 1.0), (5, "lane", "h", 2.0), (5, "lane", "g", 3.0)]
    assert round_trip(table(COUNT_SCHEMA, *rows).coalesce(1)) == sorted(
        map(repr, rows[:2])
    )


def test_task_emits_one_row_per_block_and_deduplicates_hot_key(spark):
    entry_col = F.expr("if(id % 3 = 0, 0, id)").alias("entry")
    df = spark.range(90_000, numPartitions=1).select(entry_col)
    packed_df = bundles.pack_bundles(
        df.selectExpr(
            "entry % 512 AS cell_id", "string(entry DIV 512) AS gene", "1D raw_count"
        )
    )
    sizes = [len(row.entries) // bundles.ENTRY.itemsize for row in packed_df.collect()]
    assert len(sizes) == 512 // bundles.BLOCK_CELLS and sum(sizes) == 60_001


def test_bundles_have_no_array_columns_and_unpack_in_bounded_batches(spark):
    df = spark.range(20_000, numPartitions=1)
    packed_df = bundles.pack_bundles(
        df.selectExpr("id * 8 AS cell_id", "string(id % 7) AS gene", "1D AS raw_count")
    )
    assert {dtype for _, dtype in packed_df.dtypes} == {"bigint", "binary"}
    batches = list(bundles._split_batches(packed_df.toArrow().to_batches(), 1000))
    sizes = [
        len(bundles.decode_entries(batch["entries"].to_pylist())[0])
        for batch in batches
    ]
    assert sum(sizes) == 20_000 and max(sizes) <= 1000 + bundles.BLOCK_CELLS // 8


def test_bundles_split_into_matrix_rows_and_invalid_rows_without_shuffle(table):
    valid_rows = [
        (5, "lane", "g", 1.0),
        (5, "lane", None, 2.0),
        (5, None, "h", 3.0),
        (None, "lane", "g", 4.0),
    ]
    invalid_rows = [
        (-1, "lane", str(count), count)
        for count in (None, math.nan, math.inf, -math.inf, -1.0)
    ]
    packed_df = bundles.pack_bundles(
        table(
            COUNT_SCHEMA, *valid_rows, *invalid_rows, (6, "lane", "g", -0.0)
        ).coalesce(1)
    )
    packed_df = packed_df.selectExpr(
        "*",
        f"unhex(repeat('01', int(length(entries) / {bundles.ENTRY.itemsize}))) AS chosen",
    )
    matrix_df = bundles.bundles_to_matrix_rows(packed_df, "chosen", "source_file")
    assert parse_exchanges(capture_plan(matrix_df)) == []
    actual = {
        (cell_id, file): dict(zip(genes, counts))
        for cell_id, file, genes, counts in matrix_df.collect()
    }
    assert actual == {
        (5, "lane"): {"g": 1.0, None: 2.0},
        (5, None): {"h": 3.0},
        (None, "lane"): {"g": 4.0},
    }
    invalid_df = bundles.unpack_bundles(packed_df, "chosen", faulty_only=True).select(
        "cell_id", "source_file", "gene", "raw_count"
    )
    assert sorted(repr(tuple(row)) for row in invalid_df.collect()) == sorted(
        map(repr, invalid_rows)
    )
    assert (
        bundles.bundles_to_matrix_rows(
            packed_df.filter("block = -1"), "chosen", "source_file"
        ).count()
        == 0
    )
