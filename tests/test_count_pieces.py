"""Test that counts are shuffled as packed chunks and unpacked losslessly."""

import pytest

from cytolake.operators.count_pieces import join_cells
from cytolake.operators.matrix import build_matrix
from cytolake.plans.updates import apply_delivery
from cytolake.sources.bucketing import materialize_bucketed
from tests.plans import parse_exchanges, capture_plan

COUNT_SCHEMA = "cell_id long, gene string, raw_count double"


@pytest.mark.parametrize("n_tasks", [1, 5])
def test_edge_case_genes_and_counts_are_preserved_regardless_of_partitioning(
    table, n_tasks
):
    # Synthetic genes and counts that the compact encodings cannot represent.
    expected = {
        1: [("", 1.0), ("a", 2.0), ("größe", 32767.0)],
        2: [(None, 1.0), ("a\tb", 3.0), ("b", 0.5)],
        3: [("a", 1.0), ("a", 2.0), ("b", 32768.0), ("c", 1e300)],
        4: [],
        5: [("", 7.0)],
    }
    rows = [
        (cell_id, *entry)
        for cell_id, entries in expected.items()
        for entry in entries[::-1]
    ] * 3
    rows += [(4, "a", count) for count in (0.0, -1.0, None, float("nan"), float("inf"))]
    rows += [(None, "a", 1.0), (9, "a", 1.0)]
    matrix_df = build_matrix(
        table(COUNT_SCHEMA, *rows).repartition(n_tasks),
        table("cell_id long", *zip(expected)),
    )
    assert sorted(
        (row.cell_id, list(zip(row.genes, row.counts))) for row in matrix_df.collect()
    ) == list(expected.items())


def test_materialized_matrix_is_shuffled_once_as_packed_chunks(
    table, no_broadcasts, written_plans
):
    matrix_df = build_matrix(
        table(COUNT_SCHEMA, (1, "a", 2.0)), table("cell_id long", (1,), (2,)), 7
    )
    assert sorted(materialize_bucketed(matrix_df, 7).collect()) == [
        (1, ["a"], [2.0]),
        (2, [], []),
    ]
    shuffled_columns = [
        exchange.columns for plan in written_plans for exchange in parse_exchanges(plan)
    ]
    assert sorted(shuffled_columns) == [
        ["cell_id"],
        ["cell_id", "joined", "listed", "small", "exact"],
    ]


def test_delivery_is_partitioned_by_file_before_unpacking(
    table, tmp_path, written_plans
):
    files_df = table("source_file string, input_no int", ("f", 1))
    cells_df = table("cell_id long, source_file string, barcode string", (1, "f", "b"))
    matrix_df = apply_delivery(
        f"{tmp_path}/store", 1, files_df, cells_df, table(COUNT_SCHEMA, (1, "a", 2.0))
    )["rna/matrix"]
    assert matrix_df.columns == [
        "cell_id",
        "source_file",
        "input_no",
        "genes",
        "counts",
    ]
    assert matrix_df.collect() == [(1, "f", 1, ["a"], [2.0])]
    assert not any(
        "genes" in exchange.columns
        for plan in written_plans
        for exchange in parse_exchanges(plan)
    )


def test_join_with_large_cell_table_shuffles_packed_chunks_and_preserves_rows(
    table, no_broadcasts
):
    # Synthetic entries that are duplicated, invalid, or not representable in the compact encodings.
    counts = (2.0, 2.0, 0.5, 32768.0, -0.0, -1.0, None, float("nan"), float("inf"))
    matched_rows = [(1, "a", 3.0), (1, "a", 3.0), (1, "", 1.0)]
    matched_rows += [
        (2, gene, count) for gene in ("a", "a\tb", None) for count in counts
    ]
    cells = [(1, "f"), (1, "g"), (2, None), (3, "f"), (None, "f")]
    counts_df = table(COUNT_SCHEMA, *matched_rows, (None, "a", 1.0), (9, "a", 1.0))
    joined_df = join_cells(counts_df, table("cell_id long, source_file string", *cells))
    assert sorted(
        exchange.columns for exchange in parse_exchanges(capture_plan(joined_df))
    ) == [
        ["cell_id", "_piece"],
        ["cell_id", "source_file"],
    ]
    expected = [
        (*row, source_file)
        for row in matched_rows
        for cell_id, source_file in cells
        if cell_id == row[0]
    ]
    assert sorted(repr(tuple(row)) for row in joined_df.collect()) == sorted(
        map(repr, expected)
    )
