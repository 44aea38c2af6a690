import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cytolake.llm import bin_packing, queries, sharding
from cytolake.llm.frames import read_table

ROWS_SCHEMA = "id long, size long, group string, shard string, place int"
size_lists = st.lists(st.integers(1, 40), max_size=60)


def assign(rows, **kwargs):
    return sharding.assign_shards(
        rows, F.col("size"), F.col("group"), F.col("id"), **kwargs
    )


def assert_contiguous_slots(rows):
    counts = Counter(row.shard for row in rows)
    expected = {(shard, slot) for shard in counts for slot in range(counts[shard])}
    assert {(row.shard, row.slot) for row in rows} == expected


@settings(deadline=None, database=None)
@given(size_lists, st.integers(1, 60))
def test_histogram_packing_matches_per_item_best_fit(sizes, capacity):
    free_space, expected = [], []
    for size in sorted(sizes, reverse=True):
        _, bin_id = min(
            ((free, bin_id) for bin_id, free in enumerate(free_space) if free >= size),
            default=(0, len(free_space)),
        )
        free_space += [capacity] * (bin_id == len(free_space))
        free_space[bin_id] -= size
        expected.append((size, bin_id))
    placements = bin_packing.best_fit_decreasing(list(Counter(sizes).items()), capacity)
    assert [
        (size, bin_id) for size, count, bin_id in placements for _ in range(count)
    ] == expected


@settings(deadline=None, database=None)
@given(size_lists, st.integers(1, 8))
def test_bin_loads_differ_by_at_most_largest_item(sizes, n_bins):
    loads, placed_counts = [0] * n_bins, Counter()
    for size, count, bin_id in bin_packing.fill_evenly(
        list(Counter(sizes).items()), n_bins
    ):
        loads[bin_id] += size * count
        placed_counts[size] += count
    assert placed_counts == Counter(sizes) and max(loads) - min(loads) <= max(
        sizes, default=0
    )


@pytest.mark.parametrize("n_groups", [3, 17, 33, 100])
@pytest.mark.parametrize("size", [1, 4097])
def test_bin_counts_differ_by_at_most_one_for_equal_size_groups(n_groups, size):
    counts = [0] * 16
    for _, count, bin_id in bin_packing.fill_evenly([(size, n_groups)], 16):
        counts[bin_id] += count
    assert set(counts) == {n_groups // 16, n_groups // 16 + 1}


def test_sizes_are_exact_unless_size_bits_is_set(table):
    df = table(ROWS_SCHEMA, (1, 4097, "a", None, None), (2, 4097, "b", None, None))
    assert {row.shard for row in assign(df, capacity=8194).collect()} == {0}
    assert {row.shard for row in assign(df, capacity=8194, size_bits=12).collect()} == {
        0,
        1,
    }


def test_query_populates_every_shard_with_few_groups_and_null_texts(
    spark, table, tmp_path
):
    docs = [(-2, None), (-1, ""), *enumerate("abcdefghijklmnopqrstuvwxyzABCDEF")]
    table("doc_id long, text string", *docs).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    null_row, empty_row, *_ = rows = sorted(
        queries.document_shards(spark, str(tmp_path)).collect()
    )
    assert (null_row.size, null_row.text_crc32, null_row.shard) == (
        1,
        0,
        empty_row.shard,
    )
    assert sorted(
        sum(row.size for row in rows if row.shard == shard) for shard in range(16)
    ) == [4] * 15 + [6]


def test_skewed_group_is_isolated_and_other_shards_stay_balanced(table, uncoalesced):
    rows = [(None, 900_000, None, "old", 0)] * 150 + [(0, None, "unsized", "old", 0)]
    rows += [
        (row_id, 10_000 + row_id % 7 * 5001, str(row_id), "old", 0)
        for row_id in range(300)
    ]
    assigned = assign(table(ROWS_SCHEMA, *rows), n_shards=5).collect()
    assert len(assigned) == len(rows)
    assert_contiguous_slots(assigned)
    assert all((row.shard == 0) == (row.group is None) for row in assigned)
    loads = [
        sum(row.size or 0 for row in assigned if row.shard == shard)
        for shard in range(1, 5)
    ]
    assert max(loads) < 1.02 * min(loads)


def test_assigns_and_writes_fixed_capacity_shards(spark, table, tmp_path):
    rows = [
        (row_id, size, str(row_id), None, None)
        for row_id, size in enumerate([2, 3, 4, 6, 7, 8, 25])
    ]
    sharding.write_shards(
        assign(table(ROWS_SCHEMA, *rows), capacity=10), str(tmp_path / "shards")
    )
    written = (
        spark.read.parquet(str(tmp_path / "shards")).select("size", "shard").collect()
    )
    assert dict(written) == {25: 0, 8: 1, 2: 1, 7: 2, 3: 2, 6: 3, 4: 3}


def test_empty_table_and_invalid_limits(table):
    assert assign(table(ROWS_SCHEMA), n_shards=3).collect() == []
    for kwargs in ({}, {"n_shards": 0}, {"n_shards": 2, "capacity": 2}):
        with pytest.raises(ValueError):
            assign(table(ROWS_SCHEMA), **kwargs)


def test_query_balances_bytes_and_colocates_duplicate_texts(spark, medium_study):
    texts = dict(
        read_table(spark, medium_study, "documents").select("doc_id", "text").collect()
    )
    rows = queries.document_shards(spark, medium_study).collect()
    expected = {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
    assert_contiguous_slots(rows)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    loads = [sum(row.size for row in rows if row.shard == shard) for shard in range(16)]
    assert max(loads) < 1.01 * min(loads)
