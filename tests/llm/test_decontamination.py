import duckdb
import numpy as np
import pytest

from cytolake.llm import decontamination, queries, wu_manber
from tests.llm import brute_force
from tests.llm.made_up import DOCS_SCHEMA, prose, words

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("length", [1, 2, 3, 6, 10])
def test_search_finds_every_occurrence(length):
    rng = np.random.default_rng(length)
    text = rng.integers(-1, 2, 3000)
    bounds = np.array([0, 0, 4, 1000, 3000])
    patterns = np.unique(
        [text[start : start + length] for start in range(0, 1100, 7)], axis=0
    )
    pattern_ids = {
        tuple(pattern): pattern_id for pattern_id, pattern in enumerate(patterns)
    }
    starts = [
        i
        for doc_start, doc_end in zip(bounds, bounds[1:])
        for i in range(doc_start, doc_end - length + 1)
    ]
    expected = [
        (i, pattern_ids[ngram])
        for i in starts
        if (ngram := tuple(text[i : i + length])) in pattern_ids
    ]
    assert (
        sorted(
            zip(*wu_manber.search(wu_manber.compile_patterns(patterns), text, bounds))
        )
        == expected
    )


def test_shifts_skip_most_positions():
    rng = np.random.default_rng(0)
    patterns = wu_manber.compile_patterns(rng.integers(1000, size=(500, 10)))
    assert (
        len(
            wu_manber.find_candidate_ends(
                patterns, rng.integers(1000, size=100_000), np.array([0, 100_000])
            )
        )
        < 500
    )


@pytest.mark.parametrize("pass_bytes", [decontamination.MAX_PASS_BYTES, 250])
def test_edge_cases_match_brute_force_in_single_and_multiple_passes(
    table, monkeypatch, pass_bytes
):
    monkeypatch.setattr(decontamination, "MAX_PASS_BYTES", pass_bytes)
    tokens = words(1, 30)
    items = [
        (9, " ".join(tokens)),
        (10, " ".join(tokens[15:])),
        (10, "Short, item!"),
        (10, "Short, item!"),
        (3, None),
    ]
    items += [(4, "?!"), (None, "nameless"), (5, prose(2, 12))]
    texts = [
        None,
        "",
        "short",
        "item",
        "a SHORT_item b",
        "nameless",
        " ".join(tokens[:9]),
        "-".join(tokens[18:28]),
    ]
    texts += [
        f"{prose(3, 100_000)} {' '.join(tokens)}",
        " ".join(tokens * 2),
        " ".join(tokens * 2),
    ]
    docs_df = table(
        f"{DOCS_SCHEMA}, n_words string, contaminated int",
        *[(None, text, "x", 7) for text in texts],
    )
    rows = decontamination.find_contamination(
        docs_df, table(ITEMS_SCHEMA, *items)
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            row.n_words,
            row.hit_offsets,
            row.item_ids,
        ) == brute_force.benchmark_hits(row.text, items, 10)
        assert row.contaminated is bool(row.hit_offsets)


def test_empty_tables(table):
    assert (
        decontamination.find_contamination(
            table(DOCS_SCHEMA), table(ITEMS_SCHEMA, (1, "a"))
        ).collect()
        == []
    )
    (row,) = decontamination.find_contamination(
        table(DOCS_SCHEMA, (1, "a b")), table(ITEMS_SCHEMA)
    ).collect()
    assert (row.n_words, row.contaminated) == (2, False)


def test_query_matches_duckdb(spark, medium_study):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{medium_study}/{name}.parquet").create_view(name)
        expected = sorted(connection.sql(queries.BENCHMARK_HITS_SQL).fetchall())
    assert any(row[-1] for row in expected)
    assert (
        sorted(map(tuple, queries.benchmark_hits(spark, medium_study).collect()))
        == expected
    )
