import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cytolake.llm import queries, resampling
from cytolake.llm.frames import read_table
from cytolake.llm.prefix_crc import PrefixCrcs, CrcShiftTables
from tests.llm import brute_force
from tests.llm.made_up import DOCS_SCHEMA, prose


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 1000, 200_000])
def test_substring_crc_from_prefix_crcs_matches_zlib(size):
    rng = np.random.default_rng(size)
    data = rng.bytes(size)
    starts, ends = np.sort(
        np.column_stack([rng.integers(size + 1, size=(2, 300)), [0, size]]), axis=0
    )
    crcs = PrefixCrcs(np.frombuffer(data, np.uint8), CrcShiftTables())
    substring_crcs = crcs.between(
        crcs.prefixes(starts), crcs.prefixes(ends), ends - starts
    )
    assert substring_crcs.tolist() == [
        zlib.crc32(data[start:end]) for start, end in zip(starts, ends)
    ]


def test_bucket_log_ratios_match_hand_computed_values():
    # Smoothed probabilities are 1/2, 1/4, 1/4 in the corpus and 1/4, 1/2, 1/4 in the target, and ln 2 = 0.6931.
    assert resampling.bucket_log_ratios(
        np.array([3, 1, 1]), np.array([0, 1, 0])
    ).tolist() == [-694, 693, 0]


@pytest.mark.parametrize("percent", [0, 40, 100])
def test_ranking_matches_brute_force_on_edge_cases(table, uncoalesced, percent):
    texts = [
        None,
        "",
        "?! \t",
        "one",
        "ends in a word",
        "Starts WITH one,,, É_é 7up ",
        "x" * 70_000 + " y z",
    ]
    docs = [
        *enumerate(texts),
        *[(doc_id, prose(doc_id, 3 + doc_id % 9)) for doc_id in range(-40, 0)],
    ]
    docs += [
        (50, prose(1, 150_000)),
        *[(51, prose(2, 9))] * 30,
        (51, prose(3, 9)),
        *[(None, prose(4, 9))] * 2,
    ]
    target = [None, "", prose(2, 9), "starts with ONE"]
    docs_df = table(
        f"{DOCS_SCHEMA}, score string, rank int, id int",
        *[(*doc, "old", 0, 0) for doc in docs],
    ).repartition(3)
    features = resampling.HashedFeatures(max_words=3, n_buckets=97)
    ranks = resampling.rank_by_importance(
        docs_df, table("text string", *zip(target)), percent, 3, 5, features
    )
    expected = brute_force.importance_ranks(docs, target, percent, 3, 5, 3, 97)
    assert Counter(map(tuple, ranks.collect())) == Counter(expected)


def test_ties_break_by_smallest_id_and_sampled_rows_preserve_columns(
    table, monkeypatch
):
    monkeypatch.setattr(resampling, "_gumbel_noise", lambda *_: F.lit(0))
    docs = table(
        f"{DOCS_SCHEMA}, rank string",
        *[(doc_id, "a b", "own") for doc_id in (9, 3, None, 7, 1, 5)],
        (0, "a", "own"),
    )
    ranks = resampling.rank_by_importance(docs, docs, percent=60, min_words=2)
    assert dict(ranks.dropna(subset="rank").select("rank", "doc_id").collect()) == {
        1: None,
        2: 1,
        3: 3,
    }
    sampled = resampling.select_sampled_documents(docs, ranks).collect()
    assert set(map(tuple, sampled)) == {
        (doc_id, "a b", "own") for doc_id in (None, 1, 3)
    }


def test_sampling_favors_target_distribution(table):
    docs = [
        (doc_id, prose(doc_id, 40).replace("a", "q" if doc_id % 4 else "a"))
        for doc_id in range(400)
    ]
    target = table(
        "text string", (" ".join(prose(seed, 40) for seed in range(1000, 1500)),)
    )
    sampled = (
        resampling.rank_by_importance(table(DOCS_SCHEMA, *docs), target, percent=25)
        .dropna()
        .collect()
    )
    assert len(sampled) == 100 and sum(row.doc_id % 4 == 0 for row in sampled) > 33


def test_empty_tables_and_invalid_arguments(table):
    docs = [(1, prose(1, 30)), (2, prose(2, 30))]
    assert (
        resampling.rank_by_importance(
            table(DOCS_SCHEMA), table(DOCS_SCHEMA, *docs), 50
        ).collect()
        == []
    )
    ranks = resampling.rank_by_importance(
        table(DOCS_SCHEMA, *docs), table(DOCS_SCHEMA), 50
    ).collect()
    assert sorted(ranks) == brute_force.importance_ranks(docs, [], 50, 20, 0, 2, 10_000)
    with pytest.raises(ValueError):
        resampling.rank_by_importance(table(DOCS_SCHEMA), table(DOCS_SCHEMA), 101)
    with pytest.raises(ValueError):
        resampling.HashedFeatures(n_buckets=0)


def test_query_matches_brute_force(spark, medium_study):
    docs = (
        read_table(spark, medium_study, "documents").select("doc_id", "text").collect()
    )
    target = [
        row.text for row in read_table(spark, medium_study, "benchmark").collect()
    ]
    expected = [
        (row[0], *row[2:])
        for row in brute_force.importance_ranks(docs, target, 25, 20, 7, 2, 10_000)
    ]
    result = queries.benchmark_like_draw(spark, medium_study)
    assert result.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_features", "weight", "score", "rank")
    ]
    assert sorted(result.collect()) == sorted(expected)
