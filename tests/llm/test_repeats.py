import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cytolake.llm import bwt, queries, repeats
from cytolake.llm.frames import read_table
from tests.llm import brute_force
from tests.llm.made_up import DOCS_SCHEMA, replace_random_words, prose

strings = st.lists(st.sampled_from(b"\0ab\xff"), max_size=14).map(bytes)


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.lists(strings, min_size=1, max_size=4), min_size=1, max_size=4),
    st.integers(1, 16),
)
def test_bwt_merge_returns_suffix_order_and_lcp_array(groups, depth):
    texts = [text for group in groups for text in group]
    merged = bwt.merge(
        bwt.transform(texts, np.array([len(group) for group in groups])), depth
    )
    suffix_positions = list(zip(merged.string.tolist(), merged.position.tolist()))
    assert sorted(suffix_positions) == [
        (i, start) for i, text in enumerate(texts) for start in range(len(text) + 1)
    ]
    prefixes = [texts[i][start : start + depth] for i, start in suffix_positions]
    assert prefixes == sorted(prefixes)
    assert merged.common_prefix[1:].tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]


def test_bwt_matches_known_example():
    (shard,) = bwt.transform([b"banana"], np.array([1]))
    assert (shard.preceding, shard.heads.tolist()) == (b"annb\0aa", [4])


def assert_matches_brute_force(table, texts, min_bytes):
    rows = repeats.remove_repeats(
        table(DOCS_SCHEMA, *texts.items()).repartition(3), min_bytes
    ).collect()
    expected = brute_force.removed_spans(texts, min_bytes)
    assert {row.doc_id: list(map(tuple, row.removed_spans)) for row in rows} == expected
    for row in rows:
        assert row.kept_bytes == brute_force.without(
            texts[row.doc_id], expected[row.doc_id]
        )
        assert (
            row.n_bytes
            == len((texts[row.doc_id] or "").encode())
            == row.n_removed + len(row.kept_bytes)
        )


def test_handles_duplicates_repeated_passages_and_periodic_or_long_texts(table):
    passage = prose(1, 40)
    long_text = prose(2, 25_000)
    min_length_passage = "".join(f"{i:03}," for i in range(25))
    texts = {
        -5: None,
        0: "",
        1: passage[:60],
        2: passage[60:],
        3: f"{prose(3, 30)} {passage} {prose(4, 30)} {passage}",
        4: "ab" * 3000,
        5: long_text,
        6: replace_random_words(long_text, 5, 300),
        7: f"<{min_length_passage}>",
        8: f"({min_length_passage})",
        9: f"[{min_length_passage[:99]}]",
        1 << 62: long_text,
    }
    assert_matches_brute_force(table, texts, 100)


def test_hot_anchors_and_batched_merges_do_not_change_results(table, monkeypatch):
    limits = {
        "HOT_ANCHOR_SAMPLE": 0.5,
        "HOT_ANCHOR_COUNT": 20,
        "MAX_HOT_ANCHORS": 12,
        "MAX_MERGED_SUFFIXES": 500,
    }
    for name, value in {
        **limits,
        "STRETCH_BYTES": 128,
        "STRING_WINDOWS": 32,
        "BUCKET_SUFFIXES": 1024,
    }.items():
        monkeypatch.setattr(repeats, name, value)
    monkeypatch.setattr("cytolake.runtime.MAX_BROADCAST_BYTES", 0)
    passage = prose(0, 25)
    text_factories = [
        lambda _: passage,
        lambda seed: f"{prose(seed, 5)} {passage} {prose(-seed, 3)}",
        lambda seed: "a" * seed,
    ]
    assert_matches_brute_force(
        table, {doc_id: text_factories[doc_id % 3](doc_id) for doc_id in range(150)}, 24
    )


def test_handles_edge_cases_and_column_name_conflicts(table):
    rows = [
        (1, "abcdé", 0, "x"),
        (1, "abcdé", 0, "x"),
        (2, "abcdè!", 0, "y"),
        (2, "", 0, "z"),
    ]
    rows += [(None, "abcdé", 0, None), (3, None, 0, None)]
    docs = table("doc_id long, text string, N_Bytes int, id string", *rows)
    result = repeats.remove_repeats(docs, 5).select(
        "doc_id", "text", "n_bytes", "kept_bytes", "id"
    )
    assert list(map(tuple, result.sort("doc_id").collect())) == [
        (None, "abcdé", 6, "abcdé".encode(), None),
        (1, "abcdé", 6, "abcdé".encode(), "x"),
        (2, "!", 7, b"\xa8!", "y"),
        (3, None, 0, b"", None),
    ]


def test_empty_table_and_invalid_min_length(table):
    assert repeats.remove_repeats(table(DOCS_SCHEMA)).collect() == []
    with pytest.raises(ValueError):
        repeats.remove_repeats(table(DOCS_SCHEMA), 0)


def test_query_matches_brute_force(spark, medium_study):
    texts = dict(
        read_table(spark, medium_study, "documents").select("doc_id", "text").collect()
    )
    expected = {
        doc_id: (
            len(spans),
            hashlib.sha256(brute_force.without(texts[doc_id], spans)).hexdigest(),
        )
        for doc_id, spans in brute_force.removed_spans(texts, 100).items()
    }
    result = queries.repeated_bytes(spark, medium_study)
    assert result.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert {
        row.doc_id: (row.n_spans, row.kept_sha256) for row in result.collect()
    } == expected
