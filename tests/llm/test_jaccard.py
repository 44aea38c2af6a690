import random
from collections import Counter

import pytest

from cytolake.llm import fragment_join, jaccard, queries
from cytolake.llm.components import connected_components
from cytolake.llm.frames import read_table
from cytolake.runtime import materialize
from tests.llm import brute_force
from tests.llm.made_up import (
    DOCS_SCHEMA,
    replace_random_words,
    prose,
    make_templated_page,
)


def collect_components(result_df):
    return {
        doc_id: (n_shingles, component_id)
        for doc_id, n_shingles, component_id in result_df.collect()
    }


def test_components_handle_threshold_boundaries_chains_groups_and_short_texts(table):
    tokens = [f"w{i}" for i in range(400)]
    template = prose(1, 120)
    long_text = prose(2, 30_000)
    texts = {
        0: None,
        1: "",
        2: " \t\n",
        3: "Two words",
        4: "two\fWORDS ",
        5: "two words more",
        6: "É",
        7: "é",
    }
    # An overlap of 40 out of 50 shingles is exactly at the threshold; 31 out of 40 is below it.
    texts |= {
        10: " ".join(tokens[:54]),
        11: " ".join(tokens[:44]),
        12: " ".join(tokens[:35]),
    }
    texts |= {29 - i: " ".join(tokens[100 + 10 * i : 204 + 10 * i]) for i in range(8)}
    texts |= {100 + seed: replace_random_words(template, seed, 1) for seed in range(60)}
    texts |= {200 + i: template for i in range(40)} | {
        300: long_text,
        301: replace_random_words(long_text, 3, 100),
    }
    expected = brute_force.jaccard_components(texts)
    assert (expected[11], expected[12], expected[29]) == ((40, 10), (31, 12), (100, 22))
    assert (
        collect_components(
            jaccard.find_similarity_components(
                table(DOCS_SCHEMA, *texts.items()).repartition(3)
            )
        )
        == expected
    )


def test_components_match_brute_force_when_most_probes_fail(table, monkeypatch):
    monkeypatch.setattr("cytolake.runtime.MAX_BROADCAST_BYTES", 0)
    texts = {
        seed: replace_random_words(prose(0, 40), seed, 3 + seed % 4)
        for seed in range(1, 90)
    }
    expected = brute_force.jaccard_components(texts, 2, 66)
    assert 20 < len({component_id for _, component_id in expected.values()}) < 85
    config = jaccard.SimilarityConfig(n_words=2, percent=66, n_fragments=3)
    assert (
        collect_components(
            jaccard.find_similarity_components(
                table(DOCS_SCHEMA, *texts.items()), config
            )
        )
        == expected
    )


def test_graph_contains_each_edge_once_when_frequent_ngrams_are_split_into_blocks(
    table, monkeypatch
):
    for name, limit in {
        "BLOCK_DOCUMENTS": 4,
        "LANE_POSTINGS": 8,
        "GRAMS_PER_PRODUCT": 5,
    }.items():
        monkeypatch.setattr(fragment_join, name, limit)
    texts = {
        seed: replace_random_words(prose(0, 40), seed, 1 + seed % 5)
        for seed in range(1, 70)
    }
    texts |= {
        100: texts[5],
        101: texts[5].replace(" ", "\n"),
        102: None,
        103: "",
        104: prose(9, 3000),
    }
    docs_df = table(
        "doc_id long, text string, original_id int",
        *[(*row, 0) for row in [*texts.items()] * 2],
    )
    null_id_df = table("doc_id long, text string, original_id int", (None, texts[5], 0))
    graph = jaccard.build_similarity_graph(
        docs_df.union(null_id_df),
        jaccard.SimilarityConfig(n_words=2, percent=66, n_fragments=3),
    )

    edges = brute_force.jaccard_links(texts, 2, 66)
    original_ids = {100: 5, 101: 5}
    assert 200 < len(edges) < 2000
    assert sorted(map(tuple, graph.links.collect())) == [
        edge for edge in edges if edge[1] not in original_ids
    ]
    degrees = Counter(doc_id for edge in edges for doc_id in edge[:2])
    expected = Counter(
        (doc_id, original_ids.get(doc_id, doc_id), degrees[doc_id])
        for doc_id in [*texts, None]
    )
    assert (
        Counter(map(tuple, jaccard.count_links(graph).drop("n_shingles").collect()))
        == expected
    )


def test_templated_page_pairs_are_not_double_counted(table, monkeypatch):
    original_partial_overlaps = fragment_join.partial_overlaps
    pairs_by_pass = []

    def record_partial_overlaps(*args):
        overlaps_df = materialize(original_partial_overlaps(*args))
        pairs_by_pass.append(
            Counter(map(tuple, overlaps_df.select("first", "second").collect()))
        )
        return overlaps_df

    monkeypatch.setattr(fragment_join, "partial_overlaps", record_partial_overlaps)
    monkeypatch.setattr(fragment_join, "BLOCK_DOCUMENTS", 16)
    texts = {seed: make_templated_page(seed) for seed in range(120)}
    expected = brute_force.jaccard_components(texts)
    assert 20 < len({component_id for _, component_id in expected.values()}) < 120
    assert (
        collect_components(
            jaccard.find_similarity_components(table(DOCS_SCHEMA, *texts.items()))
        )
        == expected
    )
    assert len(pairs_by_pass) > 1 and sum(map(len, pairs_by_pass)) == len(
        set().union(*pairs_by_pass)
    )
    assert (
        max(sum(pairs_by_pass, Counter()).values())
        == jaccard.SimilarityConfig.n_fragments
    )


def test_deduplication_keeps_one_document_per_component_with_edge_case_rows(table):
    rows = [
        (1, "a b", 1),
        (1, "a b", 1),
        (2, "a b", 2),
        (3, "a b", 3),
        (3, "other", 4),
        (None, "a b", 5),
        (4, None, 6),
    ]
    deduplicated_df = jaccard.drop_near_duplicates(
        table("doc_id long, text string, component_id int", *rows)
    )
    assert sorted(row.component_id for row in deduplicated_df.collect()) == [1, 4, 5, 6]


def test_empty_table_and_invalid_config(table):
    assert jaccard.find_similarity_components(table(DOCS_SCHEMA)).collect() == []
    assert (
        jaccard.count_links(
            jaccard.build_similarity_graph(table(DOCS_SCHEMA))
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        jaccard.SimilarityConfig(percent=0)


def test_connected_components_of_random_path_and_star_graphs(table):
    path = random.Random(0).sample(range(24), 24)
    edges_df = table(
        "a long, b long",
        *zip(path, path[1:]),
        *[(150, leaf) for leaf in range(100, 200)],
        (300, 300),
    )
    expected = dict.fromkeys(range(1, 24), 0) | dict.fromkeys(range(101, 200), 100)
    assert dict(connected_components(edges_df).collect()) == expected


def test_query_matches_brute_force(spark, medium_study):
    texts = dict(
        read_table(spark, medium_study, "documents").select("doc_id", "text").collect()
    )
    result_df = queries.near_duplicate_classes(spark, medium_study)
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("n_shingles", "bigint"),
        ("component_id", "bigint"),
    ]
    assert collect_components(result_df) == brute_force.jaccard_components(texts)
