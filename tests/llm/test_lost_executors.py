"""Tests that text operators return the same results when shuffle output is lost and recomputed."""

import pytest
from pyspark.sql import functions as F

from cytolake.llm import (
    jaccard,
    manifest,
    packing,
    queries,
    repeats,
    resampling,
    sharding,
)
from cytolake.runtime import materialize
from tests.failures import losing_shuffles
from tests.llm import brute_force
from tests.llm.made_up import DOCS_SCHEMA, replace_random_words, prose

pytestmark = pytest.mark.usefixtures("uncoalesced")

TEXTS = {
    seed: replace_random_words(prose(seed % 25, 120), seed, seed % 2)
    for seed in range(60)
}


@pytest.fixture
def docs(table):
    return materialize(table(DOCS_SCHEMA, *TEXTS.items()))


def test_substring_deduplication_tolerates_shuffle_loss(spark, docs):
    with losing_shuffles(spark):
        deduplicated = materialize(repeats.remove_repeats(docs)).collect()
    spans = sorted(
        (row.doc_id, list(map(tuple, row.removed_spans))) for row in deduplicated
    )
    assert spans == sorted(brute_force.removed_spans(TEXTS, 100).items())


def test_similarity_components_tolerate_shuffle_loss(spark, docs):
    with losing_shuffles(spark):
        components = jaccard.find_similarity_components(docs).collect()
    assert sorted((row[0], row[1:]) for row in components) == sorted(
        brute_force.jaccard_components(TEXTS).items()
    )


def test_sharding_and_sequence_packing_tolerate_shuffle_loss(spark, docs):
    def shard_and_pack():
        shards_df = sharding.assign_shards(
            docs, F.length("text"), F.col("text"), F.col("doc_id"), n_shards=4
        )
        chunks_df = packing.pack_documents(
            docs, queries.PACKING_TOKENIZER, end_id=1, max_tokens=48, n_open=3
        )
        return sorted(shards_df.collect()), sorted(
            materialize(packing.assemble_sequences(chunks_df, 0, 48)).collect()
        )

    expected = shard_and_pack()
    with losing_shuffles(spark):
        assert shard_and_pack() == expected


def test_importance_ranks_and_merkle_proofs_tolerate_shuffle_loss(spark, docs):
    leaves_df = docs.select(
        F.expr("string(doc_id % 3) AS source"),
        "doc_id",
        manifest.leaf_digest("text").alias("leaf"),
    )
    with losing_shuffles(spark):
        ranks = resampling.rank_by_importance(
            docs, docs.filter("doc_id = 0"), 50
        ).collect()
        proofs = (
            materialize(manifest.inclusion_proofs(manifest.build_manifest(leaves_df)))
            .drop("leaf_index")
            .collect()
        )
    assert sorted(ranks) == brute_force.importance_ranks(
        list(TEXTS.items()), [TEXTS[0]], 50, 20, 0, 2, 10_000
    )
    assert sorted(proofs) == brute_force.merkle_proofs(leaves_df.collect(), 16)
