import numpy as np

from cytolake.llm import frames, jaccard, repeats
from cytolake.llm.texts import mix64
from tests.llm import brute_force
from tests.llm.made_up import DOCS_SCHEMA, replace_random_words, prose


def test_bundle_count_is_bounded_with_a_million_buckets():
    records = np.arange(frames.BUCKET_RECORDS)
    assert frames.bundle_records(records, mix64(records), 1_000_000).num_rows == 1000


def test_two_stage_shuffle_preserves_results(table, monkeypatch):
    monkeypatch.setattr(frames, "MAX_FAN_OUT", 2)
    texts = {
        seed: replace_random_words(prose(seed % 25, 120), seed, seed % 2)
        for seed in range(40)
    }
    docs_df = table(DOCS_SCHEMA, *texts.items())
    spans = {
        row.doc_id: list(map(tuple, row.removed_spans))
        for row in repeats.remove_repeats(docs_df).collect()
    }
    assert spans == brute_force.removed_spans(texts, 100)
    assert {
        row[0]: row[1:] for row in jaccard.find_similarity_components(docs_df).collect()
    } == brute_force.jaccard_components(texts)
