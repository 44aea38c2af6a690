import itertools
import zlib

import numpy as np
import pytest

from cytolake.llm import byte_cnn, quality, queries
from cytolake.llm.frames import read_table
from cytolake.llm.texts import Texts
from tests.llm.made_up import DOCS_SCHEMA, prose

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed, n_words):
    """Generate synthetic low-quality text."""
    return prose(seed, n_words).upper().replace(" ", "!! ")


def train_briefly(texts, labels):
    return byte_cnn.train(itertools.cycle(zip(texts, labels)), 3, seed=0)


def test_predictions_match_naive_forward_pass():
    texts = [prose(1, 120).encode(), junk(2, 20).encode(), b"", b"x" * 256, b"y" * 257]
    network = byte_cnn.Network(
        *(param.astype(float) for param in train_briefly(texts, [1, 0, 1, 0, 1]))
    )
    expected = []
    for text in texts:
        symbols, chunk_features = (
            list(text) + [byte_cnn.PADDING] * (256 - len(text)),
            [],
        )
        for start in [*range(0, len(symbols) - 256, 249), len(symbols) - 256]:
            windows = [
                network.embedding[symbols[offset : offset + 8]].ravel()
                for offset in range(start, start + 249)
            ]
            pooled = np.array(
                [
                    max(weights @ window for window in windows)
                    for weights in network.filters
                ]
            )
            chunk_features.append(
                np.maximum(
                    (pooled - pooled.mean()) @ network.hidden + network.hidden_bias, 0
                )
            )
        expected.append(
            1
            / (
                1
                + np.exp(
                    -np.mean(chunk_features, axis=0) @ network.output
                    - network.output_bias[0]
                )
            )
        )
    assert byte_cnn.predict(
        network, *byte_cnn.chunk_texts(Texts.of(texts))
    ) == pytest.approx(expected, rel=1e-12)


def test_training_uses_each_sampled_row_equally_often(table, monkeypatch):
    def fake_train(examples, n_steps, seed):
        """Count occurrences of each numeric text and return the counts in the embedding matrix."""
        seen = [
            int(text)
            for text, _ in itertools.islice(examples, n_steps * byte_cnn.BATCH_TEXTS)
        ]
        network = byte_cnn.init_network(np.random.default_rng(seed))
        network.embedding.flat = np.bincount(seen, minlength=network.embedding.size)
        return network

    monkeypatch.setattr(byte_cnn, "train", fake_train)
    docs = table(DOCS_SCHEMA, *enumerate(map(str, range(900))))
    labels = table(LABELS_SCHEMA, *enumerate([1] * 900))
    counts = (
        quality.fit_quality_model(docs, labels, max_examples=700, n_steps=25)
        .embedding.ravel()
        .tolist()
    )
    assert (counts.count(2), sum(counts)) == (700, 1400)


@pytest.mark.parametrize("size", [0, 7, 256, 257, 505, 506, 3000])
def test_chunks_cover_every_filter_position(size):
    text = np.random.default_rng(size).bytes(size)
    chunks, counts = byte_cnn.chunk_texts(Texts.of([text, b"next"]))
    text_chunks = [
        bytes(chunk[chunk != byte_cnn.PADDING].tolist())
        for chunk in chunks[: counts[0]]
    ]
    assert text_chunks and all(chunk in text for chunk in text_chunks)
    assert all(
        any(
            text[start : start + byte_cnn.FILTER_BYTES] in chunk
            for chunk in text_chunks
        )
        for start in range(size)
    )


def test_gradients_match_finite_differences():
    texts = [prose(1, 90).encode(), junk(2, 20).encode(), b""]
    chunks, counts = byte_cnn.chunk_texts(Texts.of(texts))
    labels = np.array([1.0, 0.0, 1.0])
    rng = np.random.default_rng(0)
    network = byte_cnn.Network(
        *(param.astype(float) for param in train_briefly(texts, labels))
    )

    def compute_loss(name, delta):
        probability = byte_cnn.predict(
            network._replace(**{name: getattr(network, name) + delta}), chunks, counts
        )
        return -np.mean(np.log(np.where(labels, probability, 1 - probability)))

    for name, gradient in (
        byte_cnn.compute_gradients(network, chunks, counts, labels)._asdict().items()
    ):
        step = 1e-7 * rng.normal(size=gradient.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-4, abs=0)


def test_scoring_handles_edge_cases_and_uses_full_text(table):
    examples = [(seed, (junk, prose)[seed % 2](seed, 60)) for seed in range(40)]
    labels = table(
        LABELS_SCHEMA,
        *[(seed, seed % 2) for seed in range(50)],
        (1, 1),
        (2, None),
        (None, 0),
    )
    model = quality.fit_quality_model(
        table(DOCS_SCHEMA, *examples, examples[0], (None, "x")), labels, 30, n_steps=60
    )
    texts = [
        None,
        "",
        prose(99, 80),
        prose(99, 80),
        f"{prose(99, 2000)} {junk(98, 100_000)}",
    ]
    docs = table(
        "doc_id long, text string, score string",
        *[(None, text, "old") for text in texts],
    )
    null_score, empty_score, clean_score, duplicate_score, corrupted_score = (
        row.score for row in quality.score_quality(docs, model).collect()
    )
    assert 0 <= null_score <= 1 and null_score == pytest.approx(empty_score)
    assert (
        clean_score == pytest.approx(duplicate_score)
        and clean_score > 0.9
        and corrupted_score < 0.1
    )


def test_model_detects_localized_corruption_in_long_texts(table):
    def make_text(seed, is_clean):
        """Generate a long synthetic text, corrupting only its prefix when `is_clean` is false."""
        body = prose(seed, 1000).encode("ascii", "ignore").decode()[:4200]
        return body if is_clean else "#!" * 120 + body[240:]

    docs = table(
        DOCS_SCHEMA,
        *[(doc_id, make_text(doc_id // 2, doc_id % 2)) for doc_id in range(20)],
    )
    labels = table(LABELS_SCHEMA, *[(doc_id, doc_id % 2) for doc_id in range(20)])
    model = quality.fit_quality_model(docs, labels, n_steps=60)
    held_out = Texts.of(
        [make_text(99, is_clean).encode() for is_clean in (False, True)]
    )
    corrupted_score, clean_score = byte_cnn.predict(
        model, *byte_cnn.chunk_texts(held_out)
    )
    assert corrupted_score < 0.1 and clean_score > 0.9


def test_training_in_micro_batches_produces_same_model(monkeypatch):
    texts = [prose(1, 300).encode(), junk(2, 40).encode(), b"short"]
    chunks, counts = byte_cnn.chunk_texts(Texts.of(texts))
    labels = np.array([1.0, 0.0, 1.0])
    default_scores = byte_cnn.predict(train_briefly(texts, labels), chunks, counts)
    monkeypatch.setattr(byte_cnn, "CHUNKS_PER_PASS", 3)
    micro_batch_scores = byte_cnn.predict(train_briefly(texts, labels), chunks, counts)
    assert micro_batch_scores == pytest.approx(default_scores, abs=1e-4)


def test_held_out_labels_are_excluded_from_training(table):
    held_out = [
        doc_id for doc_id in range(60) if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    docs = table(DOCS_SCHEMA, *[(doc_id, prose(doc_id, 20)) for doc_id in range(60)])
    scored = queries.quality_scores(
        docs, table(LABELS_SCHEMA, *[(doc_id, 0) for doc_id in held_out])
    )
    assert {row.score for row in scored.collect()} == {0.5}


def test_empty_tables(table):
    assert (
        queries.quality_scores(table(DOCS_SCHEMA), table(LABELS_SCHEMA)).collect() == []
    )


def test_query_is_accurate_on_held_out_documents(spark, medium_study):
    labels = dict(
        read_table(spark, medium_study, "labels").select("doc_id", "quality").collect()
    )
    rows = queries.document_quality(spark, medium_study).collect()
    assert len(rows) == read_table(spark, medium_study, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in labels
            ]
        )
        > 0.95
    )
