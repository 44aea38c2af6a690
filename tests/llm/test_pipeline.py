import os
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from cytolake.llm.queries import PACKING_TOKENIZER
from cytolake.runtime import materialize
from tests.llm.made_up import replace_random_words, prose

DOCUMENTS_SCHEMA = "doc_id long, text string, n_chars long, score string, contaminated string, n_removed string"


def write_tables(table, data_dir, texts, labels, benchmark_items):
    rows = [(doc_id, text, len(text or ""), "a", "b", "c") for doc_id, text in texts]
    table(DOCUMENTS_SCHEMA, *rows).write.parquet(f"{data_dir}/documents.parquet")
    table("doc_id long, quality int", *labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table("item_id long, text string", *benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_transforms_documents_and_preserves_schema(spark, table, tmp_path):
    passage = prose(500, 60)
    benchmark_text = prose(501, 12)
    clean = {doc_id: prose(doc_id, 120) for doc_id in range(30)}
    # Synthetic low-quality documents.
    low_quality = {
        doc_id: prose(doc_id, 120).upper().replace(" ", "!! ")
        for doc_id in range(30, 45)
    }
    injected = {50: clean[1], 51: replace_random_words(clean[2], 0, 1)}
    injected |= {52: f"{prose(52, 99)}<{passage}", 53: f"{prose(53, 99)}>{passage}"}
    injected |= {
        54: f"{prose(54, 99)} {benchmark_text}",
        55: None,
        56: "",
        None: prose(57, 120),
        58: prose(58, 20_000),
    }
    labels = [
        (doc_id, int(doc_id not in low_quality))
        for doc_id in [*clean, *low_quality, 55, 56]
    ]
    write_tables(
        table,
        tmp_path,
        [*(clean | low_quality | injected).items(), (3, clean[3])],
        labels,
        [(1, benchmark_text)],
    )

    docs, expected = (
        spark.read.parquet(f"{tmp_path}/documents.parquet"),
        clean | low_quality | injected,
    )
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [low_quality, [50, 51], [], [54]]
    ):
        result = materialize(stage(spark, docs, str(tmp_path)))
        assert result.dtypes == docs.dtypes
        docs, expected = result, {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        }
        if name == "repeated_passages":
            expected[53] = expected[53].removesuffix(passage)
        assert {row.doc_id: row.text for row in docs.collect()} == expected
    assert docs.count() == len(expected)
    assert (
        docs.filter(
            "n_chars != length(text) OR concat(score, contaminated, n_removed) != 'abc'"
        ).count()
        == 0
    )

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER)
    )
    token_ids = defaultdict(list)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    assert token_ids == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in expected.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == sequence_lengths[piece.sequence_id] <= 2048 - piece.length
        )
        sequence_lengths[piece.sequence_id] += piece.length


def test_empty_corpus_produces_no_sequences(spark, table, tmp_path):
    write_tables(table, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
