import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cytolake.llm import packing, pretokens, queries
from cytolake.llm.frames import read_table
from cytolake.llm.texts import Texts
from cytolake.llm.token_counts import count_tokens
from cytolake.llm.vocabularies import JsonVocabulary, SentencePieceVocabulary
from tests.llm.made_up import DOCS_SCHEMA, prose

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
# Fragments that are randomly combined into fuzz test inputs.
EDGE_CASE_FRAGMENTS = [
    *"aAJIZ1 \t\n\r\v\f\x1c\x85\xa0 ᠎​'.<|>éΣİ٣²漢😀̸̌̇\0\U00031350\U00010d50",
    *["  ", "'s", "'S", "'ll", "word", "x" * 40],
    *["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "<|endof", "text|>"],
]


def load_reference_tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def load_reference_sentencepiece():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL)
    )


def encode_texts(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_matches_reference_tokenizer(tokenizer, n_batches):
    rng = random.Random(0)
    encoder = pretokens.Encoder(JsonVocabulary(tokenizer.to_str()))
    batches = [
        [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(9)))
            for _ in range(300)
        ]
        for _ in range(n_batches)
    ]
    for texts in [[""], ["<|endof", "text|>"], *batches]:
        ids, offsets = encoder.encode(Texts.of([text.encode() for text in texts]))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == encode_texts(tokenizer, texts)


@pytest.mark.parametrize(
    "name", [queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def test_encoder_matches_reference_when_cache_overflows(monkeypatch, name):
    for limit, value in {
        "MAX_CACHED_PIECES": 256,
        "MAX_CACHED_IDS": 400,
        "PIECES_PER_LOOKUP": 128,
    }.items():
        monkeypatch.setattr(pretokens, limit, value)
    assert_matches_reference_tokenizer(load_reference_tokenizer(name), 20)


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = load_reference_tokenizer(queries.COUNTING_TOKENIZER)
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    assert_matches_reference_tokenizer(tokenizer, 1)


def test_sentencepiece_encoder_splits_on_words_and_matches_reference():
    rng = random.Random(0)
    processor = load_reference_sentencepiece()
    encoder = pretokens.Encoder(
        SentencePieceVocabulary(processor.serialized_model_proto())
    )
    assert encoder.cut(Texts.of(["one two  é three".encode()]))[0].starts.tolist() == [
        0,
        4,
        12,
    ]
    fragments = [*EDGE_CASE_FRAGMENTS, *" " * 20, "▁", "<s>", "</s>", "<unk>", "<0x41>"]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(10_000)
    ]
    for texts in ([""], ["a"], [" "], ["a", " b", "c ", "d", " ", "e"], fuzz_texts):
        ids, offsets = encoder.encode(Texts.of([text.encode() for text in texts]))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == processor.encode(texts)


def test_counting_and_packing_support_sentencepiece_models(table):
    texts = [None, "", " it's </s>  over\n", prose(1, 5000)]
    docs = table(DOCS_SCHEMA, *enumerate(texts))
    expected = load_reference_sentencepiece().encode([text or "" for text in texts])
    assert [
        row.n_tokens for row in count_tokens(docs, SENTENCEPIECE_MODEL).collect()
    ] == list(map(len, expected))
    pieces = sorted(
        packing.pack_documents(docs, SENTENCEPIECE_MODEL, end_id=2).collect()
    )
    packed = np.frombuffer(b"".join(piece.token_ids for piece in pieces), "<u4")
    assert packed.tolist() == [token for ids in expected for token in [*ids, 2]]


def test_edge_case_token_counts_are_independent_of_broadcast_table(table):
    texts = [
        None,
        "",
        "twice",
        "twice",
        "it's <|endoftext|>  over\n\n",
        "x" * 5000,
        prose(1, 100_000),
    ]
    docs = table(
        "doc_id long, text string, n_tokens string",
        *[(None, text, "old") for text in texts],
    )
    expected = list(
        map(
            len,
            encode_texts(load_reference_tokenizer(queries.COUNTING_TOKENIZER), texts),
        )
    )
    for n_frequent in (0, 50):
        result = count_tokens(docs, queries.COUNTING_TOKENIZER, n_frequent=n_frequent)
        assert [row.n_tokens for row in result.collect()] == expected


def test_count_query_matches_reference_tokenizer(spark, small_study):
    texts = dict(
        read_table(spark, small_study, "documents").select("doc_id", "text").collect()
    )
    counts = map(
        len,
        encode_texts(
            load_reference_tokenizer(queries.COUNTING_TOKENIZER), texts.values()
        ),
    )
    expected = [
        (doc_id, len(text.encode()), n, n > 512)
        for (doc_id, text), n in zip(texts.items(), counts)
    ]
    assert sorted(
        map(tuple, queries.document_token_counts(spark, small_study).collect())
    ) == sorted(expected)


def test_best_fit_emits_fullest_window_when_none_has_capacity():
    pieces = [
        packing.Piece(0, 0, length, bytes(packing.ID_BYTES * length))
        for length in (5, 7, 2, 10, 6, 4, 3)
    ]
    windows = [
        ([piece.length for piece in window.pieces], window.leftover)
        for window in packing.pack_best_fit(pieces, 10, 2)
    ]
    assert windows == [([10], False), ([7, 2], False), ([6, 4], False), ([5, 3], True)]


def get_sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return lengths


def test_edge_case_rows_round_trip_through_padded_sequences(table, monkeypatch):
    monkeypatch.setattr(packing, "MERGED_TOKENS", 2 * 3 * 48)
    rows = [
        (0, None),
        (1, ""),
        (None, "no id"),
        (2, "twice"),
        (2, "twice"),
        (3, prose(3, 20_000)),
    ]
    rows += [(seed, prose(seed, seed % 17)) for seed in range(10, 120)]
    docs = table(
        "doc_id long, text string, offset int", *[(*row, 0) for row in rows]
    ).repartition(4)
    packed = packing.pack_documents(
        docs, queries.PACKING_TOKENIZER, end_id=1, max_tokens=48, n_open=3
    )
    pieces = packed.collect()
    sequences = packing.assemble_sequences(packed, pad_id=7, max_tokens=48).collect()
    tokens_by_sequence = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4").tolist()
        for row in sequences
    }
    for sequence_id, length in get_sequence_lengths(pieces).items():
        assert tokens_by_sequence[sequence_id][length:] == [7] * (
            0 if length.bit_count() == 1 else 48 - length
        )

    all_ids = [
        [*ids, 1]
        for ids in encode_texts(
            load_reference_tokenizer(queries.PACKING_TOKENIZER),
            [text for _, text in rows],
        )
    ]
    expected = [
        (row[0], start, ids[start : start + 48])
        for row, ids in zip(rows, all_ids)
        for start in range(0, len(ids), 48)
    ]
    actual = [
        (
            piece.doc_id,
            piece.start,
            tokens_by_sequence[piece.sequence_id][piece.offset :][: piece.length],
        )
        for piece in pieces
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_packing_query_preserves_all_tokens_with_little_padding(spark, small_study):
    texts = dict(
        read_table(spark, small_study, "documents").select("doc_id", "text").collect()
    )
    encoded = encode_texts(
        load_reference_tokenizer(queries.PACKING_TOKENIZER), texts.values()
    )
    tokens_by_doc = {
        doc_id: np.array([*token_ids, 1], "<u4")
        for doc_id, token_ids in zip(texts, encoded)
    }
    pieces = queries.packed_documents(spark, small_study).sort("start").collect()
    doc_offsets = defaultdict(int)
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    lengths = list(get_sequence_lengths(pieces).values())
    assert max(lengths) <= 2048 and np.mean(lengths) > 0.97 * 2048


def test_empty_tables(table):
    assert count_tokens(table(DOCS_SCHEMA), queries.COUNTING_TOKENIZER).collect() == []
    assert queries.packed_pieces(table(DOCS_SCHEMA)).collect() == []
