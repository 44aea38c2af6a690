import base64
import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cytolake.llm import byte_pairs, merge_queries, queries
from cytolake.llm.frames import read_table
from cytolake.llm.merge_queries import IdDecoder, MergeTables, WordEncoder
from tests.llm.made_up import DOCS_SCHEMA, prose

SPLITTER = regex.compile(byte_pairs.SPLIT_PATTERN)
SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def make_rank_file(tokens):
    return b"".join(
        b"%s %d\n" % (base64.b64encode(token), rank)
        for rank, token in enumerate(tokens)
    )


def make_reference_encoding(rank_file):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    return tiktoken.Encoding(
        "test",
        pat_str=byte_pairs.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def pack_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def rank_file():
    return Path(os.environ["TOKENIZER_DIR"], queries.BYTE_PAIR_RANKS).read_bytes()


@pytest.fixture(scope="module")
def library(rank_file):
    return make_reference_encoding(rank_file)


@pytest.fixture(scope="module")
def tables(rank_file):
    return MergeTables.parse(rank_file)


def assert_matches_reference_encoding(reference, merge_tables, texts):
    expected = [pack_ids(reference.encode_ordinary(text)) for text in texts]
    assert byte_pairs._encode(texts, SPLITTER, WordEncoder(*merge_tables)) == expected


@settings(deadline=None, database=None, max_examples=25)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab", max_size=30), min_size=1, max_size=40),
)
def test_encoding_matches_tiktoken_for_arbitrary_merge_ranks(tokens, texts):
    synthetic_ranks = make_rank_file([*map(str.encode, tokens), *SINGLE_BYTES])
    assert_matches_reference_encoding(
        make_reference_encoding(synthetic_ranks),
        MergeTables.parse(synthetic_ranks),
        texts,
    )


def test_merges_only_leftmost_pair_when_it_enables_a_lower_rank_merge():
    synthetic_ranks = make_rank_file([b"aba", b"ab", *SINGLE_BYTES])
    merge_tables = MergeTables.parse(synthetic_ranks)
    b_id = 2 + ord("b")
    assert byte_pairs._encode(["ababab"], SPLITTER, WordEncoder(*merge_tables)) == [
        pack_ids([0, b_id, 1])
    ]


def test_encoding_matches_tiktoken_for_very_long_words(library, tables):
    rng = random.Random(0)
    runs = [
        "a" * 100_001,
        "b" + "=" * 50_000,
        " " * 30_000 + "x",
        "ab" * 20_000,
        "7" * 9999,
        "漢字" * 5000,
    ]
    random_words = [
        "".join(rng.choices(alphabet, k=20_000))
        for alphabet in ("ACGT", "abcdefghijklmnopqrstuvwxyz")
    ]
    assert_matches_reference_encoding(library, tables, runs + random_words)


def test_pretokenization_matches_tiktoken_for_all_unicode_characters():
    all_chars = "".join(
        chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000
    )
    for pattern in (r"\p{L}+", r"\p{N}+", r"\s+"):
        ranks = {byte: rank for rank, byte in enumerate(SINGLE_BYTES)}
        reference = tiktoken.Encoding(
            pattern, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        expected = b"".join(
            map(
                bytes,
                reference.encode_ordinary_batch(
                    regex.findall("(?s).{1,500}", all_chars)
                ),
            )
        )
        assert (
            "".join(byte_pairs._pretokenize(all_chars, regex.compile(pattern))).encode()
            == expected
        )


def test_small_query_batches_and_cache_eviction_preserve_results(
    library, tables, monkeypatch
):
    for name, limit in {
        "BYTES_PER_QUERY": 200,
        "IDS_PER_QUERY": 37,
        "MAX_KNOWN_BYTES": 0,
    }.items():
        monkeypatch.setattr(merge_queries, name, limit)
    encoder = WordEncoder(*tables)
    decoder = IdDecoder(tables.vocabulary)
    for seed in range(3):
        texts = [prose(seed, 40), "", prose(seed + 1, 40)]
        encoded = byte_pairs._encode(texts, SPLITTER, encoder)
        assert encoded == [pack_ids(library.encode_ordinary(text)) for text in texts]
        assert byte_pairs._decode(encoded, decoder) == [text.encode() for text in texts]


def test_edge_case_rows_round_trip(table, library):
    texts = [
        None,
        "",
        " ",
        "it's  I'LL\r\n\n  x ",
        "<|endoftext|>",
        "🙂é\x00\x1c ",
        "same",
        "same",
        prose(1, 60_000),
    ]
    docs_df = table(
        f"{DOCS_SCHEMA}, token_ids string, decoded int",
        *[(None, text, "old", 0) for text in texts],
    )
    encoded_df = byte_pairs.encode_texts(docs_df, queries.BYTE_PAIR_RANKS)
    rows = byte_pairs.decode_ids(encoded_df, queries.BYTE_PAIR_RANKS).collect()
    assert rows == [
        (
            None,
            text,
            pack_ids(library.encode_ordinary(text or "")),
            (text or "").encode(),
        )
        for text in texts
    ]


def test_handles_invalid_utf8_and_invalid_token_ids(table, library):
    (row,) = byte_pairs.encode_texts(
        table("text binary", (b"a\xffb",)), queries.BYTE_PAIR_RANKS
    ).collect()
    assert row.token_ids == pack_ids(
        library.encode_ordinary("a\N{REPLACEMENT CHARACTER}b")
    )
    lead_byte_id = library.encode_single_token(b"\xc3")
    ids_df = table(
        "token_ids binary",
        (None,),
        (pack_ids([lead_byte_id]),),
        (pack_ids([1, 2**32 - 1]),),
        (b"\x01\x00",),
    )
    decoded = byte_pairs.decode_ids(ids_df, queries.BYTE_PAIR_RANKS).collect()
    assert [row.decoded for row in decoded] == [b"", b"\xc3", None, None]


def test_empty_table_and_invalid_arguments(table):
    encoded_df = byte_pairs.encode_texts(table(DOCS_SCHEMA), queries.BYTE_PAIR_RANKS)
    assert byte_pairs.decode_ids(encoded_df, queries.BYTE_PAIR_RANKS).collect() == []
    with pytest.raises(ValueError, match="capture"):
        byte_pairs.encode_texts(
            table(DOCS_SCHEMA), queries.BYTE_PAIR_RANKS, pattern="(a)|b"
        )
    with pytest.raises(ValueError, match="single bytes"):
        MergeTables.parse(make_rank_file(SINGLE_BYTES[1:]))


def test_query_matches_tiktoken(spark, medium_study, library):
    expected = {}
    for doc_id, text in (
        read_table(spark, medium_study, "documents").select("doc_id", "text").collect()
    ):
        ids = library.encode_ordinary(text)
        expected[doc_id] = (
            len(ids),
            *(
                hashlib.sha256(raw).hexdigest()
                for raw in (pack_ids(ids), text.encode())
            ),
        )
    result_df = queries.byte_pair_round_trip(spark, medium_study)
    assert result_df.schema.simpleString() == (
        "struct<doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string>"
    )
    assert {row[0]: row[1:] for row in result_df.collect()} == expected
