"""Byte-level BPE encoding and decoding using a ``tiktoken`` rank file.

Each partition is processed locally with recursive SQL in its own database. There is no shuffle; only the merge tables
built from the rank file are broadcast, and they take a few megabytes regardless of corpus size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.llm import frames
from cytolake.llm.merge_queries import IdDecoder, MergeTables, WordEncoder
from cytolake.llm.pretokens import read_tokenizer_file
from cytolake.llm.texts import batched, sizes_to_offsets

# The pre-tokenization pattern that the public 50,000-token byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BATCH_BYTES = 2 << 20
TOKEN_ID_DTYPE = np.dtype("<u4")

# Letters and numbers added after Unicode 16. tiktoken does not classify them as letters or numbers.
NEWER_UNICODE_CODE_POINTS = """
0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_RANGES = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), NEWER_UNICODE_CODE_POINTS
)
# The first character class is a fast pre-filter, so most characters are not checked against every range.
_NEWER_UNICODE_RE = re.compile(rf"[^\x00-՗](?<=[{_NEWER_UNICODE_RANGES}])")


def encode_texts(
    docs: DataFrame,
    ranks_file: str,
    pattern: str = SPLIT_PATTERN,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``token_ids``, a binary column of token ids packed as little-endian uint32.

    The ids match tiktoken's ``encode_ordinary``: each match of ``pattern`` is encoded independently, and special
    tokens are treated as ordinary text. A bare file name is looked up in ``$TOKENIZER_DIR``.

    Null or empty text yields no ids. Texts are never truncated, and a task needs about 20 times a text's size in
    memory. Invalid UTF-8 bytes are treated as replacement characters. When pairs tie on rank, the leftmost is
    merged. Rows are encoded independently, including duplicates, and empty input gives empty output.
    """
    splitter = regex.compile(pattern)
    if splitter.groups:
        raise ValueError(
            "The split pattern must not capture groups; write (?:...) instead"
        )
    tables = _broadcast_merge_tables(docs.sparkSession, ranks_file)

    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(WordEncoder(*tables.value)) as encoder:
            for column in columns:
                batches = batched((text.as_py() for text in column), len, BATCH_BYTES)
                yield pa.array(
                    chain.from_iterable(
                        _encode(texts, splitter, encoder) for texts in batches
                    ),
                    pa.binary(),
                )

    text = F.make_valid_utf8(frames.utf8_bytes(text_col).cast("string"))
    return docs.withColumn(
        "token_ids", F.arrow_udf(encode, "binary").asNondeterministic()(text)
    )


def decode_ids(df: DataFrame, ranks_file: str, ids_col: str = "token_ids") -> DataFrame:
    """Add or replace ``decoded``, the bytes decoded from token ids in the format produced by ``encode_texts``.

    The column is binary because a slice of a token sequence may end mid-character. Null is treated as an empty
    sequence. The result is null if an id is truncated or missing from the rank file. Rows of any length are decoded
    independently, and empty input gives empty output.
    """
    tables = _broadcast_merge_tables(df.sparkSession, ranks_file)

    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(IdDecoder(MergeTables(*tables.value).vocabulary)) as decoder:
            for column in columns:
                batches = batched((ids.as_py() for ids in column), len, BATCH_BYTES)
                yield pa.array(
                    chain.from_iterable(_decode(packed, decoder) for packed in batches),
                    pa.binary(),
                )

    return df.withColumn(
        "decoded",
        F.arrow_udf(decode, "binary").asNondeterministic()(frames.utf8_bytes(ids_col)),
    )


def _broadcast_merge_tables(spark: SparkSession, ranks_file: str) -> Broadcast:
    return spark.sparkContext.broadcast(
        tuple(MergeTables.parse(read_tokenizer_file(spark, ranks_file)))
    )


def _pretokenize(text: str, splitter: regex.Pattern) -> list[str]:
    if text.isascii() or not _NEWER_UNICODE_RE.search(text):
        return splitter.findall(text)
    return [
        text[slice(*match.span())]
        for match in splitter.finditer(
            _NEWER_UNICODE_RE.sub("\N{REPLACEMENT CHARACTER}", text)
        )
    ]


def _encode(
    texts: list[str], splitter: regex.Pattern, encoder: WordEncoder
) -> list[bytes]:
    pretokenized = [_pretokenize(text, splitter) for text in texts]
    words = pa.array(list(chain.from_iterable(pretokenized)), pa.large_string())
    ids, counts = encoder.encode(words.cast(pa.large_binary()))
    offsets = sizes_to_offsets(counts)[
        np.cumsum([len(text_words) for text_words in pretokenized[:-1]], dtype=np.int64)
    ]
    return [
        token_ids.tobytes()
        for token_ids in np.split(ids.astype(TOKEN_ID_DTYPE), offsets)
    ]


def _decode(packed: list[bytes], decoder: IdDecoder) -> list[bytes | None]:
    aligned = [
        b"" if len(buffer) % TOKEN_ID_DTYPE.itemsize else buffer for buffer in packed
    ]
    counts = np.array([len(buffer) // TOKEN_ID_DTYPE.itemsize for buffer in aligned])
    decoded = decoder.decode(
        np.frombuffer(b"".join(aligned), TOKEN_ID_DTYPE).astype(np.int32), counts
    )
    return [
        None if len(buffer) % TOKEN_ID_DTYPE.itemsize else result
        for buffer, result in zip(packed, decoded)
    ]
