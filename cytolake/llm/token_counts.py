"""Exact token counting in one map-side pass, using a two-tier cache of token counts per pre-token.

The first tier is a small broadcast hash table of frequent pre-tokens. Cache misses fall back to a worker-local
cache and then to the tokenizer library. Pre-tokens are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.llm import frames
from cytolake.llm.pretokens import HashTable, broadcast_tokenizer, get_worker_encoder
from cytolake.llm.texts import Texts, sizes_to_offsets, text_batches


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    text_col: str = "text",
    n_frequent: int = 1 << 16,
    sample_docs: int = 2000,
) -> DataFrame:
    """Add or replace ``n_tokens``, the tokenizer library's token count without added special tokens.

    ``tokenizer_file`` is a ``tokenizers`` JSON file or a SentencePiece ``.model``. The broadcast cache holds the
    ``n_frequent`` most frequent pre-tokens from at most ``sample_docs`` documents, at 24 bytes per entry. It affects
    only performance, not the counts.

    Null and empty texts have 0 tokens. Rows are counted independently and without truncation, and special token
    strings are counted as in the library. Invalid UTF-8 bytes count as replacement characters. Empty input produces
    empty output. Pre-tokens are keyed by a 63-bit hash, so colliding pre-tokens would get the same count.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    text = F.make_valid_utf8(F.col(text_col).cast("string"))
    sample_df = docs.sample(min(1.0, sample_docs / max(docs.count(), 1)), seed=0)
    sample_texts_df = sample_df.select(frames.utf8_bytes(text).alias("text")).limit(
        sample_docs
    )
    broadcast_cache = spark.sparkContext.broadcast(
        tuple(_build_token_count_cache(sample_texts_df, tokenizer, n_frequent))
    )

    def count_batch_tokens(batch: Texts) -> list:
        encoder = get_worker_encoder(tokenizer)
        pretokens, doc_offsets = encoder.cut(batch)
        token_counts = HashTable(*broadcast_cache.value).get(pretokens.hashes)
        cache_misses = np.flatnonzero(token_counts < 0)
        token_counts[cache_misses] = encoder.lengths(pretokens.subset(cache_misses))
        return [np.diff(sizes_to_offsets(token_counts)[doc_offsets])]

    return frames.with_text_metrics(docs, text, count_batch_tokens, "n_tokens long")


def _build_token_count_cache(
    sample_df: DataFrame, tokenizer: Broadcast, n_frequent: int
) -> HashTable:
    def find_frequent_pretokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = get_worker_encoder(tokenizer)
        partial_counts = []
        for _, texts in (
            part for batch in batches for part in text_batches(batch["text"])
        ):
            pretokens = encoder.cut(texts)[0]
            _, first_idx, counts = np.unique(
                pretokens.hashes, return_index=True, return_counts=True
            )
            repeated = pretokens.subset(first_idx[counts > 1])
            counts = counts[counts > 1]
            partial_counts.append(
                pa.table(
                    {
                        "hash": repeated.hashes,
                        "length": encoder.lengths(repeated),
                        "n": counts,
                    }
                )
            )
        if partial_counts:
            totals = (
                pa.concat_tables(partial_counts)
                .group_by(["hash", "length"], use_threads=False)
                .aggregate([("n", "sum")])
            )
            top = totals.sort_by([("n_sum", "descending")])[:n_frequent]
            yield pa.record_batch(
                {
                    "hash": np.asarray(top["hash"]).view(np.int64),
                    "length": np.asarray(top["length"]),
                }
            )

    entries = (
        sample_df.coalesce(1)
        .mapInArrow(find_frequent_pretokens, "hash long, length long")
        .toArrow()
    )
    cache = HashTable.with_room_for(len(entries), np.int32)
    cache.put(
        np.asarray(entries["hash"], np.int64).view(np.uint64),
        np.asarray(entries["length"]),
    )
    return cache
