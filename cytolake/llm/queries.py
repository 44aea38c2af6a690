"""Predefined jobs with the signature ``(spark, tables_dir)`` over a corpus stored as ``<name>.parquet`` tables.

Each job applies one operator to a whole table and reports sizes and digests instead of the full output.

==============  ==========================================
documents       doc_id, text, lang, source, n_chars
labels          doc_id, quality
benchmark       item_id, text
conversations   conv_id, turn, role, text
pages           page_id, url, html
embeddings      vec_id, embedding
==============  ==========================================
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.llm import chat, manifest, warc
from cytolake.llm.byte_pairs import TOKEN_ID_DTYPE, decode_ids, encode_texts
from cytolake.llm.decontamination import find_contamination
from cytolake.llm.frames import limit_arrow_batch_size, read_table, utf8_bytes
from cytolake.llm.jaccard import find_similarity_components
from cytolake.llm.nearest import nearest_neighbors
from cytolake.llm.packing import pack_documents
from cytolake.llm.quality import fit_quality_model, score_quality
from cytolake.llm.repeats import remove_repeats
from cytolake.llm.resampling import rank_by_importance
from cytolake.llm.sharding import assign_shards
from cytolake.llm.token_counts import count_tokens
from cytolake.runtime import materialize, materialize_with_cleanup, new_scratch_path

N_SHARDS = 16
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
MIN_QUALITY_SCORE = 0.3
N_FOLDS = 5
QUERY_INTERVAL = 50
N_NEIGHBORS = 5
BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"
RESAMPLED_PERCENT = 25
RESAMPLING_SEED = 7
TAMPER_INTERVAL = 5

BENCHMARK_HITS_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE kind = 'item' AND len(words) > 0
), windows AS (
    SELECT kind, id, width, unnest(range(1, len(words) - width + 2)) AS first,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM split, widths WHERE kind = 'document' OR width = least(len(words), 10)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.first, d.first + d.width)) AS word
    FROM windows d JOIN windows i USING (passage) WHERE d.kind = 'document' AND i.kind = 'item'
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE kind = 'document' GROUP BY id
"""


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, and report each document's removal counts and a digest of what remains."""
    return remove_repeats(
        read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then report sizes and digests of the turns and loss-masked text parsed from the output."""
    parsed_df = chat.format_conversations(turns).withColumn(
        "turns", chat.parse_turns(F.col("text"))
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return parsed_df.withColumn("loss_text", chat.loss_text(F.col("segments"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how many words of each document fall in 10-grams shared with the benchmark, and which items match."""
    docs, benchmark = (
        read_table(spark, tables_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_offsets").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign documents to 16 shards of roughly equal byte size. Identical texts go to the same shard.

    Shards are balanced by size rather than fixed by key, so ``grown_shard`` (the assignment with 17 shards) is null.
    """
    text_bytes = utf8_bytes("text")
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.unhex(F.sha2(text_bytes, 256)).alias("content"),
    )
    sharded_df = assign_shards(
        docs, F.col("size"), F.col("content"), F.col("doc_id"), n_shards=N_SHARDS
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds 512 tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, COUNTING_TOKENIZER).select(
        "doc_id",
        F.length(utf8_bytes("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC and read them back. A revisit record reports the payload of its referenced response."""

    def round_trip() -> DataFrame:
        archive_dir = new_scratch_path(spark, "archives")
        index_df = warc.write_archives(
            read_table(spark, tables_dir, "pages"), archive_dir
        )
        raw_df = warc.read_records(index_df, archive_dir).withColumn(
            "payload_bytes", F.length("payload").cast("long")
        )
        records_df = materialize(raw_df.drop("payload", "url"))
        responses_df = records_df.filter("record_type = 'response'").select(
            F.col("record_id").alias("holder"),
            F.col("page_id").alias("holder_id"),
            "payload_bytes",
            "payload_digest",
        )
        pages_df = records_df.select(
            "page_id",
            "record_type",
            F.coalesce("refers_to", "record_id").alias("holder"),
        )
        refers_to = F.when(F.col("record_type") == "revisit", F.col("holder_id")).alias(
            "refers_to"
        )
        resolved_df = pages_df.join(
            materialize(responses_df.distinct()), "holder", "left"
        )
        return resolved_df.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
        )

    return materialize_with_cleanup(spark, round_trip)


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster documents into connected components, using an 80% Jaccard threshold on five-word shingles."""
    limit_arrow_batch_size(spark)
    return find_similarity_components(read_table(spark, tables_dir, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences, and return each piece's position, token ids and their checksum."""
    pieces = pack_documents(docs, PACKING_TOKENIZER, END_OF_DOCUMENT_ID).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return ``packed_pieces`` for all documents, without the ``token_ids`` column."""
    return packed_pieces(read_table(spark, tables_dir, "documents")).drop("token_ids")


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a quality ``score`` to every document, using a model trained without the labels of the 20% holdout set."""
    model = fit_quality_model(docs, labels.filter(~_is_held_out()))
    return score_quality(docs, model)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's quality score and predicted label, and whether it is in the holdout set."""
    docs, labels = (
        read_table(spark, tables_dir, name) for name in ("documents", "labels")
    )
    return quality_scores(docs.select("doc_id", "text"), labels).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every 50th ``vec_id``, find the five nearest neighbours among all embeddings by cosine similarity."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbors(
        embeddings,
        embeddings.filter(F.col("vec_id") % QUERY_INTERVAL == 0),
        N_NEIGHBORS,
    )


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's byte-level BPE token count, with digests of its token ids and the decoded text."""
    limit_arrow_batch_size(spark)
    encoded_df = encode_texts(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"),
        BYTE_PAIR_RANKS,
    )
    return decode_ids(encoded_df.drop("text"), BYTE_PAIR_RANKS).select(
        "doc_id",
        F.expr(f"length(token_ids) DIV {TOKEN_ID_DTYPE.itemsize} AS n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_like_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's importance weight against the benchmark, and its rank if it is in the resampled 25%."""
    limit_arrow_batch_size(spark)
    docs, benchmark = (
        read_table(spark, tables_dir, name) for name in ("documents", "benchmark")
    )
    ranked_df = rank_by_importance(
        docs, benchmark, RESAMPLED_PERCENT, seed=RESAMPLING_SEED
    )
    return ranked_df.select("doc_id", "n_features", "weight", "score", "rank")


def tamper_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verify each document's inclusion proof in the corpus manifest, lowercasing 20% of texts to simulate tampering."""
    limit_arrow_batch_size(spark)
    should_tamper = F.crc32(F.col("doc_id").cast("string")) % TAMPER_INTERVAL == 0
    lowercase_text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    metadata_cols = ["doc_id", "source", "lang", "n_chars"]
    leaves_df = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        "source",
        manifest.leaf_digest(*metadata_cols, "text").alias("leaf"),
        F.when(
            should_tamper, manifest.leaf_digest(*metadata_cols, lowercase_text)
        ).alias("tampered"),
    )
    audit_df = manifest.inclusion_proofs(manifest.build_manifest(leaves_df)).select(
        *["doc_id", "leaf", "subroot", "root"],
        F.sha2(manifest.proof_siblings(F.col("proof")), 256).alias("proof_sha256"),
        manifest.compute_root_from_proof(
            F.coalesce("tampered", "leaf"), F.col("proof")
        ).alias("folded_root"),
    )
    return audit_df.withColumn("verified", F.col("folded_root") == F.col("root"))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(0)
