"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, tables_dir)``. All but the last return the retained documents with the same
columns as the input, whatever their names. Null text is treated as empty, and empty input yields empty output.
From the second stage on, rows with the same id count as one document; rows with a null id are never treated as
duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.llm import queries
from cytolake.llm.decontamination import find_contamination
from cytolake.llm.frames import limit_arrow_batch_size, read_table
from cytolake.llm.jaccard import drop_near_duplicates
from cytolake.llm.repeats import remove_repeats
from cytolake.runtime import materialize_with_cleanup


def keep_good_quality(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the ``labels`` table."""
    limit_arrow_batch_size(spark)
    scored = queries.quality_scores(
        _nest_columns(docs), read_table(spark, tables_dir, "labels")
    )
    return _unnest_columns(
        scored.filter(F.col("score") >= queries.MIN_QUALITY_SCORE), docs
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages, drop documents emptied as a result, and recompute ``n_chars``."""
    limit_arrow_batch_size(spark)
    deduplicated = remove_repeats(_nest_columns(docs)).filter(
        "n_removed = 0 OR n_removed < n_bytes"
    )
    result = _unnest_columns(deduplicated, docs)
    if "n_chars" not in docs.columns:
        return result
    return result.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_contaminated(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    limit_arrow_batch_size(spark)
    flagged = find_contamination(
        _nest_columns(docs), read_table(spark, tables_dir, "benchmark")
    )
    return _unnest_columns(flagged.filter("NOT contaminated"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack their chunks into sequences of 2,048 tokens."""
    limit_arrow_batch_size(spark)
    return queries.packed_pieces(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, lambda: stage(spark, docs, tables_dir))
    return docs


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Nest the non-text columns in a struct to avoid name collisions with columns that an operator adds."""
    return docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )


def _unnest_columns(nested: DataFrame, original: DataFrame) -> DataFrame:
    return nested.select(
        [
            name if name == "text" else nested.others[name].alias(name)
            for name in original.columns
        ]
    )
