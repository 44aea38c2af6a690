"""A byte-level text quality classifier."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.llm import byte_cnn, frames
from cytolake.runtime import lookup, scratch_scope


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    n_steps: int = 400,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> byte_cnn.Network:
    """Train the classifier on binary (0 or 1) labels.

    A single task trains on the full text of at most ``max_examples`` labelled documents, sampled by a hash of the
    id. Examples are streamed to it in as many complete, shuffled epochs as it takes to reach ``n_steps`` steps, so
    they need not fit in memory.

    Labels with a null id, a null value or no matching document are ignored, and multiple labels for one id are
    averaged. Documents are deduplicated by id, keeping the text that sorts last. With no training examples, the
    model scores every text 0.5.
    """
    corpus_df = docs.select(
        F.col(id_col).alias("id"), frames.utf8_bytes(text_col).alias("text")
    )
    targets_df = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
    ).dropna()
    targets_df = (
        targets_df.groupBy("id")
        .agg(F.avg("label").alias("label"))
        .join(corpus_df, "id", "left_semi")
    )

    initial_model = byte_cnn.init_network(np.random.default_rng(seed))
    with scratch_scope(docs.sparkSession):
        sample_df = lookup(
            targets_df.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(max_examples)
        )
        if not (n_examples := sample_df.count()):
            return initial_model
        n_epochs = max(1, math.ceil(n_steps * byte_cnn.BATCH_TEXTS / n_examples))

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (
                row for batch in batches for row in zip(batch["text"], batch["label"])
            )
            examples = ((text.as_py(), label.as_py()) for text, label in rows)
            network = byte_cnn.train(
                examples, math.ceil(n_epochs * n_examples / byte_cnn.BATCH_TEXTS), seed
            )
            yield pa.record_batch(
                {
                    name: [weights.tobytes()]
                    for name, weights in network._asdict().items()
                }
            )

        train_df = frames.deduplicate_by_id(
            corpus_df.join(sample_df, "id"), "id", F.col("text")
        ).repartition(1)
        epochs_df = train_df.selectExpr(
            "*", f"explode(sequence(1, {n_epochs})) AS epoch"
        )
        shuffled_df = epochs_df.sortWithinPartitions(
            "epoch", F.xxhash64("id", "epoch", F.lit(seed)), "id"
        )
        weights_row = shuffled_df.mapInArrow(
            train, ", ".join(f"{name} binary" for name in initial_model._fields)
        ).first()
    return initial_model._make(
        np.frombuffer(raw, param.dtype).reshape(param.shape)
        for raw, param in zip(weights_row, initial_model)
    )


def score_quality(
    docs: DataFrame, model: byte_cnn.Network, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` column with the predicted probability of label 1.

    Texts are never truncated, null text is scored as an empty string, and rows are scored independently. Empty
    input returns no rows. The model (about 17 KB) is shipped in the task closure, and no shuffle is needed.
    """
    return frames.with_text_metrics(
        docs,
        text_col,
        lambda texts: [byte_cnn.predict(model, *byte_cnn.chunk_texts(texts))],
        "score double",
    )
