"""Streaming jobs for newly called cells and sample tag updates. Late rows are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cytolake.config import QcConfig
from cytolake.functions.names import MULTIPLET, is_valid_sample, tag_contains
from cytolake.operators.celltypes import CellTypeModels, predict
from cytolake.operators.matrix import build_matrix, filter_cells
from cytolake.operators.normalize import log_normalize
from cytolake.operators.qc import filter_valid_samples
from cytolake.operators.tags import (
    merge_tag_updates,
    get_latest_tag_updates,
    add_tag_tracking_columns,
)
from cytolake.sources.buckets import CellBuckets
from cytolake.sources.dataset import Dataset, DatasetWriter
from cytolake.streaming.runner import start_idempotent_sink, start_upsert_sink


def monitor_arrivals(cells: DataFrame, dataset_path: str) -> StreamingQuery:
    """Maintain ``arrivals``: called cell counts per file and hour by tag category. Late rows update their window."""
    is_multiplet = tag_contains(F.col("sample_name"), MULTIPLET)
    is_valid = is_valid_sample(F.col("sample_name"))
    counts = cells.groupBy(
        "source_file", F.window("called_at", "1 hour")["start"].alias("hour_start")
    ).agg(
        F.count("*").alias("n_cells"),
        F.count_if(is_multiplet).alias("n_multiplet"),
        F.count_if(~is_multiplet & ~is_valid).alias("n_undetermined"),
        F.count_if(is_valid).alias("n_valid"),
    )
    return start_upsert_sink(
        counts, dataset_path, "arrivals", ["source_file", "hour_start"]
    )


def track_sample_tags(
    updates: DataFrame, cells: DataFrame, dataset_path: str
) -> StreamingQuery:
    """Maintain ``cells``: the static cell table with each cell's latest sample tag."""
    if not Dataset.exists(cells.sparkSession, dataset_path):
        with DatasetWriter(cells.sparkSession, dataset_path) as initial_writer:
            initial_writer.upsert("cells", add_tag_tracking_columns(cells), ["cell_id"])

    def process_batch(batch: DataFrame, writer: DatasetWriter) -> None:
        writer.upsert(
            "cells", merge_tag_updates(cells, batch, called_only=True), ["cell_id"]
        )

    return start_idempotent_sink(
        get_latest_tag_updates(updates), dataset_path, process_batch
    )


def annotate_arrivals(
    cells: DataFrame,
    count_rows: DataFrame,
    models: CellTypeModels,
    dataset_path: str,
    min_genes: int = QcConfig.min_genes,
) -> StreamingQuery:
    """Append each model's prediction to ``annotations`` for incoming cells with a valid tag and enough genes.

    The static ``count_rows`` are bucketed by cell once per query start, so a batch reads only its cells' buckets.
    """
    buckets = CellBuckets(count_rows.select("cell_id", "gene", "raw_count"))

    def process_batch(batch: DataFrame, writer: DatasetWriter) -> None:
        valid_cells = filter_valid_samples(batch).select("cell_id", "source_file")
        matrix = build_matrix(buckets.rows_of(valid_cells), valid_cells)
        labels = predict(log_normalize(filter_cells(matrix, min_genes)), models)
        labels = labels.select(
            "cell_id", "model", "source_file", "predicted_labels", "conf_score"
        )
        writer.append("annotations", labels)

    return start_idempotent_sink(cells, dataset_path, process_batch)
