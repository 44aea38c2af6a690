"""Sample-tag corrections. The latest update for each cell takes precedence, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.functions.names import is_valid_sample, label_text
from cytolake.operators.qc import filter_valid_samples

TAG_UPDATE_FIELDS = ("updated_at", "update_id", "sample_name")


def get_latest_tag_updates(updates: DataFrame) -> DataFrame:
    """Return each cell's latest update as the struct ``call``, breaking ties by the largest ``update_id``."""
    return updates.groupBy("cell_id").agg(
        F.max(F.struct(*TAG_UPDATE_FIELDS)).alias("call")
    )


def add_tag_tracking_columns(cells: DataFrame) -> DataFrame:
    """Add ``valid_sample`` and, if missing, the columns that track which update set a cell's sample name."""
    defaults = {
        "updated_at": F.lit(None).cast("timestamp"),
        "update_id": F.lit(None).cast("bigint"),
    }
    missing = {
        name: value for name, value in defaults.items() if name not in cells.columns
    }
    return cells.withColumns(
        {**missing, "valid_sample": is_valid_sample(F.col("sample_name"))}
    )


def merge_tag_updates(
    cells: DataFrame, updates: DataFrame, *, called_only: bool = False
) -> DataFrame:
    """Apply the updates from ``get_latest_tag_updates`` that are newer than each cell's current tag."""
    joined = updates.join(
        add_tag_tracking_columns(cells), "cell_id", "inner" if called_only else "right"
    )
    latest = F.greatest(F.struct(*TAG_UPDATE_FIELDS), "call")
    return add_tag_tracking_columns(
        joined.withColumns({name: latest[name] for name in TAG_UPDATE_FIELDS}).drop(
            "call"
        )
    )


def count_cells_per_sample(cells: DataFrame) -> DataFrame:
    """Count cells per source file and valid sample."""
    grouped = filter_valid_samples(cells).groupBy(
        "source_file", label_text(F.col("sample_name")).alias("sample_name")
    )
    return grouped.agg(F.count("*").alias("n_cells"))
