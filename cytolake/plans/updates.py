"""Apply incremental updates to a merged dataset without a full reload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.operators.count_pieces import opened
from cytolake.operators.matrix import build_packed_matrix
from cytolake.operators.merge import (
    compute_cell_totals,
    build_feature_table,
    add_cell_key_and_batch,
)
from cytolake.operators.reports import MAX_FILES
from cytolake.operators.tags import merge_tag_updates, get_latest_tag_updates
from cytolake.runtime import collect_bounded, materialize
from cytolake.sources.dataset import Dataset, DatasetWriter

DELIVERIES_TABLE = "deliveries"
TAG_QUARANTINE_TABLE = "quarantine/tag_updates"


def apply_delivery(
    path: str, delivery: int, files: DataFrame, cells: DataFrame, count_rows: DataFrame
) -> Dataset:
    """Upsert whole input files into an RNA dataset, replacing their earlier versions.

    ``files`` lists the delivered ``(source_file, input_no)`` pairs. A file's cells and counts are replaced
    atomically, and other files are not rewritten. Files already loaded from this or a later delivery are
    skipped, so the operation is idempotent.
    """
    spark = files.sparkSession
    dataset = DatasetWriter(spark, path, amend=True)
    if set(dataset.modalities) - {"rna"}:
        raise ValueError(
            f"Deliveries hold RNA only, but the dataset at {path} is multimodal"
        )
    incoming = files.select(
        "source_file", "input_no", F.lit(delivery).alias("delivery")
    )
    existing = (
        dataset[DELIVERIES_TABLE] if DELIVERIES_TABLE in dataset else incoming.limit(0)
    )
    pending = incoming.join(
        existing.filter(F.col("delivery") >= delivery), "source_file", "left_anti"
    )
    file_names = collect_bounded(pending, MAX_FILES, "delivered files")[
        "source_file"
    ].to_pylist()
    if not file_names and DELIVERIES_TABLE in dataset:
        return Dataset.open(spark, path)

    with dataset:
        new_cells = materialize(
            add_cell_key_and_batch(
                cells.join(F.broadcast(pending.drop("delivery")), "source_file")
            )
        )
        cell_sources = new_cells.select("cell_id", "source_file", "input_no")
        dataset.replace_files("cells", new_cells, file_names)
        dataset.replace_files(
            "rna/matrix",
            build_packed_matrix(count_rows, cell_sources),
            file_names,
            opened,
        )
        dataset.put(
            DELIVERIES_TABLE,
            existing.join(pending, "source_file", "left_anti").unionByName(pending),
        )
        dataset.notes["n_cells"] = dataset["cells"].count()
        if "rna/features" in dataset:
            listed_genes = dataset["rna/features"].filter("listed")
            dataset.put(
                "rna/features",
                build_feature_table(
                    dataset["rna/matrix"], dataset.notes["n_cells"], listed_genes
                ),
            )
    return dataset


def summarize_deliveries(dataset: Dataset) -> DataFrame:
    """Return the delivery number and the stored cell and count totals for each delivered file."""
    totals = compute_cell_totals(dataset["rna/matrix"]).groupBy("source_file")
    totals = totals.agg(
        F.expr("count(*) AS n_cells"),
        F.expr("sum(n_entries) AS n_entries"),
        F.expr("sum(total_counts) AS total_counts"),
    )
    files = dataset[DELIVERIES_TABLE].selectExpr(
        "source_file", "delivery", "concat('sample_', input_no) AS batch"
    )
    return files.join(totals, "source_file", "left").fillna(0)


def apply_tag_updates(path: str, updates: DataFrame) -> Dataset:
    """Merge sample tag corrections into a dataset's cells and quarantine updates for unknown cells.

    Each cell records its latest update, so stale, duplicate and replayed updates have no effect.
    """
    spark = updates.sparkSession
    cells = Dataset.open(spark, path)["cells"]
    with DatasetWriter(spark, path, amend=True) as dataset:
        unmatched = updates.distinct().join(cells, "cell_id", "left_anti")
        if TAG_QUARANTINE_TABLE in dataset:
            unmatched = unmatched.unionByName(dataset[TAG_QUARANTINE_TABLE]).distinct()
        dataset.put(TAG_QUARANTINE_TABLE, unmatched)
        dataset.put("cells", merge_tag_updates(cells, get_latest_tag_updates(updates)))
    return dataset
