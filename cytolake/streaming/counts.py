"""Streaming jobs for incoming count rows.

A row may be redelivered at any time and a cell's rows may span batches, so there is no watermark.
Deduplication state is kept in Spark's state store, as one bit per cell and gene. A batch accesses only the state
of its cells' blocks and never reads the stored matrix.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cytolake.config import QcConfig
from cytolake.functions.layers import row_sum
from cytolake.functions.names import GENE_GROUPS, gene_matches
from cytolake.functions.values import is_valid_count, percentage
from cytolake.operators.matrix import entries
from cytolake.operators.qc import flag_cutoffs
from cytolake.operators.validation import classify_count_value
from cytolake.sources.buckets import CellBuckets
from cytolake.sources.dataset import Dataset, DatasetWriter
from cytolake.streaming.bundles import bundles_to_matrix_rows, unpack_bundles
from cytolake.streaming.cell_sums import running_cell_sums
from cytolake.streaming.deliveries import deduplicate_counts, flag_new_entries
from cytolake.streaming.runner import start_idempotent_sink, start_upsert_sink

# Append-only matrix, partitioned by file. A cell has one row (rarely several) per batch that added genes to it.
FRAGMENTS_TABLE = "rna/fragments"


def ingest_counts(count_rows: DataFrame, dataset_path: str) -> StreamingQuery:
    """Deduplicate entries, appending valid ones to ``rna/fragments`` and invalid ones to ``quarantine/counts``."""

    def process_batch(batch: DataFrame, writer: DatasetWriter) -> None:
        with _cached(batch):
            writer.append(
                FRAGMENTS_TABLE,
                bundles_to_matrix_rows(batch, "is_new", "source_file"),
                by_file=True,
            )
            invalid_rows = unpack_bundles(batch, "is_new", faulty_only=True).select(
                count_rows.columns
            )
            writer.append(
                "quarantine/counts",
                invalid_rows.withColumn(
                    "verdict", classify_count_value(F.col("raw_count"))
                ),
            )

    return start_idempotent_sink(
        flag_new_entries(count_rows), dataset_path, process_batch
    )


@contextlib.contextmanager
def _cached(batch: DataFrame) -> Iterator[None]:
    """Cache a batch so that multiple jobs share a single pass through the state store."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


def summarize_ingestion_by_file(dataset: Dataset) -> DataFrame:
    """Return total counts and the number of entries, cells and genes per file of an ingested matrix."""
    fragments = dataset[FRAGMENTS_TABLE]
    totals = fragments.groupBy("source_file").agg(
        F.sum(F.size("genes")).alias("n_entries"),
        F.sum(row_sum("counts")).alias("total_counts"),
        F.count_distinct("cell_id").alias("n_cells"),
    )
    genes = entries(fragments, keep=["source_file"]).groupBy("source_file")
    return totals.join(
        genes.agg(F.count_distinct("gene").alias("n_genes")), "source_file"
    )


def track_gene_statistics(
    count_rows: DataFrame,
    cells: DataFrame,
    dataset_path: str,
    min_cells: int = QcConfig.min_cells,
) -> StreamingQuery:
    """Maintain ``genes``: each gene's number of expressing cells, and its mean and variance over all static ``cells``."""
    n_cells = cells.count()
    cell_ids = CellBuckets(cells.select("cell_id"))
    sum_cols = ("n_cells", "total_counts", "sum_of_squares")

    def process_batch(batch: DataFrame, writer: DatasetWriter) -> None:
        with _cached(batch):
            update_statistics(
                batch.join(cell_ids.around(batch), "cell_id", "left_semi"), writer
            )

    def update_statistics(matched_rows: DataFrame, writer: DatasetWriter) -> None:
        partial_sums = matched_rows.selectExpr(
            "gene", "1L", "raw_count", "raw_count * raw_count"
        ).toDF("gene", *sum_cols)
        if "genes" in writer:
            partial_sums = partial_sums.unionByName(
                writer["genes"].select("gene", *sum_cols)
            )
        totals = partial_sums.groupBy("gene").agg(
            *[F.sum(name).alias(name) for name in sum_cols]
        )
        statistics = totals.selectExpr(
            "*",
            f"total_counts / {n_cells} AS mean_counts",
            f"try_divide(greatest(sum_of_squares - total_counts * mean_counts, 0), {n_cells - 1}) AS var_counts",
            f"n_cells >= {min_cells} AS enough_cells",
        )
        writer.put("genes", statistics)

    valid_rows = count_rows.filter(is_valid_count(F.col("raw_count"))).select(
        "cell_id", "gene", "raw_count"
    )
    return start_idempotent_sink(
        deduplicate_counts(valid_rows), dataset_path, process_batch
    )


def track_cell_quality(
    count_rows: DataFrame, dataset_path: str, config: QcConfig = QcConfig()
) -> StreamingQuery:
    """Maintain ``cell_qc``: each cell's running QC metrics and whether they meet the manual cutoffs."""
    groups = {
        name: gene_matches(F.col("gene"), pattern)
        for name, pattern in GENE_GROUPS.items()
    }
    metrics = running_cell_sums(count_rows, {"counts": F.lit(True), **groups}).select(
        "cell_id",
        F.col("n_counts").alias("n_genes_by_counts"),
        "total_counts",
        *[
            percentage(F.col(f"total_{name}"), F.col("total_counts")).alias(
                f"pct_counts_{name}"
            )
            for name in groups
        ],
    )
    return start_upsert_sink(
        flag_cutoffs(metrics, config).drop("first_failed"),
        dataset_path,
        "cell_qc",
        ["cell_id"],
    )


def pair_modalities(
    rna_rows: DataFrame, protein_rows: DataFrame, dataset_path: str
) -> StreamingQuery:
    """Maintain ``paired_cells``: cells with an entry in both streams, regardless of arrival order."""
    is_rna = F.col("is_rna")
    rows = rna_rows.withColumn("is_rna", F.lit(True)).unionByName(
        protein_rows.withColumn("is_rna", F.lit(False))
    )
    # Prefix names by modality, since a gene and a protein may have the same name.
    rows = rows.withColumn("gene", F.expr("concat(if(is_rna, 'r', 'p'), gene)"))
    sums = running_cell_sums(rows, {"genes": is_rna, "proteins": ~is_rna}).filter(
        "n_genes > 0 AND n_proteins > 0"
    )
    paired = sums.withColumnsRenamed(
        {"total_genes": "rna_total", "total_proteins": "prot_total"}
    )
    return start_upsert_sink(paired, dataset_path, "paired_cells", ["cell_id"])
