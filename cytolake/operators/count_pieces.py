"""Compact encoding of count rows to reduce shuffle size.

Each task packs its rows into "pieces", one per cell and batch. A piece stores the genes as a delimited string, and the
counts as small integers if they all fit. Unpacking uses only built-in functions, so the resulting matrix preserves the
partitioning of the pieces.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytolake.functions.arrays import coalesce_batches, to_lists
from cytolake.functions.names import column
from cytolake.functions.values import is_valid_count
from cytolake.runtime import lookup_with_broadcast_flag

ROWS_PER_BATCH = 500_000
SEPARATOR = "\t"

# Genes are stored in ``joined``, or in ``listed`` if any is null or contains the separator.
# Counts are stored in ``small``, or in ``exact`` if any cannot be represented as a smallint.
PIECE_FIELDS = {
    "joined": "string",
    "listed": "array<string>",
    "small": "array<smallint>",
    "exact": "array<double>",
}


def _pack_counts(count_rows: DataFrame, distinct: bool) -> DataFrame:
    """Pack the finite positive counts into one row per piece, without a shuffle."""
    valid_rows = count_rows.filter(
        is_valid_count(F.col("raw_count")) & F.isnotnull("cell_id")
    )
    valid_rows = valid_rows.selectExpr(
        "cell_id", "string(gene) AS gene", "double(raw_count) AS raw_count"
    )
    schema = ", ".join(map(" ".join, [valid_rows.dtypes[0], *PIECE_FIELDS.items()]))
    batch_size = ROWS_PER_BATCH
    pack = functools.partial(_pack_batch, distinct=distinct)
    return valid_rows.mapInArrow(
        lambda batches: map(pack, coalesce_batches(batches, batch_size)), schema
    )


def group_pieces_by_cell(
    count_rows: DataFrame, n_partitions: int | None = None
) -> DataFrame:
    """Collect each cell's finite positive counts into a ``pieces`` array, hash-partitioned by ``cell_id``."""
    pieces = _pack_counts(count_rows, distinct=True)
    # Repartition explicitly, or the aggregation would sort and spill each task's pieces before the shuffle.
    partitioned = (
        pieces.repartition(n_partitions, "cell_id")
        if n_partitions
        else pieces.repartition("cell_id")
    )
    return partitioned.groupBy("cell_id").agg(
        F.collect_list(F.struct(*PIECE_FIELDS)).alias("pieces")
    )


def join_cells(count_rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Inner join the ``cell_id``, ``gene`` and ``raw_count`` rows to ``cells`` on ``cell_id``, keeping duplicates.

    If ``cells`` is too large to broadcast, valid counts are packed before the shuffle. Only invalid counts are
    shuffled as individual rows.
    """
    rows = count_rows.selectExpr(
        "cell_id", "string(gene) AS gene", "double(raw_count) AS raw_count"
    )
    cell_lookup, is_broadcast = lookup_with_broadcast_flag(cells)
    if is_broadcast:
        return rows.join(cell_lookup, "cell_id")
    invalid_rows = rows.filter(~is_valid_count(F.col("raw_count")).eqNullSafe(True))
    invalid_pieces = invalid_rows.selectExpr(
        "cell_id", "array(gene) AS listed", "array(raw_count) AS exact"
    )
    pieces = _pack_counts(rows, distinct=False).unionByName(
        invalid_pieces, allowMissingColumns=True
    )
    joined = pieces.select("cell_id", F.struct(*PIECE_FIELDS).alias("_piece")).join(
        cell_lookup, "cell_id"
    )
    return joined.select(
        "cell_id",
        F.inline(_unpack_entries(F.col("_piece"))),
        *map(column, cells.drop("cell_id").columns),
    )


def _genes(piece: Column) -> Column:
    return F.coalesce(piece["listed"], F.split(piece["joined"], SEPARATOR))


def _counts(piece: Column) -> Column:
    return F.coalesce(piece["exact"], piece["small"].cast("array<double>"))


def _unpack_entries(piece: Column) -> Column:
    return F.arrays_zip(_genes(piece).alias("gene"), _counts(piece).alias("raw_count"))


def opened(rows: DataFrame) -> DataFrame:
    """Unpack the nullable ``pieces`` column into ``genes`` and ``counts`` arrays of distinct entries, sorted by gene."""

    def deduplicate_sorted(entries: Column) -> Column:
        return F.filter(
            entries, lambda entry, i: ~entry.eqNullSafe(F.get(entries, i - 1))
        )

    # Wrap the entries in a one-element array so that the sort is evaluated once rather than once per entry.
    merged = F.transform(
        F.array(F.sort_array(F.flatten(F.transform("pieces", _unpack_entries)))),
        deduplicate_sorted,
    )[0]
    rows = rows.withColumn("merged", F.when(F.size("pieces") > 1, merged))
    first_piece = F.get("pieces", 0)
    array_cols = {
        "genes": F.coalesce(F.col("merged")["gene"], _genes(first_piece), F.array()),
        "counts": F.coalesce(
            F.col("merged")["raw_count"], _counts(first_piece), F.array()
        ),
    }
    return rows.withColumns(array_cols).drop("pieces", "merged")


def _pack_batch(rows: pa.RecordBatch, distinct: bool = True) -> pa.RecordBatch:
    """Pack a batch into one piece per cell, with entries sorted by gene and count and deduplicated if ``distinct``."""
    cells = pc.dictionary_encode(rows["cell_id"])
    genes = pc.dictionary_encode(rows["gene"], "encode")
    gene_order = pc.array_sort_indices(genes.dictionary, null_placement="at_start")
    gene_names = genes.dictionary.take(gene_order)
    counts = np.asarray(rows["raw_count"])
    keys = (
        np.asarray(cells.indices).astype(np.int64) * len(gene_names)
        + np.argsort(gene_order)[np.asarray(genes.indices)]
    )
    order = np.argsort(keys)
    is_duplicate_key = np.diff(keys[order]) == 0
    if np.diff(counts[order])[is_duplicate_key].any():
        order = np.lexsort((counts, keys))
    if distinct:
        order = order[
            np.append(True, ~is_duplicate_key | (np.diff(counts[order]) != 0))
        ]
    (cell_idx, gene_idx), counts = (
        np.divmod(keys[order], len(gene_names)),
        counts[order],
    )

    def group_by_cell(values: np.ndarray, is_selected: np.ndarray) -> pa.ListArray:
        """Return a list of values for each selected cell, and null for the others."""
        grouped = to_lists(
            values[is_selected[cell_idx]], np.bincount(cell_idx) * is_selected
        )
        return pa.ListArray.from_arrays(
            grouped.offsets, grouped.values, mask=pa.array(~is_selected)
        )

    def decode_genes(codes: pa.ListArray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            codes.offsets, gene_names.take(codes.values), mask=codes.is_null()
        )

    needs_list = np.asarray(pc.match_substring(gene_names, SEPARATOR).fill_null(True))
    int16_counts = np.minimum(counts, np.iinfo(np.int16).max).astype(np.int16)
    can_concat = np.bincount(cell_idx, needs_list[gene_idx]) == 0
    fits_int16 = np.bincount(cell_idx, int16_counts != counts) == 0
    return pa.record_batch(
        {
            "cell_id": cells.dictionary,
            "joined": pc.binary_join(
                decode_genes(group_by_cell(gene_idx, can_concat)),
                pa.scalar(SEPARATOR, gene_names.type),
            ),
            "listed": decode_genes(group_by_cell(gene_idx, ~can_concat)),
            "small": group_by_cell(int16_counts, fits_int16),
            "exact": group_by_cell(counts, ~fits_int16),
        }
    )
