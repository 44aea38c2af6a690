"""Pack count rows into bundles by cell block, so that a stream shuffles, sorts and passes to pandas only a few rows.

A streaming ``groupBy`` would keep its lists as state, so each task packs its input rows locally. This also
deduplicates them before the shuffle. Gene names are packed as bytes too, to avoid one pandas object per name.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A block contains the cells whose ids differ only in the lowest BLOCK_BITS bits. Checkpoints depend on this value.
BLOCK_BITS = 7
BLOCK_CELLS = 1 << BLOCK_BITS
ROWS_PER_PACKING = 1 << 19

# A bundle's entries follow the order of its genes; ``opens`` flags the first entry of each gene.
ENTRY = np.dtype(
    [("opens", "?"), ("place", "u1"), ("missing", "?"), ("raw_count", "<f8")]
)

# ``names`` holds the concatenated gene names and ``name_sizes`` their byte lengths (-1 for null).
_CONTENTS = ("names", "name_sizes", "entries")
_BUNDLE_FIELDS = ", ".join(f"{name} binary" for name in _CONTENTS)
_ROW_FIELDS = "place smallint, gene string, raw_count double"
_MATRIX_FIELDS = "place smallint, genes array<string>, counts array<double>"


def pack_bundles(count_rows: DataFrame) -> DataFrame:
    """Pack ``cell_id``, ``gene`` and ``raw_count`` into ``block``, ``names``, ``name_sizes`` and ``entries``.

    All other columns are preserved and act as grouping keys. Each bundle is deduplicated by cell and gene, keeping
    the first row. Null is treated as a regular value throughout.
    """
    label_cols = [
        name
        for name in count_rows.columns
        if name not in ("cell_id", "gene", "raw_count")
    ]
    cell_offset = F.coalesce(
        F.col("cell_id").bitwiseAND(BLOCK_CELLS - 1), F.lit(0)
    ).cast("smallint")
    block_rows = count_rows.withColumns(
        {"block": F.shiftright("cell_id", BLOCK_BITS), "place": cell_offset}
    ).drop("cell_id")
    keys = ["block", *label_cols]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            yield from _pack_table(table, keys).to_batches()

    return block_rows.mapInArrow(
        pack, _extend_schema(block_rows.select(keys), _BUNDLE_FIELDS)
    )


def unpack_bundles(
    bundles: DataFrame, mask_col: str, *, faulty_only: bool = False
) -> DataFrame:
    """Return count rows for the entries whose byte in the binary column ``mask_col`` is 1.

    With ``faulty_only``, return only rows whose count is null, non-finite or negative.
    """
    keys_df = bundles.drop(*_CONTENTS, mask_col)
    keys = keys_df.columns
    max_entries = ROWS_PER_PACKING

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, max_entries):
            entries, bundle_indices, genes, selected = _decode_batch(batch, mask_col)
            if faulty_only:
                selected = selected & ~(
                    _is_finite(entries) & (entries["raw_count"] >= 0)
                )
            selected = np.flatnonzero(selected)
            genes = genes.take(get_gene_indices(entries)[selected])
            entries = entries[selected]
            counts = pa.array(
                entries["raw_count"].copy(), mask=entries["missing"].copy()
            )
            values = {
                "place": entries["place"].astype(np.int16),
                "gene": genes,
                "raw_count": counts,
            }
            yield pa.record_batch(
                {key: batch[key].take(bundle_indices[selected]) for key in keys}
                | values
            )

    return _with_cell_id(
        bundles.mapInArrow(unpack, _extend_schema(keys_df, _ROW_FIELDS))
    )


def bundles_to_matrix_rows(
    bundles: DataFrame, mask_col: str, label_col: str
) -> DataFrame:
    """Group finite positive counts selected by ``mask_col`` into ``cell_id``, ``label_col``, ``genes`` and ``counts``.

    There is no shuffle, so a cell may have multiple rows unless all bundles of its block are in the same batch.
    """
    keys = ["block", label_col]
    max_entries = ROWS_PER_PACKING

    def group_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, max_entries):
            entries, bundle_indices, genes, selected = _decode_batch(batch, mask_col)
            selected = np.flatnonzero(
                selected & _is_finite(entries) & (entries["raw_count"] > 0)
            )
            cell_keys = (
                _compute_group_ids(pa.table(batch), keys)[bundle_indices] * BLOCK_CELLS
                + entries["place"]
            )
            order = selected[np.argsort(cell_keys[selected], kind="stable")]
            bounds = (
                np.flatnonzero(np.diff(cell_keys[order], prepend=-1, append=-1))
                if len(order)
                else np.zeros(1, int)
            )
            first_indices, offsets = order[bounds[:-1]], bounds.astype(np.int32)
            values = {
                "place": entries["place"][first_indices].astype(np.int16),
                "genes": pa.ListArray.from_arrays(
                    offsets, genes.take(get_gene_indices(entries)[order])
                ),
                "counts": pa.ListArray.from_arrays(
                    offsets, entries["raw_count"][order]
                ),
            }
            yield pa.record_batch(
                {key: batch[key].take(bundle_indices[first_indices]) for key in keys}
                | values
            )

    matrix_rows = bundles.mapInArrow(
        group_by_cell, _extend_schema(bundles.select(keys), _MATRIX_FIELDS)
    )
    return _with_cell_id(matrix_rows).select("cell_id", label_col, "genes", "counts")


def decode_entries(buffers: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the decoded entries of the given bundles and the bundle index of each entry."""
    buffers = list(buffers)
    sizes = np.array([len(buffer) // ENTRY.itemsize for buffer in buffers], np.int64)
    return np.frombuffer(b"".join(buffers), ENTRY), np.arange(len(buffers)).repeat(
        sizes
    )


def decode_genes(names: Iterable[bytes], name_sizes: Iterable[bytes]) -> pa.Array:
    """Decode the gene names of the given bundles, concatenated in bundle order."""
    sizes = np.frombuffer(b"".join(name_sizes), np.int32)
    offsets = np.append(0, np.cumsum(np.maximum(sizes, 0))).astype(np.int32)
    buffers = np.packbits(sizes >= 0, bitorder="little"), offsets, b"".join(names)
    return pa.Array.from_buffers(
        pa.string(), len(sizes), list(map(pa.py_buffer, buffers))
    )


def get_gene_indices(entries: np.ndarray) -> np.ndarray:
    """Return each entry's index into the output of ``decode_genes`` for the same bundles."""
    return np.cumsum(entries["opens"]) - 1


def _decode_batch(
    batch: pa.RecordBatch, mask_col: str
) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Decode a batch of bundles into entries, their bundle indices, gene names and the selection mask."""
    genes = decode_genes(batch["names"].to_pylist(), batch["name_sizes"].to_pylist())
    return (
        *decode_entries(batch["entries"].to_pylist()),
        genes,
        np.frombuffer(b"".join(batch[mask_col].to_pylist()), bool),
    )


def _is_finite(entries: np.ndarray) -> np.ndarray:
    return ~entries["missing"] & np.isfinite(entries["raw_count"])


def _with_cell_id(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "cell_id", F.shiftleft("block", BLOCK_BITS) + F.col("place")
    ).drop("block", "place")


def _extend_schema(df: DataFrame, fields: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(fields)]).toNullable()


def _split_batches(
    batches: Iterable[pa.RecordBatch], max_entries: int
) -> Iterator[pa.RecordBatch]:
    """Split batches of bundles into chunks that exceed ``max_entries`` by less than one bundle."""
    for batch in batches:
        chunk_ids = np.cumsum(pc.binary_length(batch["entries"]), dtype=np.int64) // (
            max_entries * ENTRY.itemsize
        )
        for start, end in itertools.pairwise(
            np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
        ):
            yield batch.slice(start, end - start)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered_batches, n_buffered_rows = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        n_buffered_rows += batch.num_rows
        if n_buffered_rows >= ROWS_PER_PACKING:
            yield pa.Table.from_batches(buffered_batches)
            buffered_batches, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.Table.from_batches(buffered_batches)


def _pack_table(rows: pa.Table, keys: list[str]) -> pa.Table:
    bundle_ids = _compute_group_ids(rows, keys)
    cell_offsets = rows["place"].to_numpy()
    bundle_gene_keys = bundle_ids * rows.num_rows + _dictionary_encode(rows["gene"])
    _, order = np.unique(
        bundle_gene_keys * BLOCK_CELLS + cell_offsets, return_index=True
    )

    is_gene_start = np.diff(bundle_gene_keys[order], prepend=-1) > 0
    counts = rows["raw_count"].take(order)
    entries = np.rec.fromarrays(
        [
            is_gene_start,
            cell_offsets[order],
            counts.is_null().to_numpy(),
            counts.to_numpy(),
        ],
        dtype=ENTRY,
    )
    starts = np.flatnonzero(np.diff(bundle_ids[order], prepend=-1))
    entry_offsets = np.append(starts, len(order)).astype(np.int32)
    gene_offsets = np.searchsorted(np.flatnonzero(is_gene_start), entry_offsets).astype(
        np.int32
    )
    genes = rows["gene"].take(order[is_gene_start]).combine_chunks()
    names = pc.binary_join(
        pa.ListArray.from_arrays(gene_offsets, genes.fill_null("")), ""
    ).cast(pa.binary())
    name_sizes = _to_binary_array(
        pc.binary_length(genes).fill_null(-1).to_numpy(), gene_offsets
    )
    key_table = rows.select(keys).take(order[starts])
    return pa.table(
        [
            *key_table.columns,
            names,
            name_sizes,
            _to_binary_array(entries, entry_offsets),
        ],
        [*keys, *_CONTENTS],
    )


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one element per slice of ``values`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _compute_group_ids(rows: pa.Table, keys: list[str]) -> np.ndarray:
    """Return each row's group id, one per distinct key combination and less than the row count."""
    group_ids = np.zeros(rows.num_rows, np.int64)
    for key in keys:
        group_ids = _dictionary_encode(
            pa.chunked_array(
                [group_ids * rows.num_rows + _dictionary_encode(rows[key])]
            )
        )
    return group_ids


def _dictionary_encode(column: pa.ChunkedArray) -> np.ndarray:
    """Encode each value, including null, as an integer less than the column's length."""
    return np.asarray(
        column.combine_chunks().dictionary_encode("encode").indices, np.int64
    )
