"""Conversions between Arrow columns and NumPy arrays, and indexing helpers for UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructType

# Approximate number of elements in a task's dense working array.
DENSE_BLOCK_SIZE = 2_000_000
# Vector pairs per chunk, sized to fit in the CPU cache.
CACHED_PAIRS = 1024

ArrowColumn = pa.Array | pa.ChunkedArray


def flat(column: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a NumPy array, preserving order."""
    return np.asarray(pc.list_flatten(column))


def lengths(column: ArrowColumn) -> np.ndarray:
    return np.asarray(pc.list_value_length(column))


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a column of equal-length lists to a 2D array."""
    values = flat(column)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def to_lists(values: np.ndarray, sizes: np.ndarray | None = None) -> pa.Array:
    """Build a list column from matrix rows, or from flat values split into lists of the given sizes."""
    if sizes is None:
        sizes = np.full(len(values), values.shape[1])
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(values).ravel())


def to_coo_entries(batch: pa.RecordBatch | pa.Table, layer: str, genes: pa.Array):
    """Return the stored entries for ``genes`` in COO format: row indices, indices into ``genes``, and values."""
    gene_idx = np.asarray(
        pc.index_in(pc.list_flatten(batch["genes"]), value_set=genes).fill_null(-1)
    )
    row_idx = np.repeat(np.arange(batch.num_rows), lengths(batch["genes"]))
    is_matched = gene_idx >= 0
    return row_idx[is_matched], gene_idx[is_matched], flat(batch[layer])[is_matched]


def split_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each slice fits in a dense working array with ``width`` columns."""
    max_rows = max(1, DENSE_BLOCK_SIZE // max(width, 1))
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch],
    size: int,
    size_fn: Callable[[pa.RecordBatch], int] = len,
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until their total size, according to ``size_fn``, reaches ``size``.

    The final batch may be smaller, and is dropped if its size is 0.
    """
    buffer, buffered_size = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_size += size_fn(batch)
        if buffered_size >= size:
            yield pa.concat_batches(buffer)
            buffer, buffered_size = [], 0
    if buffered_size:
        yield pa.concat_batches(buffer)


def with_vector_column(
    df: DataFrame,
    name: str,
    compute_fn: Callable[[pa.RecordBatch], np.ndarray],
    keep: Sequence[str],
    width: int = 1,
) -> DataFrame:
    """Select the ``keep`` columns and add a vector column ``name``, computed per Arrow batch.

    ``compute_fn`` returns a matrix with one row per input row. ``width`` is the number of columns in its
    working arrays and determines the batch size.
    """

    def append_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, width):
            yield batch.select(keep).append_column(name, to_lists(compute_fn(batch)))

    schema = StructType([df.schema[column] for column in keep]).add(
        name, ArrayType(DoubleType())
    )
    return df.mapInArrow(append_vectors, schema.toNullable())


def position_in_run(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of equal keys. Keys must be non-negative integers."""
    sizes = np.bincount(sorted_keys)
    return np.arange(len(sorted_keys)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def argsort_by_distance(
    groups: np.ndarray, distances: np.ndarray, tiebreakers: np.ndarray
) -> np.ndarray:
    """Return the indices that sort by ``groups``, then ``distances``, then ``tiebreakers``.

    Groups must be small non-negative integers, and distances must be non-negative.

    Sorting plain integers is many times faster than ``lexsort``, so the group, the high bits of the distance
    and the index are packed into one sort key. Only elements that tie on the first two fall back to ``lexsort``.
    """
    index_bits = len(groups).bit_length()
    group_bits = int(groups.max(initial=0)).bit_length()
    high_bits = distances.view(np.int64) >> (group_bits + index_bits)
    packed = np.sort(
        groups.astype(np.int64) << (63 - group_bits)
        | high_bits << index_bits
        | np.arange(len(groups))
    )
    order = packed & ((1 << index_bits) - 1)
    is_tied = np.diff(packed >> index_bits) == 0
    tied_positions = np.flatnonzero(
        np.append(is_tied, False) | np.append(False, is_tied)
    )
    tied_idx = order[tied_positions]
    order[tied_positions] = tied_idx[
        np.lexsort((tiebreakers[tied_idx], distances[tied_idx], groups[tied_idx]))
    ]
    return order


def concatenated_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with one matrix product. Fast, but subject to rounding error."""
    left = np.column_stack(
        [left, np.einsum("ij,ij->i", left, left), np.ones(len(left))]
    )
    right = np.column_stack(
        [-2 * right, np.ones(len(right)), np.einsum("ij,ij->i", right, right)]
    )
    return left @ right.T


def paired_distances(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute row-wise distances between ``left[left_idx]`` and ``right[right_idx]``, exactly 0 for equal vectors."""
    distances = np.empty(len(left_idx))
    for start in range(0, len(left_idx), CACHED_PAIRS):
        chunk = slice(start, start + CACHED_PAIRS)
        diffs = left.take(left_idx[chunk], axis=0)
        diffs -= right.take(right_idx[chunk], axis=0)
        distances[chunk] = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
    return distances
