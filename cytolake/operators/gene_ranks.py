"""Exact rank sums within genes. Values are shuffled as packed binary chunks, one per gene and batch of cells.

Spark therefore shuffles and sorts one row per chunk rather than per value, and a task ranks one gene at a time.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cytolake.functions.arrays import coalesce_batches

VALUES_PER_RUN = 2_000_000

KEY_TYPES = {"gene": pa.string(), "bin": pa.int32()}


def compute_group_rank_sums(
    values: DataFrame, keys: list[str], rank_cols: list[str], n_partitions: int
) -> DataFrame:
    """Return ``n_stored``, ``total`` and rank sums per ``keys`` and ``kind``, ranking within each group of ``keys``.

    The keys are ``gene`` and, optionally, ``bin``. The keys and ``norm_data`` are either scalars or parallel arrays.
    Each of ``rank_cols`` is 1 for the rows included in that ranking and 0 otherwise. Ties get their average rank.
    """
    key_schema = ", ".join(
        f"{key} {'string' if key == 'gene' else 'int'}" for key in keys
    )
    values_per_batch = VALUES_PER_RUN

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coalesced = coalesce_batches(
            batches,
            values_per_batch,
            lambda batch: len(_flatten_if_list(batch["norm_data"])),
        )
        return (_pack_groups(batch, keys, rank_cols) for batch in coalesced)

    chunks = values.select(*keys, "kind", "norm_data", *rank_cols).mapInArrow(
        pack_batches, f"{key_schema}, kinds binary, norm_data binary, covered binary"
    )
    sum_schema = ", ".join(f"{name} double" for name in ("total", *rank_cols))
    sorted_chunks = chunks.repartition(n_partitions, *keys).sortWithinPartitions(*keys)
    return sorted_chunks.mapInArrow(
        lambda batches: _rank_groups(batches, keys, rank_cols),
        f"{key_schema}, kind bigint, n_stored bigint, {sum_schema}",
    )


def _flatten_if_list(column: pa.Array) -> pa.Array:
    return column.flatten() if pa.types.is_list(column.type) else column


def _pack_groups(
    batch: pa.RecordBatch, keys: list[str], rank_cols: list[str]
) -> pa.RecordBatch:
    """Pack a batch into one row per group. Values are sorted by kind so that the ``kinds`` column compresses well."""
    batch = batch.sort_by("kind")
    values, key_arrays = batch["norm_data"], {
        key: _flatten_if_list(batch[key]) for key in keys
    }
    row_idx = (
        np.asarray(pc.list_parent_indices(values))
        if pa.types.is_list(values.type)
        else np.arange(len(batch))
    )
    group_ids = np.zeros(len(row_idx), np.int64)
    for key_array in key_arrays.values():
        encoded = pc.dictionary_encode(key_array, "encode")
        group_ids = group_ids * len(encoded.dictionary) + np.asarray(encoded.indices)
    # Downcast because NumPy uses radix sort for small integer types.
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max())), kind="stable"
    )
    starts = np.flatnonzero(np.diff(group_ids[order], prepend=-1))
    row_idx = row_idx[order]

    def to_binary_array(array: np.ndarray) -> pa.Array:
        offsets = (np.append(starts, len(array)) * array[:1].nbytes).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(array)]
        )

    payloads = {
        "kinds": np.asarray(batch["kind"]).astype(np.int64)[row_idx],
        "norm_data": np.asarray(_flatten_if_list(values)).astype(float)[order],
        "covered": np.column_stack(
            [np.asarray(batch[name]) == 1 for name in rank_cols]
        ).take(row_idx, axis=0),
    }
    key_arrays = {
        key: key_array.take(order[starts]) for key, key_array in key_arrays.items()
    }
    return pa.record_batch(
        key_arrays | {name: to_binary_array(array) for name, array in payloads.items()}
    )


def _rank_groups(
    batches: Iterator[pa.RecordBatch], keys: list[str], rank_cols: list[str]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for group_key, chunks in itertools.groupby(rows, lambda row: row[: len(keys)]):
        kinds, values, masks = (
            b"".join(column) for column in list(zip(*chunks))[len(keys) :]
        )
        values = np.frombuffer(values)
        order = np.argsort(values)
        values, masks = (
            values[order],
            np.frombuffer(masks, bool).reshape(len(values), -1)[order],
        )
        encoded = pc.dictionary_encode(pa.array(np.frombuffer(kinds, np.int64)))
        kind_idx = np.asarray(encoded.indices)[order]
        tie_group = np.cumsum(np.append(False, values[1:] != values[:-1]))

        sums = {
            "kind": encoded.dictionary,
            "n_stored": np.bincount(kind_idx),
            "total": np.bincount(kind_idx, values),
        }
        for name, mask in zip(rank_cols, masks.T):
            tie_counts = np.bincount(tie_group, mask)
            sums[name] = np.bincount(
                kind_idx, (np.cumsum(tie_counts) - (tie_counts - 1) / 2)[tie_group]
            )
        key_values = {
            key: pa.scalar(value, KEY_TYPES[key]) for key, value in zip(keys, group_key)
        }
        yield pa.record_batch(
            {
                key: pa.repeat(value, len(sums["kind"]))
                for key, value in key_values.items()
            }
            | sums
        )
