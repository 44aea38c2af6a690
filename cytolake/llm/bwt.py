"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them by interleave refinement.

The merge follows Holt and McMillan (2014). As Egidi and Manzini (2017) showed, the pass that first
distinguishes two adjacent suffixes gives the length of their longest common prefix (LCP).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from cytolake.functions.arrays import concatenated_ranges
from cytolake.llm.texts import sizes_to_offsets, changes, find_runs, stable_argsort

# Three ranks and a position must fit in one 64-bit sort key.
MAX_SORTED_SYMBOLS = (1 << 16) - 256


class Shard(NamedTuple):
    """BWT of a group of strings, each terminated by a unique sentinel that sorts before all bytes.

    There is one row per suffix, in sorted order; row ``i`` is the sentinel of string ``i``.
    """

    preceding: bytes
    """The byte before each suffix."""
    heads: np.ndarray
    """Rows of the suffixes that span a whole string and so have no preceding byte."""
    lengths: np.ndarray


class Merge(NamedTuple):
    """Merged suffix order of several shards. String indices are global across shards."""

    string: np.ndarray
    position: np.ndarray
    common_prefix: np.ndarray
    """LCP with the previous suffix in bytes, capped at the merge depth."""


def transform(strings: Sequence[bytes], shard_sizes: np.ndarray) -> list[Shard]:
    """Compute the BWT of each consecutive group of strings.

    The total length of all strings, including sentinels, must not exceed ``MAX_SORTED_SYMBOLS``.
    """
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    string_offsets = sizes_to_offsets(lengths + 1)
    shard_offsets = sizes_to_offsets(shard_sizes)
    row_offsets = string_offsets[shard_offsets]
    text = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8)
    symbols = text.astype(np.uint64) + len(strings)
    symbols[string_offsets[1:] - 1] = np.arange(len(strings))

    suffixes = _sort_suffixes(symbols)
    shard_ids = np.repeat(
        np.arange(len(shard_sizes), dtype=np.uint16), np.diff(row_offsets)
    )
    suffixes = suffixes[np.argsort(shard_ids[suffixes], kind="stable")]
    is_string_start = np.zeros(len(text), bool)
    is_string_start[string_offsets[:-1]] = True
    preceding = text[suffixes - 1]
    heads = np.flatnonzero(is_string_start[suffixes])
    return [
        Shard(
            preceding[row_start:row_end].tobytes(),
            heads[start:end] - row_start,
            lengths[start:end],
        )
        for row_start, row_end, start, end in zip(
            row_offsets, row_offsets[1:], shard_offsets, shard_offsets[1:]
        )
    ]


def _sort_suffixes(ranks: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix tripling, re-sorting only the suffixes that are still tied."""
    if len(ranks) > MAX_SORTED_SYMBOLS:
        raise ValueError(
            f"At most {MAX_SORTED_SYMBOLS} symbols can be transformed at once"
        )
    suffixes = np.empty(len(ranks), np.int64)
    tied = rows = np.arange(len(ranks))
    prefix_len = 1
    while len(tied):
        second = ranks.take(tied + prefix_len, mode="clip")
        third = ranks.take(tied + 2 * prefix_len, mode="clip")
        keys = np.sort(
            ranks.take(tied) << 48 | second << 32 | third << 16 | tied.view(np.uint64)
        )
        suffixes[rows] = tied = (keys & 0xFFFF).view(np.int64)
        is_run_start = changes(keys >> 16)
        ranks[tied] = np.maximum.accumulate(rows * is_run_start).view(np.uint64)
        still_tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        tied = tied.take(still_tied)
        rows = rows.take(still_tied)
        prefix_len = 3 * prefix_len
    return suffixes


def merge(shards: Sequence[Shard], depth: int) -> Merge:
    """Sort the suffixes of all shards by their first ``depth`` bytes, using only the BWTs."""
    sizes = np.array([len(shard.preceding) for shard in shards])
    n_strings = np.array([len(shard.lengths) for shard in shards])
    row_offsets = sizes_to_offsets(sizes)[:-1]
    symbols = (
        np.frombuffer(b"".join(shard.preceding for shard in shards), np.uint8).astype(
            np.uint16
        )
        + 1
    )
    symbols[
        np.concatenate([shard.heads for shard in shards])
        + np.repeat(row_offsets, n_strings)
    ] = 0

    symbol_order = stable_argsort(
        np.repeat(np.arange(len(shards)) << 9, sizes) | symbols
    )
    lf_mapping = np.empty(len(symbols), np.int64)
    lf_mapping[symbol_order] = np.arange(len(symbols))
    interleave, lcp = _compute_interleave(
        symbols, symbols.take(symbol_order), lf_mapping, depth
    )

    lengths = np.concatenate([shard.lengths for shard in shards])
    locations = _locate_suffixes(
        lf_mapping, concatenated_ranges(row_offsets, n_strings), lengths
    ).take(interleave)
    return Merge(locations >> 32, locations & 0xFFFFFFFF, lcp)


def _compute_interleave(
    last_column: np.ndarray,
    first_column: np.ndarray,
    lf_mapping: np.ndarray,
    depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the interleave of the shards' rows and its LCP array.

    Symbols are byte values plus one, with 0 for sentinels; ``lf_mapping`` maps a row to that of the suffix
    one byte longer in the same shard. After pass ``h`` the interleave consists of blocks of rows that share
    their first ``h`` symbols, each identified by its start offset. A pass buckets rows by their preceding
    symbol, in interleave order, which splits the blocks of the longer suffixes. Only rows that have just
    changed block can cause a split, so only those are bucketed and each row is processed in just a few passes.
    """
    moved = np.argsort(first_column, kind="stable")
    first_symbols = first_column.take(moved)
    starts, sizes = find_runs(changes(first_symbols) | (first_symbols == 0))
    block_ids = np.empty(len(moved), np.int32)
    block_end = np.empty(len(moved), np.int32)
    lcp = np.full(len(moved), depth, np.int32)
    for prefix_len in range(depth):
        new_blocks = np.repeat(starts.astype(np.int32), sizes)
        block_ids[moved], block_end[starts], lcp[starts] = (
            new_blocks,
            starts + sizes,
            prefix_len,
        )
        if prefix_len + 1 == depth or not len(moved):
            break
        symbols = last_column.take(moved)
        bucket_order = np.argsort(symbols, kind="stable")[
            len(symbols) - np.count_nonzero(symbols) :
        ]
        rows = lf_mapping.take(moved.take(bucket_order))
        old_blocks = block_ids.take(rows)
        run_starts, sizes = find_runs(
            changes(old_blocks, new_blocks.take(bucket_order))
        )
        # Bucketed rows move to the end of their block, after the rows that were not bucketed.
        parents = old_blocks.take(run_starts)
        first_child, n_children = find_runs(changes(parents))
        bucketed_end = np.append(run_starts.take(first_child[1:]), len(rows))[
            : len(first_child)
        ]
        starts = run_starts + np.repeat(
            block_end.take(parents.take(first_child)) - bucketed_end, n_children
        )
        is_unmoved = starts == parents
        block_end[parents.take(first_child)] = (starts + is_unmoved * sizes).take(
            first_child
        )
        moved_runs = np.flatnonzero(~is_unmoved)
        moved = rows[np.repeat(~is_unmoved, sizes)]
        starts = starts.take(moved_runs)
        sizes = sizes.take(moved_runs)
    return stable_argsort(block_ids), lcp


def _locate_suffixes(
    lf_mapping: np.ndarray, sentinel_rows: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return ``string << 32 | position`` for each row by traversing all strings backwards at once via LF mapping."""
    longest_first = np.argsort(-lengths)
    rows = sentinel_rows[longest_first]
    end_locations = longest_first << 32 | lengths[longest_first]
    n_active = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max() + 1), "right"
    )
    locations = np.empty(len(lf_mapping), np.int64)
    for step, count in enumerate(n_active.tolist()):
        rows = rows[:count]
        locations[rows] = end_locations[:count] - step
        rows = lf_mapping.take(rows)
    return locations
