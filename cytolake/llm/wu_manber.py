"""Wu-Manber multi-pattern search for equal-length sequences of word ids."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cytolake.functions.arrays import concatenated_ranges
from cytolake.llm.texts import mix64

MAX_BLOCK_WORDS = 3
MAX_TABLE_BITS = 24
# The scan is vectorized across cursors, each covering a chunk of this many positions.
LANE_WORDS = 64


class Patterns(NamedTuple):
    words: np.ndarray
    """One distinct pattern per row."""
    shifts: np.ndarray
    """Shift table mapping a block hash to the distance the cursor can skip without missing a match."""
    bucket_keys: np.ndarray
    """Sorted keys with each pattern's suffix block hash in the high bits and its prefix hash in the low bits."""
    bucket_patterns: np.ndarray


def compile_patterns(words: np.ndarray) -> Patterns:
    """Build the shift table and the suffix-hash buckets."""
    n_patterns, length = words.shape
    block_size = _block_size(length)
    flat_words = words.ravel()
    shifts = np.full(
        1 << min(MAX_TABLE_BITS, words.size.bit_length() + 3),
        min(length - block_size + 1, 255),
        np.uint8,
    )
    ends = np.arange(1, n_patterns + 1) * length
    for distance in reversed(range(shifts[0])):
        shifts[_slots(flat_words, ends - distance, block_size, len(shifts))] = distance
    keys = _bucket_keys(flat_words, ends, length, len(shifts))
    order = np.argsort(keys)
    return Patterns(words, shifts, keys[order], order)


def search(
    patterns: Patterns, words: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and pattern id of every match within a text ``words[offsets[i]:offsets[i + 1]]``."""
    length = patterns.words.shape[1]
    ends = find_candidate_ends(patterns, words, offsets)
    keys = _bucket_keys(words, ends, length, len(patterns.shifts))
    left = np.searchsorted(patterns.bucket_keys, keys)
    counts = np.searchsorted(patterns.bucket_keys, keys, "right") - left
    starts = np.repeat(ends - length, counts)
    pattern_ids = patterns.bucket_patterns[concatenated_ranges(left, counts)]
    for position in range(length):
        is_match = words[starts + position] == patterns.words[pattern_ids, position]
        starts = starts[is_match]
        pattern_ids = pattern_ids[is_match]
    return starts, pattern_ids


def find_candidate_ends(
    patterns: Patterns, words: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the possible match end positions, which are those the shift table does not skip."""
    length = patterns.words.shape[1]
    n_chunks = -(-np.maximum(np.diff(offsets) - length + 1, 0) // LANE_WORDS)
    cursors = np.repeat(
        offsets[:-1] + length, n_chunks
    ) + LANE_WORDS * concatenated_ranges(0, n_chunks)
    limits = np.minimum(cursors + LANE_WORDS, np.repeat(offsets[1:] + 1, n_chunks))
    candidates = [cursors[:0]]
    while len(cursors):
        shifts = patterns.shifts[
            _slots(words, cursors, _block_size(length), len(patterns.shifts))
        ]
        candidates.append(cursors[shifts == 0])
        cursors = cursors + np.maximum(shifts, 1)
        is_active = cursors < limits
        cursors = cursors[is_active]
        limits = limits[is_active]
    return np.concatenate(candidates)


def _block_size(length: int) -> int:
    return min(MAX_BLOCK_WORDS, (length + 1) // 2)


def _slots(words: np.ndarray, ends: np.ndarray, size: int, n_slots: int) -> np.ndarray:
    """Hash the ``size`` words before each end position into ``[0, n_slots)``. ``n_slots`` must be a power of two."""
    hashes = np.zeros(len(ends), np.int64)
    for lookback in range(1, size + 1):
        hashes = mix64(hashes + words[ends - lookback], 1).view(np.int64)
    return hashes & (n_slots - 1)


def _bucket_keys(
    words: np.ndarray, ends: np.ndarray, length: int, n_slots: int
) -> np.ndarray:
    block_size = _block_size(length)
    return _slots(words, ends, block_size, n_slots) << 32 | _slots(
        words, ends - block_size, length - block_size, 1 << 32
    )
