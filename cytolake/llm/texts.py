"""Many texts as one run of bytes, and the hashing and index arithmetic that task functions do on it."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import xxhash

# Texts are worked on in batches of about this size, so that work arrays stay in the processor's caches.
BATCH_BYTES = 1 << 19
# Longer spans are rare, and are hashed one by one.
SHORT_SPAN_BYTES = 32
ASCII_WHITESPACE = b" \t\n\v\f\r"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)

Item = TypeVar("Item")


class Texts(NamedTuple):
    """Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> Texts:
        return cls(
            b"".join(texts),
            sizes_to_offsets(np.fromiter(map(len, texts), np.int64, len(texts))),
        )

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The text that each byte position lies in."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def among(self, wanted: bytes) -> np.ndarray:
        """Whether each byte is one of ``wanted``."""
        table = np.zeros(256, bool)
        table[list(wanted)] = True
        return np.frombuffer(self.data.translate(table.tobytes()), bool)

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of ``inside`` bytes that stay within a text."""
        joined = np.zeros(len(inside) + 1, bool)
        joined[1:-1] = inside[1:] & inside[:-1]
        joined[self.offsets] = False
        return (
            np.flatnonzero(inside & ~joined[:-1]),
            np.flatnonzero(inside & ~joined[1:]) + 1,
        )


def batched(
    items: Iterable[Item], size_of: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Consecutive items in lists whose sizes add up to ``limit`` at most. A larger item comes alone."""
    batch, total = [], 0
    for item in items:
        size = size_of(item)
        if batch and total + size > limit:
            yield batch
            batch, total = [], 0
        batch.append(item)
        total += size
    if batch:
        yield batch


def text_batches(column: pa.Array) -> Iterator[tuple[slice, Texts]]:
    """A binary column without nulls in cache-sized batches, each with the rows that it holds."""
    first = 0
    for batch in batched((value.as_py() for value in column), len, BATCH_BYTES):
        yield slice(first, first + len(batch)), Texts.of(batch)
        first += len(batch)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before. The first does."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def find_runs(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First rows and sizes of the runs that start wherever ``begins`` is true."""
    firsts = np.flatnonzero(begins)
    sizes = np.empty_like(firsts)
    np.subtract(firsts[1:], firsts[:-1], out=sizes[:-1])
    sizes[-1:] = len(begins) - firsts[-1:]
    return firsts, sizes


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable argsort of unsigned 32-bit keys, as one sort of plain integers, which is several times faster."""
    packed = keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & 0xFFFFFFFF).view(np.int64)


def mix64(values: np.ndarray, passes: int = 2) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    mixed = values.view(np.uint64)
    for _ in range(passes):
        mixed = mixed * _ODD_MULTIPLIER
        mixed ^= mixed >> 32
    return mixed


def _sliding_uint64(data: bytes) -> np.ndarray:
    """Element ``i`` is the eight bytes from position ``i`` on, as a little-endian number."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``."""
    words = _sliding_uint64(data)
    sizes = ends - starts
    hashes = mix64(
        mix64(sizes, 1) ^ (words[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip"))
    )
    longer = np.flatnonzero(sizes > 8)
    for done in range(8, SHORT_SPAN_BYTES, 8):
        left = sizes[longer] - done
        hashes[longer] = mix64(
            hashes[longer]
            ^ (words[starts[longer] + done] & _LOW_BYTE_MASKS.take(left, mode="clip"))
        )
        longer = longer[left > 8]
    spans = zip(starts[longer].tolist(), ends[longer].tolist())
    hashes[longer] = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[start:end]) for start, end in spans), np.uint64
    )
    return hashes


def window_hashes(data: bytes, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` bytes from every position at which so many are left."""
    covered = min(width, 8)
    hashes = (
        _sliding_uint64(data)[: max(len(data) - covered + 1, 0)]
        & _LOW_BYTE_MASKS[covered]
    )
    while covered < width:
        step = min(covered, width - covered)
        hashes = mix64(hashes[:-step], 1) + hashes[step:]
        covered += step
    return mix64(hashes, 1)
