"""Cache token ids by pre-token, so the tokenizer library encodes each distinct one about once per worker."""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

from cytolake.functions.arrays import concatenated_ranges
from cytolake.llm.texts import Texts, sizes_to_offsets, span_hashes
from cytolake.llm.vocabularies import Vocabulary, read_vocabulary
from cytolake.sources.files import HadoopFileSystem

# A worker's cache is cleared when it outgrows this many pieces or token ids.
MAX_CACHED_PIECES = 1 << 20
MAX_CACHED_IDS = 1 << 23
PIECES_PER_LOOKUP = 1 << 17
PIECES_PER_LIBRARY_CALL = 256


class Pieces(NamedTuple):
    """Pre-tokens stored as spans of a shared buffer. Piece ``i`` is ``data[starts[i]:ends[i]]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def subset(self, rows: np.ndarray | slice) -> Pieces:
        return Pieces(self.data, self.starts[rows], self.ends[rows], self.hashes[rows])


class HashTable(NamedTuple):
    """An open-addressing hash table from odd 64-bit hashes to non-negative integers, backed by two flat arrays."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def with_room_for(cls, n_entries: int, dtype: type) -> HashTable:
        n_slots = 2 << max(n_entries - 1, 1).bit_length()
        return cls(np.zeros(n_slots, np.uint64), np.full(n_slots, -1, dtype))

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """Find each hash's slot by linear probing, or the first empty slot if the hash is absent."""
        mask = len(self.keys) - 1
        slots = (hashes >> 1).view(np.int64) & mask
        probing = np.flatnonzero(self.keys.take(slots) != hashes)
        while len(probing := probing[self.keys.take(slots[probing]) != 0]):
            slots[probing] = (slots[probing] + 1) & mask
            probing = probing[self.keys.take(slots[probing]) != hashes[probing]]
        return slots

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or -1 if it is absent."""
        return self.values.take(self._slots(hashes))

    def put(self, hashes: np.ndarray, values: np.ndarray) -> None:
        while len(hashes):
            slots = self._slots(hashes)
            self.keys[slots] = hashes
            is_inserted = self.keys[slots] == hashes
            self.values[slots[is_inserted]] = values[is_inserted]
            hashes = hashes[~is_inserted]
            values = values[~is_inserted]


class Encoder:
    """A tokenizer with a bounded pre-token cache. Produces the library's token ids, without adding special tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._forget()

    def cut(self, texts: Texts) -> tuple[Pieces, np.ndarray]:
        """Pre-tokenise valid UTF-8 texts, returning the pieces and the index of each text's first piece."""
        data, starts, ends = self._vocabulary.cut(texts)
        return Pieces(
            data, starts, ends, span_hashes(data, starts, ends) | 1
        ), np.searchsorted(starts, texts.offsets)

    def lengths(self, pieces: Pieces) -> np.ndarray:
        """Return the token count of each piece."""
        return np.concatenate(
            [pieces.starts[:0], *(lengths for _, lengths in self._cached(pieces))]
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and their offsets: the start of each text, then the end of the last."""
        pieces, piece_offsets = self.cut(texts)
        token_ids = [self._ids[:0]]
        all_lengths = [piece_offsets[:0]]
        for offsets, lengths in self._cached(pieces):
            token_ids.append(self._ids.take(concatenated_ranges(offsets, lengths)))
            all_lengths.append(lengths)
        return (
            np.concatenate(token_ids),
            sizes_to_offsets(np.concatenate(all_lengths))[piece_offsets],
        )

    def _forget(self) -> None:
        self._table = HashTable.with_room_for(MAX_CACHED_PIECES, np.int64)
        self._ids = np.empty(MAX_CACHED_IDS, "<u4")
        self._n_pieces = self._n_ids = 0

    def _cached(self, pieces: Pieces) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the cache offset and length of each piece's token ids in batches, encoding any cache misses.

        A batch is only valid until the next one is requested, because the cache may be cleared in between.
        """
        for batch_start in range(0, len(pieces.starts), PIECES_PER_LOOKUP):
            batch = pieces.subset(slice(batch_start, batch_start + PIECES_PER_LOOKUP))
            if (
                self._n_pieces + len(batch.starts) > MAX_CACHED_PIECES
                or self._n_ids > MAX_CACHED_IDS
            ):
                self._forget()
            entries = self._table.get(batch.hashes)
            misses = np.flatnonzero(entries < 0)
            self._learn(
                batch.subset(
                    misses[np.unique(batch.hashes[misses], return_index=True)[1]]
                )
            )
            entries[misses] = self._table.get(batch.hashes[misses])
            yield entries >> 32, entries & 0xFFFFFFFF

    def _learn(self, pieces: Pieces) -> None:
        words = [
            pieces.data[start:end].decode()
            for start, end in zip(pieces.starts.tolist(), pieces.ends.tolist())
        ]
        token_ids = []
        lengths = np.zeros(len(words), np.int64)
        for batch_start in range(0, len(words), PIECES_PER_LIBRARY_CALL):
            batch_slice = slice(batch_start, batch_start + PIECES_PER_LIBRARY_CALL)
            batch_ids, lengths[batch_slice] = self._vocabulary.encode(
                words[batch_slice]
            )
            token_ids += batch_ids
        if self._n_ids + len(token_ids) > len(self._ids):
            self._ids = np.resize(self._ids, self._n_ids + len(token_ids))
        self._ids[self._n_ids : self._n_ids + len(token_ids)] = token_ids
        self._table.put(
            pieces.hashes,
            (self._n_ids + sizes_to_offsets(lengths)[:-1]) << 32 | lengths,
        )
        self._n_pieces += len(words)
        self._n_ids += len(token_ids)


def read_tokenizer_file(spark: SparkSession, tokenizer_file: str) -> bytes:
    """Read a tokenizer file, resolving a bare file name against ``$TOKENIZER_DIR``."""
    if "/" not in tokenizer_file:
        tokenizer_file = "file://" + os.path.abspath(
            os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
        )
    return HadoopFileSystem(spark).read_bytes(tokenizer_file)


def broadcast_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Broadcast a tokenizer file to the workers."""
    return spark.sparkContext.broadcast(
        {"name": tokenizer_file, "content": read_tokenizer_file(spark, tokenizer_file)}
    )


def get_worker_encoder(broadcast: Broadcast) -> Encoder:
    """Return this worker's encoder, cached in the worker's copy of the broadcast so it is reused across tasks."""
    if "encoder" not in broadcast.value:
        broadcast.value["encoder"] = Encoder(
            read_vocabulary(broadcast.value["name"], broadcast.value["content"])
        )
    return broadcast.value["encoder"]
