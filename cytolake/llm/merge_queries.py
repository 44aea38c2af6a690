"""Byte-level BPE implemented as SQL queries that each task runs in an in-memory DuckDB database.

A word is represented as one row per token, with the byte range it covers. Each step of the recursive query joins
adjacent tokens to the merge table and merges each word's leftmost lowest-ranked pair. A word is done when it has no
mergeable pairs. Decoding joins ids to the vocabulary and concatenates the bytes in order.

Naive encoding is quadratic in word length. Two optimizations avoid this without changing the result:

- Words are split between bytes that are never adjacent in any token.
- All occurrences of a pair are merged in one step when they are guaranteed to be the next merges.
"""

from __future__ import annotations

import base64
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cytolake.functions.arrays import flat, lengths, to_lists
from cytolake.llm.texts import Texts, batched, sizes_to_offsets

# Approximate batch size per query: word bytes when encoding, token ids when decoding.
BYTES_PER_QUERY = 1 << 18
IDS_PER_QUERY = 1 << 17
# A task resets its cache of encoded words once it exceeds this size.
MAX_KNOWN_BYTES = 32 << 20

# Positions leave a gap after each word, so joining on next.start = own.stop never crosses a word boundary.
MERGED_TOKENS_SQL = """
WITH RECURSIVE tokens(word, start, stop, id, done) AS (
    SELECT word, start, start + 1, id, false FROM single_bytes
    UNION ALL (
        WITH pairs AS MATERIALIZED (
            SELECT own.word, own.start, own.stop, next.stop AS pair_stop, rank, repeatable, own.id = next.id AS twin
            FROM tokens own JOIN tokens next ON next.start = own.stop
            JOIN merges ON pair = (own.id::BIGINT << 32 | next.id)
            WHERE NOT own.done AND NOT next.done
        ), minima AS MATERIALIZED (
            SELECT word, min(rank::BIGINT << 32 | start) AS leftmost FROM pairs GROUP BY word
        ), lowest AS MATERIALIZED (
            FROM pairs JOIN minima USING (word)
            WHERE if(repeatable, rank = leftmost >> 32, (rank::BIGINT << 32 | start) = leftmost)
        ), contracted AS MATERIALIZED (
            SELECT start, stop, pair_stop, rank FROM lowest WHERE NOT twin
            UNION ALL
            -- In a run of equal tokens the pairs overlap, and every other one is contracted.
            SELECT start, stop, pair_stop, rank
            FROM (SELECT *, start - (stop - start) * row_number() OVER (ORDER BY start) AS run FROM lowest WHERE twin)
            QUALIFY row_number() OVER (PARTITION BY word, run ORDER BY start) % 2 = 1
        )
        SELECT own.word, own.start, coalesce(head.pair_stop, own.stop), coalesce(head.rank, own.id), leftmost IS NULL
        FROM tokens own
        ANTI JOIN contracted tail ON tail.stop = own.start
        LEFT JOIN contracted head ON head.start = own.start
        LEFT JOIN minima ON minima.word = own.word
        WHERE NOT own.done
    )
)
SELECT start - word AS offset, id FROM tokens WHERE done ORDER BY start
"""

DECODED_BYTES_SQL = """
SELECT row, if(count(hex) = count(*), unhex(string_agg(hex, '' ORDER BY position)), NULL) AS bytes
FROM id_rows LEFT JOIN vocabulary USING (id) GROUP BY row
"""


class MergeTables(NamedTuple):
    """A rank file parsed into the tables ``vocabulary (id, token)`` and ``merges (pair, rank, repeatable)``.

    ``pair`` packs two 32-bit ids. A merge is ``repeatable`` if its result is not an input to a lower-ranked merge,
    which always holds in a trained vocabulary.
    """

    vocabulary: pa.Table
    merges: pa.Table

    @staticmethod
    def parse(rank_file: bytes) -> MergeTables:
        """Parse a rank file. Each line has a base64-encoded token and its rank, which is also its id."""
        fields = (line.split() for line in rank_file.splitlines() if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in fields}
        if any(bytes([byte]) not in ranks for byte in range(256)) or len(
            set(ranks.values())
        ) < len(ranks):
            raise ValueError(
                "A rank file must list all 256 single bytes, and no rank twice"
            )
        pairs = (
            (_find_final_merge(token, ranks), rank) for token, rank in ranks.items()
        )
        rows = [
            (ranks[pair[0]], ranks[pair[1]], rank)
            for pair, rank in pairs
            if len(pair) == 2
        ]
        left, right, rank = np.array(rows, np.int32).reshape(-1, 3).T
        used_by_lower_rank = np.isin(
            rank, np.concatenate([left[left > rank], right[right > rank]])
        )
        return MergeTables(
            pa.table(
                {
                    "id": pa.array(ranks.values(), pa.int32()),
                    "token": pa.array(ranks, pa.large_binary()),
                }
            ),
            pa.table(
                {
                    "pair": left.astype(np.int64) << 32 | right,
                    "rank": rank,
                    "repeatable": ~used_by_lower_rank,
                }
            ),
        )


def _find_final_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Apply BPE to a token's bytes until two parts remain, if possible. No other pair can merge into this token."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        adjacent_pairs = (parts[i] + parts[i + 1] for i in range(len(parts) - 1))
        candidates = [
            (ranks[pair], i, pair)
            for i, pair in enumerate(adjacent_pairs)
            if pair in ranks
        ]
        if not candidates:
            break
        _, i, pair = min(candidates)
        parts[i : i + 2] = [pair]
    return parts


def _connect_duckdb() -> duckdb.DuckDBPyConnection:
    """Open a single-threaded connection with spilling disabled, as a Spark task has one core and no dedicated disk."""
    return duckdb.connect(config={"threads": 1, "temp_directory": ""})


class WordEncoder:
    """Encodes the words of one partition, caching results so each distinct word is usually encoded only once."""

    def __init__(self, vocabulary: pa.Table, merges: pa.Table):
        self._database = _connect_duckdb()
        self._database.from_arrow(merges).create("merges")
        ids = np.asarray(vocabulary["id"])
        tokens = Texts.of(vocabulary["token"].to_pylist())
        # Seed the cache: a word in the vocabulary encodes to that token, regardless of what the merges would produce.
        self._tokens = self._known = pa.table(
            {"word": vocabulary["token"], "ids": to_lists(ids[:, None])}
        )

        data = np.frombuffer(tokens.data, np.uint8)
        is_single_byte = np.diff(tokens.offsets) == 1
        self._byte_ids = np.zeros(256, np.int32)
        self._byte_ids[data[tokens.offsets[:-1][is_single_byte]]] = ids[is_single_byte]
        inner_offsets = np.setdiff1d(np.arange(len(data)), tokens.offsets)
        self._adjacent = np.zeros((256, 256), bool)
        self._adjacent[data[inner_offsets - 1], data[inner_offsets]] = True

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a ``large_binary`` array of words, returning the flattened token ids and the token count per word."""
        if self._known.nbytes > self._tokens.nbytes + MAX_KNOWN_BYTES:
            self._known = self._tokens
        dict_encoded = words.dictionary_encode()
        cache_indices = np.array(
            pc.index_in(dict_encoded.dictionary, self._known["word"]).fill_null(-1)
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        for batch in batched(
            dict_encoded.dictionary.take(cache_misses).to_pylist(), len, BYTES_PER_QUERY
        ):
            new_entries = pa.table(
                {
                    "word": pa.array(batch, pa.large_binary()),
                    "ids": self._merge(Texts.of(batch)),
                }
            )
            self._known = pa.concat_tables([self._known, new_entries])
        ids = self._known["ids"].take(cache_indices).take(dict_encoded.indices)
        return flat(ids), lengths(ids)

    def _merge(self, words: Texts) -> pa.Array:
        data = np.frombuffer(words.data, np.uint8)
        is_boundary = np.concatenate(
            [[True], ~self._adjacent[data[:-1], data[1:]], [True]]
        )
        is_boundary[words.offsets] = True
        word_ids = np.cumsum(is_boundary[: len(data)], dtype=np.int32)
        offsets = np.arange(len(data), dtype=np.int32)
        rows = pa.table(
            {"word": word_ids, "start": offsets + word_ids, "id": self._byte_ids[data]}
        )
        merged = (
            self._database.register("single_bytes", rows)
            .execute(MERGED_TOKENS_SQL)
            .fetchnumpy()
        )
        return to_lists(
            merged["id"], np.diff(np.searchsorted(merged["offset"], words.offsets))
        )

    def close(self) -> None:
        self._database.close()


class IdDecoder:
    """Decodes the token ids of one partition into bytes."""

    def __init__(self, vocabulary: pa.Table):
        self._database = _connect_duckdb()
        self._database.from_arrow(vocabulary).project("id, hex(token) AS hex").create(
            "vocabulary"
        )

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes | None]:
        """Decode flattened ``ids``, with row lengths ``counts``, to bytes. Rows with an unknown id decode to None."""
        ends = sizes_to_offsets(counts)[1:]
        parts = [[] for _ in counts]
        for start in range(0, len(ids), IDS_PER_QUERY):
            batch_ids = ids[start : start + IDS_PER_QUERY]
            positions = np.arange(len(batch_ids), dtype=np.int32)
            row_indices = np.searchsorted(ends - start, positions, "right").astype(
                np.int32
            )
            self._database.register(
                "id_rows",
                pa.table({"row": row_indices, "position": positions, "id": batch_ids}),
            )
            for row_index, decoded in self._database.execute(
                DECODED_BYTES_SQL
            ).fetchall():
                parts[row_index].append(decoded)
        return [
            None if None in row_parts else b"".join(row_parts) for row_parts in parts
        ]

    def close(self) -> None:
        self._database.close()
