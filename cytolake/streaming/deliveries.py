"""Streaming deduplication of count rows, using one bit of state per cell and gene.

Cells with adjacent ids share a block, whose state records the genes seen so far and the cells each was seen in.
A batch reads and writes only the state of its own blocks, and its rows are shuffled to them as bundles.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import BinaryType, StructField, StructType

from cytolake.streaming.bundles import (
    BLOCK_CELLS,
    pack_bundles,
    decode_entries,
    get_gene_indices,
    decode_genes,
    unpack_bundles,
)

SEEN_SCHEMA = "genes binary, seen binary"


def deduplicate_counts(count_rows: DataFrame) -> DataFrame:
    """Keep the first row of a stream for each ``cell_id`` and ``gene``. Null keys are treated as regular values."""
    return unpack_bundles(flag_new_entries(count_rows), "is_new").select(
        count_rows.columns
    )


def flag_new_entries(count_rows: DataFrame) -> DataFrame:
    """Return each block's bundles that contain new entries. The byte mask ``is_new`` is 1 for each first occurrence."""

    def deduplicate_block(
        _: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        seen = SeenEntries(state.getOption)
        changed = False
        for chunk in chunks:
            entries, bundle_indices = decode_entries(chunk["entries"])
            if (is_new := seen.admit(chunk, entries)).any():
                changed = True
                masks = [
                    mask.tobytes()
                    for mask in np.split(
                        is_new, np.flatnonzero(np.diff(bundle_indices)) + 1
                    )
                ]
                # Spark pads the output with object-dtype rows; pandas warns unless all columns have object dtype.
                yield chunk.assign(is_new=masks)[
                    np.bincount(bundle_indices, is_new) > 0
                ].astype(object)
        if changed:
            state.update(seen.saved())

    bundles = pack_bundles(count_rows)
    schema = StructType([*bundles.schema, StructField("is_new", BinaryType())])
    blocks = bundles.groupBy("block")
    return blocks.applyInPandasWithState(
        deduplicate_block, schema, SEEN_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


class SeenEntries:
    """Bitmap of the genes seen for each cell in a block. Starts empty or is restored from a ``SEEN_SCHEMA`` row."""

    def __init__(self, state_row: tuple[bytes, bytes] | None = None):
        genes, bits = map(zlib.decompress, state_row) if state_row else (b"[]", b"")
        self._numbers = {
            gene: gene_id for gene_id, gene in enumerate(json.loads(genes))
        }
        self._seen = np.unpackbits(np.frombuffer(bits, np.uint8)).view(bool)

    def saved(self) -> tuple[bytes, bytes]:
        genes = json.dumps(list(self._numbers)).encode()
        return zlib.compress(genes, 1), zlib.compress(np.packbits(self._seen), 1)

    def admit(self, bundles: pd.DataFrame, entries: np.ndarray) -> np.ndarray:
        """Record the entries as seen and return a mask of the first occurrence of each new (cell, gene) pair."""
        encoded_genes = decode_genes(
            bundles["names"], bundles["name_sizes"]
        ).dictionary_encode("encode")
        codes = np.asarray(encoded_genes.indices)
        genes = encoded_genes.dictionary.to_pylist()
        gene_ids = np.array(
            [self._numbers.setdefault(gene, len(self._numbers)) for gene in genes],
            np.int64,
        )
        self._seen = np.pad(
            self._seen, (0, len(self._numbers) * BLOCK_CELLS - len(self._seen))
        )
        bit_indices = (
            gene_ids[codes][get_gene_indices(entries)] * BLOCK_CELLS + entries["place"]
        )
        unique_bit_indices, first_indices = np.unique(bit_indices, return_index=True)
        is_new = np.zeros(len(entries), bool)
        is_new[first_indices] = ~self._seen[unique_bit_indices]
        self._seen[unique_bit_indices] = True
        return is_new
