"""Running sums per cell over a stream whose rows may be redelivered at any time.

The state holds no count rows, only the deduplication state and the sums for each block of cells.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cytolake.functions.values import is_valid_count
from cytolake.streaming.bundles import (
    BLOCK_BITS,
    BLOCK_CELLS,
    pack_bundles,
    decode_entries,
)
from cytolake.streaming.deliveries import SEEN_SCHEMA, SeenEntries

_STATE_SCHEMA = f"{SEEN_SCHEMA}, sums binary"


def running_cell_sums(count_rows: DataFrame, groups: Mapping[str, Column]) -> DataFrame:
    """Return an update-mode stream of ``cell_id`` with ``n_<name>`` and ``total_<name>`` per named row condition.

    These are the number and the sum of the cell's finite positive counts that meet the condition, deduplicated by
    gene. A cell is emitted whenever a batch contains a new gene for it.
    """
    metric_cols = [f"{prefix}_{name}" for name in groups for prefix in ("n", "total")]
    dtypes = {
        name: "int64" if name.startswith("n_") else "float64" for name in metric_cols
    }

    def update_block(
        key: tuple[int], chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        block = (
            _BlockState.restore(state.get)
            if state.exists
            else _BlockState.empty(len(metric_cols) // 2)
        )
        changed_offsets = np.unique(
            np.concatenate([block.add(chunk) for chunk in chunks])
        )
        if len(changed_offsets):
            state.update(block.saved())
            metrics = pd.DataFrame(
                block.sums[changed_offsets].reshape(len(changed_offsets), -1),
                columns=metric_cols,
            ).astype(dtypes)
            # Spark pads the output with object-dtype rows; pandas warns unless all columns have object dtype.
            yield metrics.assign(
                cell_id=(int(key[0]) << BLOCK_BITS) + changed_offsets
            ).astype(object)

    memberships = sum(
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(groups.values())
    )
    valid_rows = count_rows.where(is_valid_count(F.col("raw_count"))).dropna(
        subset=["cell_id", "gene"]
    )
    bundles = pack_bundles(
        valid_rows.select(
            "cell_id", "gene", "raw_count", memberships.alias("memberships")
        )
    )
    schema = ", ".join(
        [
            "cell_id bigint",
            *(f"n_{name} bigint, total_{name} double" for name in groups),
        ]
    )
    blocks = bundles.groupBy("block")
    return blocks.applyInPandasWithState(
        update_block, schema, _STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


class _BlockState(NamedTuple):
    """State for one block of cells. ``sums`` holds an entry count and a total per cell and group."""

    seen: SeenEntries
    sums: np.ndarray

    @staticmethod
    def empty(n_groups: int) -> _BlockState:
        return _BlockState(SeenEntries(), np.zeros((BLOCK_CELLS, n_groups, 2)))

    @staticmethod
    def restore(state_row: tuple[bytes, ...]) -> _BlockState:
        sums = np.frombuffer(zlib.decompress(state_row[-1]))
        return _BlockState(
            SeenEntries(state_row[:-1]), sums.reshape(BLOCK_CELLS, -1, 2).copy()
        )

    def saved(self) -> tuple[bytes, ...]:
        return *self.seen.saved(), zlib.compress(self.sums.tobytes(), 1)

    def add(self, bundles: pd.DataFrame) -> np.ndarray:
        """Add unseen entries to the sums and return their cells' offsets within the block."""
        entries, bundle_indices = decode_entries(bundles["entries"])
        is_new = self.seen.admit(bundles, entries)
        cell_offsets = entries["place"][is_new]
        counts = entries["raw_count"][is_new]
        memberships = bundles["memberships"].to_numpy()[bundle_indices[is_new]]
        for group in range(self.sums.shape[1]):
            in_group = (memberships >> group) & 1
            self.sums[:, group, 0] += np.bincount(cell_offsets, in_group, BLOCK_CELLS)
            self.sums[:, group, 1] += np.bincount(
                cell_offsets, in_group * counts, BLOCK_CELLS
            )
        return np.unique(cell_offsets).astype(np.int64)
