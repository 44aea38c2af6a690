"""Assign indivisible groups of rows to shards using best-fit-decreasing bin packing.

The packing depends only on the number of groups of each size, so it is planned on a histogram and each group is
mapped to a shard by its rank within its size class. The histogram is small because the number of distinct sizes
is at most ``sqrt(2 * total_size)``.
"""

from __future__ import annotations

from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytolake.llm.bin_packing import best_fit_decreasing, fill_evenly
from cytolake.llm.lanes import salted_join
from cytolake.operators.ranking import add_running_totals
from cytolake.runtime import (
    collect_bounded,
    create_local_dataframe,
    lookup,
    materialize,
    materialize_with_cleanup,
)

# Reaching this many distinct sizes requires more than 140 TB of data.
MAX_SIZE_CLASSES = 1 << 24
MAX_SHARDS = 1_000_000
# Approximate number of rows per salt value when joining a group's rows to its shard assignment.
LANE_ROWS = 100_000


def assign_shards(
    rows: DataFrame,
    size: Column,
    group: Column,
    order: Column,
    n_shards: int | None = None,
    capacity: int | None = None,
    size_bits: int | None = None,
) -> DataFrame:
    """Add or replace the 0-based ``shard`` and ``slot`` columns, keeping each group in a single shard.

    Pass either ``capacity``, to pack into as few shards of that size as the heuristic allows, or ``n_shards``, to
    balance that many shards to within the size of the largest group. A group that exceeds the capacity gets its own
    shard. Within a shard, slots are contiguous and ordered by ``group``, then ``order``. Sizes are exact unless
    ``size_bits`` is set, which rounds them up to that many significant bits to speed up planning.

    Null keys form an ordinary group, a null size counts as 0, and the minimum group size is 1. Groups of equal size
    are assigned in key order. Duplicate rows each get their own slot. Empty input produces empty output.
    """
    if (n_shards is None) == (capacity is None) or (
        capacity if n_shards is None else n_shards
    ) < 1:
        raise ValueError("Give either n_shards or capacity, as a positive number")
    payload = F.struct(
        *[rows[f"`{name}`"] for name in rows.drop("shard", "slot").columns]
    )
    sort_key = F.struct(
        group.alias("group"),
        order.alias("order"),
        F.monotonically_increasing_id().alias("serial"),
    )

    def build_assignments() -> DataFrame:
        members_df = materialize(
            rows.select(
                payload.alias("row"),
                size.cast("long").alias("size"),
                sort_key.alias("place"),
            )
        )
        members_df = members_df.withColumn("group", F.struct("place.group"))
        size_class = _round_up(F.greatest(F.sum("size"), F.lit(1)), size_bits).alias(
            "size_class"
        )
        groups_df = materialize(
            members_df.groupBy("group").agg(size_class, F.count("*").alias("n_rows"))
        )
        group_shards_df = _assign_groups_to_shards(groups_df, n_shards, capacity)
        assigned_df = salted_join(
            members_df,
            group_shards_df,
            "group",
            "n_rows",
            LANE_ROWS,
            F.col("place.serial"),
        )
        numbered_df = add_running_totals(
            assigned_df.select("row", "shard", "place"),
            ["shard"],
            "place",
            {"rows": F.lit(1)},
        )
        return numbered_df.select(
            "row.*", "shard", (F.col("rows_through") - 1).alias("slot")
        )

    return materialize_with_cleanup(rows.sparkSession, build_assignments)


def write_shards(assigned_df: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by shard. Large shards are split across tasks by slot range."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _round_up(size: Column, n_bits: int | None) -> Column:
    if n_bits is None:
        return size
    unit = F.pow(2.0, F.greatest(F.length(F.bin(size)) - n_bits, F.lit(0))).cast("long")
    return size + F.pmod(-size, unit)


def _assign_groups_to_shards(
    groups: DataFrame, n_shards: int | None, capacity: int | None
) -> DataFrame:
    counts = collect_bounded(
        groups.groupBy("size_class").count(), MAX_SIZE_CLASSES, "group sizes"
    )
    histogram = list(zip(counts["size_class"].to_pylist(), counts["count"].to_pylist()))
    if (
        n_shards
        or sum(min(size, capacity) * count for size, count in histogram) // capacity
    ) > MAX_SHARDS:
        raise ValueError(f"More than {MAX_SHARDS} shards")
    placements = (
        fill_evenly(histogram, n_shards)
        if n_shards
        else best_fit_decreasing(histogram, capacity)
    )

    plan_rows = []
    for size, size_placements in groupby(placements, lambda placement: placement.size):
        _, n_items, shards = zip(*size_placements)
        plan_rows.append((size, list(accumulate(n_items)), shards))
    plan_df = create_local_dataframe(
        groups.sparkSession,
        plan_rows,
        "size_class long, last_ranks array<long>, shards array<int>",
    )
    ranked_df = add_running_totals(
        groups, ["size_class"], "group", {"groups": F.lit(1)}
    ).join(lookup(plan_df), "size_class")
    placement_idx = F.size(
        F.filter("last_ranks", lambda last_rank: last_rank < F.col("groups_through"))
    )
    return ranked_df.select(
        "group", "n_rows", F.col("shards")[placement_idx].alias("shard")
    )
