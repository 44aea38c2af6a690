"""Salted many-to-one join for skewed data, where a single key may account for much of the table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytolake.llm.frames import temp_column_name
from cytolake.runtime import lookup, materialize

# Caps the broadcast of skewed keys (two numbers per row). Any group outside the top N is a tiny fraction of the data.
MAX_SPLIT_GROUPS = 50_000


def salted_join(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    weight_col: str,
    bucket_weight: int,
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``rows`` to ``groups`` on ``key``, adding every column of ``groups`` except ``weight_col``.

    ``groups`` is broadcast if it is small. Otherwise the rows are shuffled: groups heavier than ``bucket_weight``
    are split by ``salt`` into buckets of about that weight, and the group's row is replicated to each bucket. The
    result is the same as a regular join, so null keys never match.
    """
    key_hash_col, n_buckets_col, bucket_col = (temp_column_name() for _ in range(3))
    groups = materialize(groups)
    skewed_groups = groups.filter(F.col(weight_col) > bucket_weight).groupBy(
        F.xxhash64(key).alias(key_hash_col)
    )
    bucket_counts = skewed_groups.agg(
        F.ceil(F.max(weight_col) / bucket_weight).alias(n_buckets_col)
    )
    bucket_counts = F.broadcast(
        materialize(
            bucket_counts.orderBy(F.desc(n_buckets_col), key_hash_col).limit(
                MAX_SPLIT_GROUPS
            )
        )
    )

    def add_salt_bucket(
        df: DataFrame, assign_bucket: Callable[[Column], Column]
    ) -> DataFrame:
        with_counts = df.withColumn(key_hash_col, F.xxhash64(key)).join(
            bucket_counts, key_hash_col, "left"
        )
        return with_counts.withColumn(
            bucket_col, assign_bucket(F.coalesce(n_buckets_col, F.lit(1)))
        ).drop(key_hash_col, n_buckets_col)

    salted_rows = add_salt_bucket(rows, lambda n: F.pmod(F.xxhash64(salt), n))
    replicated_groups = add_salt_bucket(
        groups.drop(weight_col), lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    )
    return salted_rows.join(lookup(replicated_groups), [key, bucket_col], how).drop(
        bucket_col
    )
