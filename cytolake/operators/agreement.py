"""Agreement metrics for two clusterings of the same cells, computed from their contingency table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def most_frequent_cluster(cluster_col: str, count_col: str) -> Column:
    """Return an aggregate expression for the cluster with the highest count. Ties go to the lowest cluster number."""
    return F.min_by(
        cluster_col, F.struct(-F.col(count_col), F.length(cluster_col), cluster_col)
    )


def match_clusters(contingency: DataFrame) -> DataFrame:
    """Match each new cluster to the old cluster it overlaps most, and report the fraction of its cells that overlap.

    ``contingency`` has the columns ``old_cluster``, ``new_cluster`` and ``count``.
    """
    return contingency.groupBy("new_cluster").agg(
        most_frequent_cluster("old_cluster", "count").alias("matched_cluster"),
        F.expr("max(count) / sum(count) AS match_fraction"),
    )


def adjusted_rand_index(contingency: DataFrame) -> float | None:
    """Compute the adjusted Rand index (Hubert and Arabie 1985) from exact counts of cell pairs.

    Return ``None`` when chance alone gives full agreement, such as when both clusterings have a single cluster.
    """
    keys = ["old_cluster", "new_cluster"]
    sizes = contingency.cube(*keys).agg(
        F.grouping_id().alias("margin"), F.sum("count").cast("decimal(18)").alias("n")
    )
    margins = sizes.groupBy("margin").agg(F.expr("sum(n * (n - 1))"))
    pair_counts = dict.fromkeys(range(4), 0) | {
        margin: int(n_pairs) for margin, n_pairs in margins.collect()
    }
    shared_pairs, old_pairs, new_pairs, total_pairs = pair_counts.values()
    chance_term = old_pairs * new_pairs
    denominator = (old_pairs + new_pairs) * total_pairs - 2 * chance_term
    return (
        2 * (shared_pairs * total_pairs - chance_term) / denominator
        if denominator
        else None
    )
