"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.runtime import lookup, materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each node's ``id`` and ``component``, the smallest id reachable from it. Component roots are omitted.

    ``input_edges`` has two id columns. Each step is a min aggregation and a join, so the edges of a high-degree node
    are never collected in a single task.
    """
    src, dst = (input_edges[name] for name in input_edges.columns)
    oriented = input_edges.filter(src != dst).select(
        F.greatest(src, dst), F.least(src, dst)
    )
    edges = oriented.toDF("high", "low")
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if _is_forest_of_stars(edges):
            return edges.toDF("id", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    return edges.join(lookup(min_neighbours), "low", "left").select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        edges.join(lookup(min_neighbours), "high")
        .select(new_high, "smallest")
        .toDF("high", "low")
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.filter("is_high = 1 AND degree > 1").count() == 0
