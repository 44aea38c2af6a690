"""Diagnostic metrics for selecting a clustering and evaluating a dataset merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.runtime import lookup, materialize


def clustering_quality(communities: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each clustering's cluster count, fraction of cells in its largest cluster, and modularity.

    Modularity uses the clustering's own resolution and its method's edge weighting. Both inputs are read several
    times. Cells with identical labels in every clustering are grouped, and edges are pre-aggregated by the groups of
    their endpoints before being joined to the labels.
    """
    join_keys = ["cluster_col", "cluster"]
    all_labels = F.expr(
        "sort_array(collect_list(struct(cluster_col, cluster))) AS labels"
    )
    labels = materialize(communities.groupBy("id").agg(all_labels))
    groups = lookup(labels.groupBy("labels").agg(F.min("id").alias("kind")))
    members = lookup(labels.join(groups, "labels").select("id", "kind"))
    group_edges = edges.join(members.toDF("src", "near_kind"), "src").join(
        members.toDF("dst", "far_kind"), "dst"
    )
    edge_totals = group_edges.groupBy("near_kind", "far_kind").agg(
        F.expr("count(*) AS n_edges"), F.expr("sum(weight) AS weight")
    )
    labeled_edges = edge_totals.join(
        groups.toDF("near", "near_kind"), "near_kind"
    ).join(groups.toDF("far", "far_kind"), "far_kind")
    endpoints = labeled_edges.selectExpr(
        "n_edges", "weight", "inline(arrays_zip(near, far))"
    ).selectExpr(
        "n_edges", "weight", "near = far AS inside", "inline(array(near, far))"
    )
    clusters = communities.select(
        *join_keys, "cluster_type", "resolution", "cluster_size"
    ).distinct()
    weight_expr = "if(cluster_type = 'leiden', weight, n_edges)"
    cluster_degrees = (
        clusters.join(endpoints, join_keys, "left")
        .groupBy(*clusters.columns)
        .agg(
            F.expr(f"sum({weight_expr}) AS degree"),
            F.expr(f"sum(if(inside, {weight_expr}, 0)) AS inner_degree"),
        )
    )
    return cluster_degrees.groupBy("cluster_col", "cluster_type", "resolution").agg(
        F.expr("count(*) AS n_clusters"),
        F.expr("max(cluster_size) / sum(cluster_size) AS largest_fraction"),
        F.expr(
            "(sum(inner_degree) - resolution * sum(degree * degree) / sum(degree)) / sum(degree) AS modularity"
        ),
    )


def file_mixing(neighbors: DataFrame, files: DataFrame) -> DataFrame:
    """Compare each source file's fraction of same-file neighbours with the fraction expected under random mixing.

    ``files`` must contain ``id, source_file`` for exactly the cells in the neighbour search. An ``enrichment`` near 1
    means that a file mixes well with the rest; a high value suggests a batch effect or file-specific cell types.
    """
    file_neighbors = neighbors.select("id", "neighbors").join(files, "id")
    file_neighbors = (
        file_neighbors.selectExpr("source_file", "explode(neighbors) AS id")
        .groupBy("source_file", "id")
        .count()
    )
    observed = (
        file_neighbors.join(files.withColumnRenamed("source_file", "chosen_file"), "id")
        .groupBy("source_file")
        .agg(
            F.expr(
                "sum(if(chosen_file = source_file, count, 0)) / sum(count) AS own_fraction"
            )
        )
    )
    cell_counts = files.groupBy("source_file").agg(F.count("*").alias("n_cells"))
    expected = F.try_divide(F.col("n_cells") - 1, files.agg(F.count("*")).scalar() - 1)
    fractions = cell_counts.join(observed, "source_file", "left").withColumn(
        "expected_fraction", expected
    )
    return fractions.withColumn(
        "enrichment", F.try_divide("own_fraction", "expected_fraction")
    )
