"""Marker gene detection: one-vs-rest tests of every gene in every cluster, for many clusterings at once.

Only stored values are ranked; a gene's zeros tie for the lowest rank, which is derived from their count.
Clusterings that cover the same cells share one ranking, and cells with identical labels in all clusterings are
pre-aggregated before exploding by clustering. The values are shuffled once, in packed form, and never persisted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cytolake.functions.names import clustering_parts, column
from cytolake.functions.values import array_literal, two_sided_p_value
from cytolake.operators.gene_ranks import compute_group_rank_sums
from cytolake.operators.matrix import entries
from cytolake.operators.ranking import fits_single_window, add_window_running_totals
from cytolake.operators.value_bins import assign_bins
from cytolake.runtime import lookup, materialize
from cytolake.sources.bucketing import choose_bucket_count

CLUSTERING_PREFIXES = ("leiden_", "louvain_")
PSEUDO_MEAN = 1e-9
MARKER_STATISTICS = ("score", "avg_logfc", "pct_in_cluster", "pct_out_cluster")


def get_clustering_columns(cells: DataFrame) -> list[str]:
    """Return the clustering columns of a cell table, identified by name prefix."""
    names = [name for name in cells.columns if name.startswith(CLUSTERING_PREFIXES)]
    if not names:
        raise ValueError(
            f"The cell table has no clustering: no column starts with one of {CLUSTERING_PREFIXES}"
        )
    return names


def unpivot_clusterings(
    cells: DataFrame, keep: Sequence[str] = ("cell_id",)
) -> DataFrame:
    """Unpivot the clustering columns into ``(cell_id, cluster_col, cluster)`` rows, including null clusters."""
    pairs = [
        F.struct(
            F.lit(name).alias("cluster_col"),
            column(name).cast("string").alias("cluster"),
        )
        for name in get_clustering_columns(cells)
    ]
    return cells.select(*keep, F.inline(F.array(*pairs)))


def propagate_clusterings(
    joint_cells: DataFrame, modality_cells: dict[str, DataFrame]
) -> DataFrame:
    """Copy joint clusterings to the RNA cells, as one row per cell and clustering with its type and resolution."""
    if "rna" not in modality_cells:
        raise ValueError(
            f"Clusterings are copied to the RNA cells, but the modalities are {sorted(modality_cells)}"
        )
    assignments = unpivot_clusterings(joint_cells).withColumns(
        clustering_parts(F.col("cluster_col"))
    )
    assignments = assignments.select(
        "cell_id", "cluster_col", "cluster_type", "resolution", "cluster"
    )
    return assignments.join(modality_cells["rna"], "cell_id")


def compute_cluster_statistics(
    matrix: DataFrame,
    genes: DataFrame,
    cells: DataFrame,
    clusterings: Sequence[str],
    *,
    ranks: bool = True,
) -> DataFrame:
    """Compute statistics of ``norm_data`` per ``cluster_col``, ``cluster`` and row of ``genes``.

    ``genes`` lists the matrix's genes, whose stored values must be positive. A clustering covers the cells
    where its column is not null. The result has means, detection rates and ``avg_logfc``. With ``ranks``, it
    also has the Wilcoxon ``rank_sum`` and ``score``, and excludes clusters that contain a single cell or
    all cells. ``cells`` is read several times.
    """
    labels = F.array(*[column(name).cast("string") for name in clusterings]).alias(
        "labels"
    )
    labelled = cells.select("cell_id", labels).filter(
        "exists(labels, label -> label IS NOT NULL)"
    )
    label_groups = lookup(
        labelled.groupBy("labels").agg(
            F.expr("min(cell_id) AS kind"), F.expr("count(*) AS n_cells")
        )
    )
    memberships = label_groups.selectExpr(
        "kind", "n_cells", "posexplode(labels) AS (clustering, cluster)"
    ).dropna()

    cell_groups = labelled.join(label_groups, "labels").select(
        "cell_id", "kind", "labels"
    )
    values = matrix.select("cell_id", "genes", "norm_data").join(
        lookup(cell_groups), "cell_id"
    )
    sums = (
        _compute_rank_sums(values, label_groups, len(clusterings))
        if ranks
        else _compute_value_sums(values)
    )
    partial_sums = sums.join(memberships, "kind").selectExpr(
        "gene",
        "clustering",
        "cluster",
        "n_stored",
        "total",
        "get(ranks, clustering) AS ranks",
        "0L AS n_cells",
    )
    cluster_sizes = memberships.groupBy("clustering", "cluster").agg(
        F.sum("n_cells").alias("n_cells")
    )
    gene_cluster_pairs = genes.selectExpr(
        "gene", f"explode(sequence(0, {len(clusterings) - 1})) AS clustering"
    )
    gene_cluster_pairs = gene_cluster_pairs.join(cluster_sizes, "clustering")
    sum_columns = ("n_stored", "total", "ranks", "n_cells")
    per_cluster = (
        partial_sums.unionByName(gene_cluster_pairs, allowMissingColumns=True)
        .groupBy("gene", "clustering", "cluster")
        .agg(*[F.expr(f"nvl(sum({name}), 0) AS {name}") for name in sum_columns])
    )
    totals = [
        f"sum({name}) OVER (PARTITION BY gene, clustering)"
        for name in ("n_cells", "n_stored", "total")
    ]
    one_vs_rest = per_cluster.selectExpr(
        "*",
        f"{totals[0]} - n_cells AS n_out",
        f"{totals[1]} - n_stored AS stored_out",
        f"{totals[2]} - total AS total_out",
    ).withColumn(
        "cluster_col", array_literal(list(clusterings), "string")[F.col("clustering")]
    )
    return _compute_marker_statistics(one_vs_rest, ranks)


def _compute_value_sums(values: DataFrame) -> DataFrame:
    grouped = entries(values, "norm_data", keep=["kind"]).groupBy("gene", "kind")
    return grouped.agg(*_count_and_sum_aggregates(), F.expr("array(0d) AS ranks"))


def _compute_rank_sums(
    values: DataFrame, label_groups: DataFrame, n_clusterings: int
) -> DataFrame:
    """Aggregate like ``_compute_value_sums``, adding each clustering's rank sum among the gene's stored values."""
    n_cells, *null_flags = label_groups.selectExpr(
        "nvl(sum(n_cells), 0)",
        *[f"bool_or(labels[{index}] IS NULL)" for index in range(n_clusterings)],
    ).first()
    rank_columns = [
        f"in_{index}" if has_nulls else "in_all"
        for index, has_nulls in enumerate(null_flags)
    ]
    coverage_flags = {
        name: F.expr(f"int(labels[{index}] IS NOT NULL)")
        for index, name in enumerate(rank_columns)
    }

    flagged = values.withColumns(coverage_flags)
    n_partitions = choose_bucket_count(values.sparkSession, n_cells)
    if fits_single_window(n_cells):
        sums = compute_group_rank_sums(
            flagged.withColumnRenamed("genes", "gene"),
            ["gene"],
            list(coverage_flags),
            n_partitions,
        )
    else:
        binned = assign_bins(
            entries(flagged, "norm_data", keep=["kind", *coverage_flags]),
            values,
            "norm_data",
            n_cells,
        )
        sums = _compute_binned_rank_sums(binned, list(coverage_flags), n_partitions)
    return sums.select(
        "gene", "kind", "n_stored", "total", F.array(*rank_columns).alias("ranks")
    )


def _compute_binned_rank_sums(
    binned: DataFrame, rank_columns: list[str], n_partitions: int
) -> DataFrame:
    """Compute rank sums for genes too large for one task: rank within each bin, then offset by the lower bins' counts.

    Values in an odd-numbered bin are all tied and share its average rank, so they are aggregated before the shuffle.
    """
    is_tie = F.expr("bin % 2 = 1")
    keys = ["gene", "bin"]
    grouped = binned.groupBy(*keys, F.when(is_tie, F.col("kind")).alias("kind"))
    counts = materialize(
        grouped.agg(
            *_count_and_sum_aggregates(),
            *[F.sum(name).alias(name) for name in rank_columns],
        )
    )
    bins = counts.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in rank_columns]
    )
    offsets = add_window_running_totals(
        bins, ["gene"], "bin", {name: F.col(name) for name in rank_columns}
    ).selectExpr(
        *keys,
        *[
            f"{name}_through - if(bin % 2 = 1, ({name} - 1) / 2, {name}) AS {name}_offset"
            for name in rank_columns
        ],
    )
    ties = counts.filter(is_tie).withColumns(dict.fromkeys(rank_columns, F.lit(0.0)))
    sums = compute_group_rank_sums(
        binned.filter(~is_tie), keys, rank_columns, n_partitions
    ).unionByName(ties)
    sums = sums.join(lookup(offsets), keys)
    return sums.groupBy("gene", "kind").agg(
        *[F.sum(name).alias(name) for name in ("n_stored", "total")],
        *[
            F.expr(f"sum({name} + n_stored * {name}_offset) AS {name}")
            for name in rank_columns
        ],
    )


def _count_and_sum_aggregates() -> list[Column]:
    return [F.expr("count(*) AS n_stored"), F.expr("sum(norm_data) AS total")]


def _compute_marker_statistics(one_vs_rest: DataFrame, ranks: bool) -> DataFrame:
    columns = [
        "total / n_cells AS mean_in",
        "try_divide(if(stored_out = 0, 0, total_out), n_out) AS mean_out",
        "n_stored / n_cells AS pct_in_cluster",
        "try_divide(stored_out, n_out) AS pct_out_cluster",
        f"log2((expm1(mean_in) + {PSEUDO_MEAN}) / (expm1(mean_out) + {PSEUDO_MEAN})) AS avg_logfc",
    ]
    if ranks:
        one_vs_rest = one_vs_rest.filter("n_cells > 1 AND n_out > 0").selectExpr(
            "*", "double(n_cells + n_out) AS n", "n - n_stored - stored_out AS zeros"
        )
        columns += [
            "ranks + n_stored * zeros + (n_cells - n_stored) * (zeros + 1) / 2 AS rank_sum",
            "(rank_sum - n_cells * (n + 1) / 2) / sqrt((n + 1) * n_cells * n_out / 12) AS score",
        ]
    return one_vs_rest.selectExpr("cluster_col", "cluster", "gene", *columns)


def add_p_values(statistics: DataFrame) -> DataFrame:
    """Add the two-sided ``pval`` of the score, and its Benjamini-Hochberg adjustment within the cluster."""
    window = Window.partitionBy("cluster_col", "cluster").orderBy(F.desc("pval"))
    n_tests = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        statistics.withColumn("pval", two_sided_p_value(F.col("score")))
        .withColumn(
            "pval_adj", F.col("pval") * n_tests / (n_tests + 1 - F.rank().over(window))
        )
        .withColumn("pval_adj", F.least(F.min("pval_adj").over(window), F.lit(1.0)))
    )


def _top_n_per_cluster(
    df: DataFrame, order_column: str, n: int, rank_column: str
) -> DataFrame:
    window = Window.partitionBy("cluster_col", "cluster").orderBy(
        F.desc(order_column), "gene"
    )
    return df.withColumn(rank_column, F.row_number().over(window)).filter(
        F.col(rank_column) <= n
    )


def top_markers(statistics: DataFrame, n: int) -> DataFrame:
    """Return each cluster's ``n`` highest-scoring genes, with a 1-based ``marker_rank``."""
    top_genes = _top_n_per_cluster(statistics, "score", n, "marker_rank")
    annotated = top_genes.withColumns(clustering_parts(F.col("cluster_col")))
    return annotated.select(
        "cluster_col",
        "cluster_type",
        "resolution",
        "cluster",
        "gene",
        "marker_rank",
        *MARKER_STATISTICS,
    )


def select_top_markers(
    markers: DataFrame, n: int = 3, clustering: str | None = None
) -> DataFrame:
    """Select each cluster's ``n`` markers with the largest fold change, with a 1-based ``gene_no``."""
    if clustering is not None:
        markers = markers.filter(F.col("cluster_col") == clustering)
        if markers.isEmpty():
            raise ValueError(f"There are no markers for the clustering {clustering!r}")
    return _top_n_per_cluster(markers, "avg_logfc", n, "gene_no")


def collect_marker_lists(selected_markers: DataFrame) -> DataFrame:
    """Aggregate the result of ``select_top_markers`` into one gene list per cluster."""
    return selected_markers.groupBy("cluster_col", "cluster").agg(
        F.expr("sort_array(collect_list(struct(gene_no, gene))).gene AS genes"),
        F.max("avg_logfc").alias("best_logfc"),
    )


def compute_dotplot_stats(
    matrix: DataFrame, cells: DataFrame, selected_markers: DataFrame
) -> DataFrame:
    """Compute the within-cluster mean ``norm_data`` and detection rate of each cluster's selected markers."""
    keys = ["cluster_col", "cluster"]
    marker_lookup = lookup(selected_markers.select(*keys, "gene", "gene_no"))
    values = entries(matrix, "norm_data").join(marker_lookup, "gene", "left_semi")
    values = values.join(
        cells.select("cell_id", *map(column, get_clustering_columns(cells))).hint(
            "shuffle_hash"
        ),
        "cell_id",
    )
    sums = (
        unpivot_clusterings(values, keep=["gene", "norm_data"])
        .join(marker_lookup, [*keys, "gene"], "left_semi")
        .groupBy(*keys, "gene")
        .agg(
            F.expr("sum(norm_data) AS total"),
            F.expr("count_if(norm_data > 0) AS detected"),
        )
    )
    cluster_sizes = (
        unpivot_clusterings(cells).groupBy(*keys).agg(F.count("*").alias("n_cells"))
    )
    return (
        cluster_sizes.join(marker_lookup, keys)
        .join(sums, [*keys, "gene"], "left")
        .selectExpr(
            *keys,
            "gene",
            "gene_no",
            "n_cells",
            "nvl(total, 0) / n_cells AS mean_expr",
            "nvl(detected, 0) / n_cells AS fraction",
        )
    )
