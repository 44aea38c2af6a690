"""Marker gene queries for curated and predicted cell types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.operators import markers
from cytolake.operators.celltypes import LABEL_SUFFIX, predict, with_annotation_columns
from cytolake.operators.matrix import get_distinct_genes
from cytolake.operators.normalize import log_normalize
from cytolake.queries.common import (
    NORMALIZED_SQL,
    PREDICTIONS_SQL,
    build_bucketed_rna_matrix,
    load_models_for_measured_genes,
)
from cytolake.runtime import materialize
from cytolake.sources.tables import StudyTables

# Requires the preceding CTEs `normalized` and `members` (cell_id, cluster_col, cluster).
COMPARISON_SQL = """
sizes AS (
    SELECT cluster_col, cluster, count(*) AS k, sum(k) OVER (PARTITION BY cluster_col)::DOUBLE AS n
    FROM members GROUP BY 1, 2
),
ranked AS (
    SELECT cluster_col, cluster, gene, x, rank() OVER (PARTITION BY cluster_col, gene ORDER BY share)
        + (count(*) OVER (PARTITION BY cluster_col, gene, share) - 1) / 2 AS place
    FROM normalized JOIN members USING (cell_id)
),
inside AS (
    SELECT cluster_col, cluster, gene, k, n, count(x) AS hits, coalesce(sum(x), 0) AS total,
        coalesce(sum(place), 0) AS places
    FROM (FROM sizes, (SELECT DISTINCT gene FROM entries)) LEFT JOIN ranked USING (cluster_col, cluster, gene)
    GROUP BY 1, 2, 3, 4, 5
),
sides AS (
    SELECT *, sum(hits) OVER same - hits AS hits_out, sum(total) OVER same - total AS total_out
    FROM inside WINDOW same AS (PARTITION BY cluster_col, gene)
),
compared AS (
    SELECT cluster_col, cluster, gene, k, n, n - hits - hits_out AS zeros,
        places + hits * zeros + (k - hits) * (zeros + 1) / 2 AS rank_sum,
        (rank_sum - k * (n + 1) / 2) / sqrt(k * (n - k) * (n + 1) / 12) AS score,
        total / k AS mean_in, if(hits_out = 0, 0, total_out) / nullif(n - k, 0) AS mean_out,
        hits / k AS pct_in_cluster, hits_out / nullif(n - k, 0) AS pct_out_cluster,
        log2((exp(mean_in) - 1 + 1e-9) / (exp(mean_out) - 1 + 1e-9)) AS avg_logfc
    FROM sides
),
top_markers AS (
    SELECT *, row_number() OVER (PARTITION BY cluster_col, cluster ORDER BY score DESC, gene)::INT AS marker_rank
    FROM compared WHERE k > 1 AND k < n QUALIFY marker_rank <= 20
)"""

CURATED_COMPARISON_SQL = f"""{NORMALIZED_SQL},
members AS (
    SELECT cell_id, 'cell_type' AS cluster_col, cell_type AS cluster
    FROM cell_labels SEMI JOIN cells USING (cell_id) WHERE cell_type IS NOT NULL
), {COMPARISON_SQL}"""


def _compare_curated_types(
    spark: SparkSession, tables_dir: str, *, ranks: bool
) -> DataFrame:
    tables = StudyTables(spark, tables_dir)
    matrix = log_normalize(build_bucketed_rna_matrix(tables))
    labels = tables["cell_labels"].join(tables["cells"], "cell_id", "left_semi")
    return markers.compute_cluster_statistics(
        matrix, get_distinct_genes(matrix), labels, ["cell_type"], ranks=ranks
    )


def marker_rank_sum_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a rank-sum test per gene, comparing each curated cell type with the other labelled cells."""
    test_results = markers.add_p_values(
        _compare_curated_types(spark, tables_dir, ranks=True)
    )
    return test_results.select(
        "cluster", "gene", "rank_sum", "score", "pval", "pval_adj"
    )


# DuckDB has no normal CDF, so this query returns rank sums and scores but not p-values.
RANK_SUM_SCORES_SQL = f"""
WITH {CURATED_COMPARISON_SQL} SELECT cluster, gene, rank_sum, score FROM compared WHERE k > 1 AND k < n
"""


def marker_fold_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute one-vs-rest means, detection rates and fold changes per gene and curated cell type."""
    return _compare_curated_types(spark, tables_dir, ranks=False).drop("cluster_col")


MARKER_FOLD_CHANGES_SQL = f"""
WITH {CURATED_COMPARISON_SQL}
SELECT cluster, gene, mean_in, mean_out, pct_in_cluster, pct_out_cluster, avg_logfc FROM compared
"""


def markers_of_predicted_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 20 markers per predicted cell type, ranking the matrix once for all models."""
    tables = StudyTables(spark, tables_dir)
    matrix = log_normalize(build_bucketed_rna_matrix(tables))
    models = load_models_for_measured_genes(tables)
    labels = predict(matrix, models).drop("conf_score")
    cells = materialize(
        with_annotation_columns(tables["cells"].select("cell_id"), labels, models.names)
    )
    top_markers = markers.top_markers(
        markers.compute_cluster_statistics(
            matrix, get_distinct_genes(matrix), cells, cells.columns[1:]
        ),
        20,
    )
    model = F.regexp_replace("cluster_col", rf"{LABEL_SUFFIX}\z", "").alias("model")
    return top_markers.select(
        model, "cluster", "gene", "marker_rank", *markers.MARKER_STATISTICS
    )


MARKERS_OF_PREDICTED_TYPES_SQL = f"""
WITH {PREDICTIONS_SQL},
members AS (SELECT cell_id, model AS cluster_col, predicted_labels AS cluster FROM predictions), {COMPARISON_SQL}
SELECT cluster_col AS model, cluster, gene, marker_rank, score, avg_logfc, pct_in_cluster, pct_out_cluster
FROM top_markers
"""
