"""Small summary tables for report plots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cytolake.functions.names import label_text, source_sample
from cytolake.functions.values import array_literal, is_finite
from cytolake.operators.markers import unpivot_clusterings
from cytolake.operators.matrix import densify, entries
from cytolake.operators.qc import rollup_by_file, unpivot_metrics
from cytolake.operators.ranking import SKETCH_ACCURACY, aggregate_with_quantiles
from cytolake.runtime import collect_bounded, lookup

REPORT_METRICS = (
    "total_counts",
    "log1p_total_counts",
    "n_genes",
    "log1p_n_genes_by_counts",
    "pct_counts_mt",
    "pct_counts_ribo",
    "pct_counts_hb",
)
QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
BOX_COLUMNS = ("n_cells", "min_value", *QUARTILES, "max_value")
HISTOGRAM_BINS = 50
MAX_PLOT_POINTS = 15_000
PALETTE_SIZE = 10
MAX_FILES = 100_000


def _unpivot_report_metrics(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the report metrics present in ``cells``, dropping null and NaN values."""
    if "n_genes" not in cells.columns:
        cells = cells.withColumnRenamed("n_genes_by_counts", "n_genes")
    available_metrics = [name for name in REPORT_METRICS if name in cells.columns]
    return unpivot_metrics(cells, keys, available_metrics).dropna(subset="value")


def _count_min_max_aggregates() -> list[Column]:
    return [
        F.expr("count(*) AS n_cells"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
    ]


def compute_qc_distribution(
    cells: DataFrame, by: Sequence[str] = ("source_file",)
) -> DataFrame:
    """Compute box-plot statistics per group and QC metric, with exact quartiles. ``cells`` is scanned twice."""
    keys = [*by, "metric"]
    mean = F.avg("value").alias("mean_value")
    summary = aggregate_with_quantiles(
        _unpivot_report_metrics(cells, by),
        keys,
        QUARTILES,
        *_count_min_max_aggregates(),
        mean,
    )
    return summary.select(*keys, *BOX_COLUMNS, "mean_value")


def compute_approximate_quartiles(cells: DataFrame) -> DataFrame:
    """Compute box-plot statistics per file and overall in one pass, using mergeable quantile sketches."""
    sketch = F.percentile_approx(
        "value", list(QUARTILES.values()), SKETCH_ACCURACY
    ).alias("quartiles")
    summary = rollup_by_file(
        _unpivot_report_metrics(cells, ["source_file"]),
        *_count_min_max_aggregates(),
        sketch,
        within=["metric"],
    )
    summary = summary.withColumns(
        {name: F.col("quartiles")[i] for i, name in enumerate(QUARTILES)}
    )
    return summary.select("is_total", "source_file", "metric", *BOX_COLUMNS)


def compute_qc_histogram(cells: DataFrame, n_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Return non-empty bins per file and QC metric, with bin edges shared across files. ``cells`` is scanned twice."""
    values = _unpivot_report_metrics(cells, ["source_file"])
    ranges = values.groupBy("metric").agg(
        F.expr("min(value) AS low"), F.expr("max(value) - min(value) AS span")
    )
    # The epsilon prevents rounding error from moving a value on a bin edge into the lower bin.
    bin_no = F.expr(
        f"int(if(span = 0, 0, least({n_bins - 1}, floor({n_bins} * (value - low) / span + 1e-9))))"
    )
    binned = values.join(F.broadcast(ranges), "metric").withColumn("bin_no", bin_no)
    counts = binned.groupBy("source_file", "metric", "bin_no", "low", "span").agg(
        F.count("*").alias("n_cells")
    )
    return counts.selectExpr(
        "source_file",
        "metric",
        "bin_no",
        f"low + bin_no * span / {n_bins} AS bin_low",
        f"low + (bin_no + 1) * span / {n_bins} AS bin_high",
        "n_cells",
        "n_cells / sum(n_cells) OVER (PARTITION BY source_file, metric) AS fraction",
    )


def _sorted_file_names(cells: DataFrame) -> Column:
    """Return the sorted file names as an array literal. Collects one row per input file, with a size check."""
    names = collect_bounded(
        cells.select("source_file").distinct(), MAX_FILES, "input files"
    )
    return array_literal(sorted(names["source_file"].to_pylist()), "string")


def _file_index(cells: DataFrame) -> Column:
    return (F.array_position(_sorted_file_names(cells), F.col("source_file")) - 1).cast(
        "int"
    )


def cells_per_file(cells: DataFrame) -> DataFrame:
    """Count cells and distinct samples per file, and assign a colour index based only on the file names."""
    counts = cells.groupBy("source_file").agg(
        F.expr("count(*) AS n_cells"),
        F.expr("count(DISTINCT sample_name) AS n_samples"),
    )
    indexed = counts.withColumn("file_no", _file_index(cells))
    return indexed.withColumn("color_index", F.col("file_no") % PALETTE_SIZE)


def cells_per_file_and_sample(cells: DataFrame) -> DataFrame:
    """Count cells per file and non-null sample name, filling missing combinations with zero."""
    counts = (
        cells.dropna(subset="sample_name").groupBy("sample_name", "source_file").count()
    )
    samples = counts.groupBy("sample_name").agg(
        F.expr("map_from_entries(collect_list(struct(source_file, count))) AS by_file")
    )
    sample_file_pairs = samples.withColumn(
        "source_file", F.explode(_sorted_file_names(cells))
    )
    return sample_file_pairs.selectExpr(
        "source_file", "sample_name", "nvl(by_file[source_file], 0) AS n_cells"
    )


def cells_per_cluster(cells: DataFrame) -> DataFrame:
    """Return each cluster's size, size rank and a colour index based only on the cluster names."""
    clusters = unpivot_clusterings(cells).withColumn(
        "cluster", label_text(F.col("cluster"))
    )
    window = Window.partitionBy("cluster_col")
    return (
        clusters.groupBy("cluster_col", "cluster")
        .agg(F.count("*").alias("n_cells"))
        .withColumn(
            "size_rank",
            F.row_number().over(window.orderBy(F.desc("n_cells"), "cluster")),
        )
        .withColumn(
            "color_index",
            (F.row_number().over(window.orderBy("cluster")) - 1) % PALETTE_SIZE,
        )
    )


def celltype_composition(predictions: DataFrame) -> DataFrame:
    """Compute counts and fractions of predicted cell types per model, file and sample."""
    counts = predictions.groupBy("model", source_sample(), "predicted_labels").agg(
        F.count("*").alias("n_cells")
    )
    return counts.withColumn(
        "fraction",
        F.expr("n_cells / sum(n_cells) OVER (PARTITION BY model, source_sample)"),
    )


def xy_columns(vector_column: str) -> list[Column]:
    """Return the first two elements of a vector column as ``x`` and ``y``."""
    return [
        F.get(vector_column, axis).cast("double").alias(name)
        for axis, name in enumerate("xy")
    ]


def sample_points(
    points: DataFrame,
    id_column: str = "cell_id",
    n: int = MAX_PLOT_POINTS,
    seed: int = 0,
):
    """Sample up to ``n`` rows uniformly by a seeded hash of their ids, so every plot shows the same points."""
    return points.orderBy(F.xxhash64(id_column, F.lit(seed)), id_column).limit(n)


def sample_embedding_points(
    cells: DataFrame, embeddings: Sequence[str], id_column: str = "cell_id"
) -> DataFrame:
    """Sample labelled points from the first column in ``embeddings`` that has finite coordinates for any cell."""

    def filter_finite(name: str) -> DataFrame:
        return cells.filter(is_finite(F.get(name, 0)) & is_finite(F.get(name, 1)))

    embedding = next(
        (name for name in embeddings[:-1] if not filter_finite(name).isEmpty()),
        embeddings[-1],
    )
    points = filter_finite(embedding).select(
        id_column,
        F.lit(embedding).alias("embedding"),
        *xy_columns(embedding),
        "source_file",
        source_sample(),
    )
    return sample_points(points, id_column).withColumn(
        "color_index", _file_index(cells) % PALETTE_SIZE
    )


def get_expression_at_points(
    points: DataFrame, matrix: DataFrame, layer: str, genes: list[str]
) -> DataFrame:
    """Return each gene's expression and its log1p at the sampled ``(cell_id, x, y)`` points, including zeros."""
    joined = matrix.select("cell_id", "genes", F.col(layer).alias("expr")).join(
        lookup(points), "cell_id"
    )
    values = entries(densify(joined, genes), "expr", keep=["cell_id", "x", "y"])
    return values.selectExpr(
        "cell_id", "gene", "x", "y", "expr", "log1p(expr) AS expr_log1p"
    )


def build_feature_menu(
    features: DataFrame, count_entries: DataFrame, cells: DataFrame
) -> DataFrame:
    """Return the panel genes and all proteins with their menu position and the number of cells expressing each.

    ``count_entries`` holds the ``modality, cell_id, gene`` of each stored count and may contain duplicates.
    """
    keys = ["modality", "gene"]
    menu_features = features.filter(
        "modality = 'prot' OR (modality = 'rna' AND panel_no IS NOT NULL)"
    )
    window = Window.partitionBy("modality").orderBy(
        F.expr("if(modality = 'rna', panel_no, 0)"), "gene"
    )
    menu = menu_features.select(*keys, F.row_number().over(window).alias("menu_no"))
    detections = count_entries.join(
        lookup(menu_features.select(*keys)), keys, "left_semi"
    )
    detections = (
        detections.select(*keys, "cell_id")
        .distinct()
        .join(cells, "cell_id", "left_semi")
    )
    counts = detections.groupBy(*keys).agg(F.count("*").alias("n_cells"))
    return menu.join(counts, keys, "left").selectExpr(
        *keys, "menu_no", "menu_no = 1 AS is_default", "nvl(n_cells, 0) AS n_cells"
    )
