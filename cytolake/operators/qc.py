"""Quality control (QC) metrics and filters for cells and genes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytolake.config import QcConfig
from cytolake.functions.layers import filter_gene_entries, row_sum, top_sum
from cytolake.functions.names import GENE_GROUPS, gene_matches, is_valid_sample
from cytolake.functions.values import array_literal, percentage
from cytolake.operators.matrix import get_cell_columns, compute_gene_totals
from cytolake.operators.ranking import get_max_group_size, aggregate_with_quantiles
from cytolake.runtime import lookup

NUM_TOP_GENES = 20
TWO_SIDED_METRICS = (
    "log1p_total_counts",
    "log1p_n_genes_by_counts",
    "pct_counts_in_top_20_genes",
)
UPPER_BOUND_METRICS = ("pct_counts_mt", "pct_counts_ribo", "pct_counts_hb")
OUTLIER_METRICS = TWO_SIDED_METRICS + UPPER_BOUND_METRICS
# Maps each manual cut-off to its metric, in evaluation order.
CUTOFF_METRICS = {
    "min_genes": "n_genes_by_counts",
    "max_genes": "n_genes_by_counts",
    "min_counts": "total_counts",
    "max_counts": "total_counts",
    "max_mito": "pct_counts_mt",
    "max_ribo": "pct_counts_ribo",
    "max_hb": "pct_counts_hb",
}
NMADS_SWEEP_VALUES = (2.0, 3.0, 4.0, 5.0, 6.0, 8.0, 10.0)
DEFAULT_SOURCE_FILE = "all"
TOTAL = "TOTAL"


def ensure_source_file(cells: DataFrame) -> DataFrame:
    """Add a default ``source_file`` column if it is missing."""
    return (
        cells
        if "source_file" in cells.columns
        else cells.withColumn("source_file", F.lit(DEFAULT_SOURCE_FILE))
    )


def _has_valid_sample(cells: DataFrame) -> Column:
    return (
        is_valid_sample(F.col("sample_name"))
        if "sample_name" in cells.columns
        else F.lit(True)
    )


def filter_valid_samples(cells: DataFrame) -> DataFrame:
    """Drop cells tagged as multiplet or undetermined. No-op if there is no ``sample_name`` column."""
    return cells.filter(_has_valid_sample(cells))


def compute_cell_metrics(
    matrix: DataFrame, gene_groups: Mapping[str, str] = GENE_GROUPS
) -> DataFrame:
    """Compute each cell's total counts, detected genes and percentage of counts in the top genes and each gene group.

    Percentages are NaN for an empty cell. The matrix's cell columns are preserved.
    """

    def sum_group_counts(pattern: str) -> Column:
        return row_sum(
            F.filter("grouped", lambda entry: gene_matches(entry["gene"], pattern))[
                "value"
            ]
        )

    # Prefilter each row once to the few entries that belong to any gene group.
    group_entries = filter_gene_entries(
        "counts", lambda gene: gene_matches(gene, *gene_groups.values())
    )
    cell_columns = get_cell_columns(matrix)
    sums = matrix.withColumn("grouped", group_entries).select(
        *cell_columns,
        F.size("genes").cast("bigint").alias("n_genes_by_counts"),
        row_sum("counts").alias("total_counts"),
        top_sum("counts", NUM_TOP_GENES).alias("top_counts"),
        *[
            sum_group_counts(pattern).alias(f"total_counts_{name}")
            for name, pattern in gene_groups.items()
        ],
    )
    total = F.col("total_counts")
    group_columns = []
    for name in gene_groups:
        group_total = F.col(f"total_counts_{name}")
        group_columns += [
            group_total,
            percentage(group_total, total).alias(f"pct_counts_{name}"),
        ]
    return sums.select(
        *cell_columns,
        "n_genes_by_counts",
        F.log1p("n_genes_by_counts").alias("log1p_n_genes_by_counts"),
        total,
        F.log1p(total).alias("log1p_total_counts"),
        percentage(F.col("top_counts"), total).alias(
            f"pct_counts_in_top_{NUM_TOP_GENES}_genes"
        ),
        *group_columns,
    )


def compute_gene_metrics(
    matrix: DataFrame,
    n_cells: int,
    genes: DataFrame | None = None,
    gene_groups: Mapping[str, str] = GENE_GROUPS,
) -> DataFrame:
    """Compute group flags, cell counts, totals, means and dropout for ``genes`` (default: all genes with an entry)."""
    gene_totals = compute_gene_totals(matrix)
    if genes is not None:
        gene_totals = genes.select("gene").join(gene_totals, "gene", "left").fillna(0)
    mean = F.try_divide("total_counts", F.lit(n_cells))
    return gene_totals.select(
        "gene",
        *[
            gene_matches(F.col("gene"), pattern).alias(name)
            for name, pattern in gene_groups.items()
        ],
        F.col("n_cells").alias("n_cells_by_counts"),
        "total_counts",
        F.log1p("total_counts").alias("log1p_total_counts"),
        mean.alias("mean_counts"),
        F.log1p(mean).alias("log1p_mean_counts"),
        (100 * (1 - F.try_divide("n_cells", F.lit(n_cells)))).alias(
            "pct_dropout_by_counts"
        ),
    )


def unpivot_metrics(
    metrics: DataFrame, keys: Sequence[str], metric_names: Sequence[str]
) -> DataFrame:
    """Unpivot to one ``(keys, metric, value)`` row per cell and metric, so that one job can process all metrics."""
    numeric = metrics.selectExpr(
        *keys, *[f"double({name}) AS {name}" for name in metric_names]
    )
    return numeric.unpivot(list(keys), list(metric_names), "metric", "value")


def compute_mad_thresholds(
    metrics: DataFrame,
    nmads: float = QcConfig.nmads,
    *,
    exact: bool = True,
    ignore_nan: bool = False,
) -> DataFrame:
    """Compute outlier bounds per file and metric: median +/- ``nmads`` unscaled median absolute deviations (MADs).

    A null bound means unbounded. Both bounds are null when the MAD is 0. A single NaN value also makes the
    median and MAD null for that file and metric, unless ``ignore_nan`` excludes it. ``metrics`` is scanned
    several times.
    """
    metrics = ensure_source_file(metrics)
    keys = ["source_file", "metric"]
    quantile_options = {
        "exact": exact,
        "largest_group": (
            get_max_group_size(metrics, ["source_file"]) if exact else None
        ),
    }
    values = unpivot_metrics(metrics, ["source_file"], OUTLIER_METRICS)
    if ignore_nan:
        values = values.filter(~F.isnan("value"))
    aggregates = [
        F.count("*").alias("n_cells"),
        F.bool_or(F.isnan("value")).alias("undefined"),
    ]
    medians = lookup(
        aggregate_with_quantiles(
            values, keys, {"median_value": 0.5}, *aggregates, **quantile_options
        )
    )
    deviations = values.join(medians, keys).withColumn(
        "value", F.expr("abs(value - median_value)")
    )
    mad_stats = aggregate_with_quantiles(
        deviations, keys, {"mad": 0.5}, **quantile_options
    ).join(medians, keys)
    masked_stats = mad_stats.selectExpr(
        *keys,
        "n_cells",
        *[f"if(undefined, NULL, {name}) AS {name}" for name in ("median_value", "mad")],
    )
    return _add_bounds(masked_stats, nmads)


def _add_bounds(statistics: DataFrame, nmads: Column | float) -> DataFrame:
    margin = F.when(F.col("mad") > 0, F.col("mad") * nmads)
    return statistics.withColumns(
        {
            "lower_bound": F.when(
                F.col("metric").isin(*TWO_SIDED_METRICS), F.col("median_value") - margin
            ),
            "upper_bound": F.col("median_value") + margin,
        }
    )


def flag_outliers(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``failed_metrics``, the sorted names of metrics outside the file's bounds, and a ``keep`` flag.

    NaN fails any bounded metric because Spark orders it above every number.
    """
    bounds = thresholds.groupBy("source_file").agg(
        F.expr(
            "map_from_entries(collect_list(struct(metric, struct(lower_bound, upper_bound)))) AS bounds"
        )
    )
    violations = [
        F.expr(
            f"if({m} < bounds['{m}'].lower_bound OR {m} > bounds['{m}'].upper_bound, '{m}', NULL)"
        )
        for m in sorted(OUTLIER_METRICS)
    ]
    flagged = ensure_source_file(metrics).join(lookup(bounds), "source_file", "left")
    flagged = flagged.withColumn("failed_metrics", F.concat_ws(",", *violations)).drop(
        "bounds"
    )
    return flagged.withColumn("keep", F.col("failed_metrics") == "")


def count_failures_by_metric(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return the bounds per file and metric, with the number of cells below and above them."""
    keys = ["source_file", "metric"]
    values = unpivot_metrics(
        ensure_source_file(metrics), ["source_file"], OUTLIER_METRICS
    ).join(lookup(thresholds), keys)
    return values.groupBy(*keys, "lower_bound", "upper_bound").agg(
        F.expr("count(*) AS n_cells"),
        F.expr("count_if(value < lower_bound) AS n_below"),
        F.expr("count_if(nanvl(value, NULL) > upper_bound) AS n_above"),
    )


def sweep_thresholds(
    metrics: DataFrame,
    thresholds: DataFrame,
    nmads_values: Sequence[float] = NMADS_SWEEP_VALUES,
) -> DataFrame:
    """Count retained cells and per-metric failures for each ``nmads`` value, per file and overall.

    ``thresholds`` can come from ``compute_mad_thresholds`` with any multiplier. Medians and MADs do not depend on it,
    so one extra scan covers all values and only counts are shuffled. A cell that fails several metrics is counted
    under each. NaN is handled as in ``flag_outliers``. Empty input returns no rows.
    """
    if not nmads_values or not all(nmads > 0 for nmads in nmads_values):
        raise ValueError("Give at least one choice of nmads, and only positive ones")
    nmads_array = array_literal(sorted(set(map(float, nmads_values))), "double")
    bounds = _add_bounds(
        thresholds.withColumn("nmads", F.explode(nmads_array)), F.col("nmads")
    )
    file_bounds = bounds.groupBy("source_file").pivot("metric", list(OUTLIER_METRICS))
    file_bounds = file_bounds.agg(
        F.expr("sort_array(collect_list(struct(nmads, lower_bound, upper_bound)))")
    )
    file_bounds = lookup(
        file_bounds.select("source_file", F.struct(*OUTLIER_METRICS).alias("bounds"))
    )

    cells = (
        ensure_source_file(metrics)
        .select("source_file", *OUTLIER_METRICS)
        .join(file_bounds, "source_file", "left")
    )
    flagged = cells.select(
        "*", F.posexplode(nmads_array).alias("step", "nmads")
    ).selectExpr(
        "source_file",
        "nmads",
        *[
            f"({m} < get(bounds.{m}, step).lower_bound OR {m} > get(bounds.{m}, step).upper_bound) IS TRUE AS {m}"
            for m in OUTLIER_METRICS
        ],
    )
    summary = rollup_by_file(
        flagged,
        F.expr("count(*) AS n_cells"),
        F.expr(f"count_if(NOT ({' OR '.join(OUTLIER_METRICS)})) AS n_kept"),
        *[F.count_if(name).alias(f"n_failed_{name}") for name in OUTLIER_METRICS],
        within=["nmads"],
    )
    return summary.withColumn("kept_fraction", F.expr("n_kept / n_cells"))


def flag_cutoffs(metrics: DataFrame, config: QcConfig) -> DataFrame:
    """Add ``first_failed``, the first configured cut-off that a cell violates, and a ``keep`` flag."""
    violations = []
    for name, metric in CUTOFF_METRICS.items():
        if (bound := getattr(config, name)) is not None:
            out_of_bounds = (
                F.col(metric) < bound
                if name.startswith("min_")
                else F.col(metric) > bound
            )
            violations.append(F.when(out_of_bounds, name))
    flagged = metrics.withColumn(
        "first_failed", F.coalesce(*violations, F.lit(None).cast("string"))
    )
    return flagged.withColumn("keep", F.col("first_failed").isNull())


def assign_qc_status(
    metrics: DataFrame, config: QcConfig
) -> tuple[DataFrame, DataFrame | None]:
    """Return the cells with a ``qc_status`` column, and the thresholds used (``None`` in manual mode).

    The status is the first match among ``invalid_sample``, ``outlier`` and ``few_genes``, otherwise
    ``passed``. Thresholds are computed only from cells with a valid sample tag.
    """
    if config.mode == "auto":
        thresholds = compute_mad_thresholds(
            filter_valid_samples(metrics), config.nmads, ignore_nan=config.ignore_nan
        )
        flagged = flag_outliers(metrics, thresholds)
    else:
        thresholds = None
        flagged = flag_cutoffs(metrics, config)
    status = (
        F.when(~_has_valid_sample(metrics), "invalid_sample")
        .when(~F.col("keep"), "outlier")
        .when(F.col("n_genes_by_counts") < (config.min_genes or 0), "few_genes")
        .otherwise("passed")
    )
    return (
        flagged.withColumn("qc_status", status).drop(
            "keep", "failed_metrics", "first_failed"
        ),
        thresholds,
    )


def passed(cells: DataFrame) -> DataFrame:
    return cells.filter(F.col("qc_status") == "passed")


def apply_strict_mito_filter(matrix: DataFrame, max_mito: float | None) -> DataFrame:
    """Return metrics for cells with a mitochondrial percentage strictly below ``max_mito`` (all cells if ``None``)."""
    metrics = compute_cell_metrics(matrix, {"mt": GENE_GROUPS["mt"]}).fillna(
        {"pct_counts_mt": 0.0}
    )
    metrics = metrics.select(
        "cell_id", "n_genes_by_counts", "total_counts", "pct_counts_mt"
    )
    return (
        metrics
        if max_mito is None
        else metrics.filter(F.col("pct_counts_mt") < max_mito)
    )


def rollup_by_file(
    df: DataFrame, *aggregates: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate per ``source_file`` and across all files, flagging the overall rows with ``is_total``."""
    grouped = ensure_source_file(df).groupingSets(
        [[*within, "source_file"], [*within]], *within, "source_file"
    )
    summary = grouped.agg(
        (F.grouping("source_file") == 1).alias("is_total"), *aggregates
    )
    label = (
        F.when(F.col("is_total"), TOTAL)
        .otherwise(F.col("source_file"))
        .alias("source_file")
    )
    return summary.select(
        *within, "is_total", label, *summary.columns[len(within) + 2 :]
    )


def summarize_removals(flagged: DataFrame) -> DataFrame:
    """Count the cells where ``keep`` is false, per file and overall."""
    summary = rollup_by_file(
        flagged,
        F.expr("count(*) AS n_cells"),
        F.expr("count_if(NOT keep) AS n_removed"),
    )
    return summary.withColumn("removed_fraction", F.expr("n_removed / n_cells"))


def compute_attrition_funnel(cells: DataFrame) -> DataFrame:
    """Count the cells remaining per file after each filter, with median genes and counts for those that passed."""
    cells = ensure_source_file(cells)
    counts = cells.groupBy("source_file").agg(
        F.expr("count(*) AS n_loaded"),
        F.expr("count_if(qc_status != 'invalid_sample') AS n_valid_sample"),
        F.expr("count_if(qc_status IN ('few_genes', 'passed')) AS n_within_bounds"),
        F.expr("count_if(qc_status = 'passed') AS n_passed"),
    )
    values = unpivot_metrics(
        passed(cells), ["source_file"], ["n_genes_by_counts", "total_counts"]
    )
    medians = aggregate_with_quantiles(
        values, ["source_file", "metric"], {"median_value": 0.5}
    ).groupBy("source_file")
    medians = medians.agg(
        F.expr(
            "max(median_value) FILTER (WHERE metric = 'n_genes_by_counts') AS median_genes"
        ),
        F.expr(
            "max(median_value) FILTER (WHERE metric = 'total_counts') AS median_counts"
        ),
    )
    return counts.join(medians, "source_file", "left")
