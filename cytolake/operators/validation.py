"""Data quality checks on raw inputs, to run before any analysis."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytolake.functions.names import ascii_lower, modality_name
from cytolake.functions.values import finite_or_zero, is_valid_count, is_finite
from cytolake.operators.matrix import collect_distinct_entries
from cytolake.operators.qc import rollup_by_file
from cytolake.runtime import lookup

# Maps each file extension to its input format.
INPUT_FORMATS = {
    ".h5ad": "single",
    ".h5mu": "multi",
    ".mtx": "text",
    ".rds": "converted",
    ".h5seurat": "converted",
}
# A HyperLogLog sketch with 2 ** 14 registers has a standard error below 1%.
SKETCH_BITS = 14


def check_manifest(
    input_files: DataFrame,
    cells: DataFrame,
    count_rows: DataFrame,
    formats: Mapping[str, str] = INPUT_FORMATS,
) -> DataFrame:
    """Report the format, modalities, acceptance status and size of each input in the manifest.

    ``formats`` maps each accepted extension to its format. The default covers source formats as delivered, some of
    which must be exported before a merge can read them.
    """
    format_map = F.create_map(
        *[F.lit(text) for pair in formats.items() for text in pair]
    )
    file_format = F.coalesce(
        format_map[ascii_lower(F.col("file_ext"))], F.lit("unsupported")
    )
    assays = F.array_compact(F.coalesce("assays", F.array()))
    modalities = F.sort_array(F.array_distinct(F.transform(assays, modality_name)))
    has_rna = F.array_contains(modalities, "rna")
    report = input_files.select(
        "source_file",
        file_format.alias("format"),
        F.concat_ws(",", modalities).alias("modalities"),
        (has_rna & F.array_contains(modalities, "prot")).alias("multimodal"),
        (has_rna & (file_format != "unsupported")).alias("accepted"),
    )
    for name, df in {"n_cells": cells, "n_rna_rows": count_rows}.items():
        counts_per_file = df.groupBy("source_file").agg(F.count("*").alias(name))
        report = report.join(counts_per_file, "source_file", "left").fillna({name: 0})
    return report


def classify_count_value(raw_count: Column) -> Column:
    """Return the reason a raw count is invalid, or ``ok`` if it is valid."""
    return (
        F.when(raw_count.isNull(), "missing")
        .when(F.isnan(raw_count), "nan")
        .when(F.abs(raw_count) == math.inf, "infinite")
        .when(raw_count < 0, "negative")
        .when(raw_count == 0, "zero")
        .otherwise("ok")
    )


def classify_count_rows(
    count_rows: DataFrame, cells: DataFrame, genes: DataFrame
) -> DataFrame:
    """Label each distinct row with a ``verdict``, and count any duplicates in ``n_rows`` of an extra ``repeat`` row."""
    columns = count_rows.columns
    # Join on the unknown cells because, unlike the known cells, they are usually few enough to broadcast.
    unknown_cells = (
        count_rows.select("cell_id").distinct().join(cells, "cell_id", "left_anti")
    )
    status = (
        F.when(F.col("cell_id").isNull() | F.col("stray").isNotNull(), "unknown_cell")
        .when(F.col("known_gene").isNull(), "unknown_feature")
        .otherwise(classify_count_value(F.col("raw_count")))
    )
    return (
        count_rows.groupBy(*columns)
        .agg(F.count("*").alias("copies"))
        .join(
            lookup(genes.selectExpr("gene", "true AS known_gene").distinct()),
            "gene",
            "left",
        )
        .join(lookup(unknown_cells.withColumn("stray", F.lit(True))), "cell_id", "left")
        .withColumn("first_verdict", status)
        .selectExpr(
            "*", "explode(if(copies > 1, array(false, true), array(false))) AS again"
        )
        .selectExpr(
            *columns,
            "if(again, 'repeat', first_verdict) AS verdict",
            "if(again, copies - 1, 1) AS n_rows",
        )
    )


def compute_modality_overlap(cells: DataFrame, protein_rows: DataFrame) -> DataFrame:
    """Count droplets per file by available modalities, to show how many a multimodal merge would drop."""
    with_protein = (
        protein_rows.select("cell_id", "source_file").distinct().groupBy("cell_id")
    )
    droplets = cells.selectExpr("cell_id", "source_file AS rna_file").join(
        with_protein.agg(F.min("source_file").alias("prot_file")), "cell_id", "full"
    )
    return droplets.groupBy(
        F.coalesce("rna_file", "prot_file").alias("source_file")
    ).agg(
        F.expr("count(rna_file, prot_file) AS n_both"),
        F.expr("count_if(prot_file IS NULL) AS n_rna_only"),
        F.expr("count_if(rna_file IS NULL) AS n_prot_only"),
        F.expr("count(rna_file, prot_file) / count(*) AS shared_fraction"),
    )


def summarize_matrix(
    count_rows: DataFrame, cells: DataFrame, genes: DataFrame
) -> DataFrame:
    """Return one row with the dimensions, density and value range of the matrix for the given cells and genes."""
    known_gene_rows = count_rows.join(genes.select("gene"), "gene", "left_semi")
    rows = known_gene_rows.groupBy("cell_id").agg(
        collect_distinct_entries()["raw_count"].alias("stored")
    )
    rows = rows.join(cells.select("cell_id").hint("shuffle_hash"), "cell_id")
    has_non_finite = F.exists(
        "stored", lambda value: ~F.coalesce(is_finite(value), F.lit(False))
    )
    totals = rows.withColumn("values", F.transform("stored", finite_or_zero)).agg(
        F.expr("nvl(sum(size(filter(values, value -> value != 0))), 0) AS n_nonzero"),
        F.expr("min(array_min(values)) AS low"),
        F.expr("max(array_max(values)) AS high"),
        (F.count_if(has_non_finite) > 0).alias("any_non_finite"),
    )
    dimensions = {
        "n_cells": cells.agg(F.count("*")).scalar(),
        "n_features": genes.agg(F.count("*")).scalar(),
    }
    implicit_zero = "if(n_nonzero < n_cells * n_features, 0d, NULL)"
    return totals.withColumns(dimensions).selectExpr(
        *dimensions,
        "n_nonzero",
        "try_divide(n_nonzero, n_cells * n_features) AS density",
        f"least(low, {implicit_zero}) AS min_value",
        f"greatest(high, {implicit_zero}) AS max_value",
        "any_non_finite",
    )


def estimate_sizes(count_rows: DataFrame) -> DataFrame:
    """Count valid rows and estimate distinct cells and genes per file; the total merges the per-file sketches."""
    sketches = (
        count_rows.filter(is_valid_count(F.col("raw_count")))
        .groupBy("source_file")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("cell_id", SKETCH_BITS).alias("cells"),
            F.hll_sketch_agg(F.xxhash64("gene"), SKETCH_BITS).alias("genes"),
        )
    )

    def estimate_distinct(name: str) -> Column:
        # A self-union makes the sketch independent of input order, so the estimate is deterministic across runs.
        merged = F.hll_union_agg(name)
        return F.hll_sketch_estimate(F.hll_union(merged, merged)).alias(f"n_{name}")

    return rollup_by_file(
        sketches,
        F.sum("n_rows").alias("n_rows"),
        estimate_distinct("cells"),
        estimate_distinct("genes"),
    )
