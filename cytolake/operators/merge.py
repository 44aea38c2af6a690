"""Merge cells from multiple inputs. Genes need no alignment because missing values are implicit zeros."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.functions.layers import row_sum
from cytolake.functions.names import with_repeat_suffix
from cytolake.operators.matrix import get_cell_columns, entries
from cytolake.operators.ranking import add_row_index


def add_cell_key_and_batch(cells: DataFrame, *, lone_input: bool = False) -> DataFrame:
    """Add ``cell_key`` and ``batch`` from ``input_no`` and ``barcode``.

    Barcodes are not unique across inputs, so they are prefixed by input; a single input gets no prefix and a null
    batch. Any remaining duplicate keys get a numeric suffix in ``cell_id`` order.
    """
    key = (
        F.col("barcode")
        if lone_input
        else F.expr("concat('sample', input_no, '_', barcode)")
    )
    batch = (
        F.lit(None).cast("string")
        if lone_input
        else F.expr("concat('sample_', input_no)")
    )
    keyed = add_row_index(
        cells.withColumns({"cell_key": key, "batch": batch}),
        ["cell_key"],
        "cell_id",
        "earlier",
    )
    return keyed.withColumn(
        "cell_key", with_repeat_suffix(F.col("cell_key"), F.col("earlier"))
    ).drop("earlier")


def cells_with_rows(cells: DataFrame, count_rows: DataFrame) -> DataFrame:
    """Return the cells with at least one row in a modality, regardless of the count value."""
    return cells.join(count_rows.select("cell_id").distinct(), "cell_id", "left_semi")


def build_feature_table(
    matrix: DataFrame, n_cells: int, listed_genes: DataFrame | None
) -> DataFrame:
    """Return the union of the observed and listed genes, with detection statistics for each.

    The ``listed`` column is false for a gene that has counts but is missing from the inputs' feature lists. If
    ``listed_genes`` is None, every gene is treated as listed.
    """
    if "input_no" not in matrix.columns:
        matrix = matrix.withColumn("input_no", F.lit(1))
    # Track inputs in a bitmask so each gene's partial aggregates have one row per 64 inputs rather than one per input.
    with_bitmask = matrix.selectExpr(
        "*",
        "shiftright(input_no, 6) AS word",
        "shiftleft(1L, int(input_no & 63)) AS bit",
    )
    gene_stats = (
        entries(with_bitmask, "counts", keep=["word", "bit"])
        .groupBy("gene", "word")
        .agg(
            F.count("*").alias("n"),
            F.sum("counts").alias("total"),
            F.bit_or("bit").alias("inputs"),
        )
        .withColumn("listed", F.lit(listed_genes is None))
    )
    if listed_genes is not None:
        gene_stats = gene_stats.unionByName(
            listed_genes.selectExpr("gene", "true AS listed"), allowMissingColumns=True
        )
    return gene_stats.groupBy("gene").agg(
        F.expr("bool_or(listed) AS listed"),
        F.expr("nvl(sum(bit_count(inputs)), 0) AS n_inputs"),
        F.expr("nvl(sum(n), 0) AS n_cells"),
        F.expr("nvl(sum(total), 0) AS total_counts"),
        F.expr(f"try_divide(nvl(sum(total), 0), {n_cells}) AS mean_counts"),
    )


def compute_cell_totals(matrix: DataFrame) -> DataFrame:
    """Return the matrix's cell columns with ``n_entries`` and ``total_counts``."""
    n_entries = F.size("genes").cast("bigint").alias("n_entries")
    return matrix.select(
        *get_cell_columns(matrix), n_entries, row_sum("counts").alias("total_counts")
    )
