"""The sparse cell-by-gene matrix.

A matrix is a DataFrame with one row per cell, empty cells included: ``cell_id``, any other cell columns,
``genes`` (the names with a stored value) and one ``array<double>`` column per layer, parallel to
``genes``. A row is bounded by the number of genes. Counts are shuffled once, to build it; after that,
per-cell work needs no shuffle and per-gene work shuffles only partial aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytolake.functions.layers import filter_by_gene
from cytolake.functions.values import array_literal
from cytolake.operators.count_pieces import group_pieces_by_cell, opened
from cytolake.runtime import collect_bounded, lookup

MAX_DENSE_GENES = 10_000


def get_layer_columns(matrix: DataFrame) -> list[str]:
    return [name for name, kind in matrix.dtypes if kind == "array<double>"]


def get_cell_columns(matrix: DataFrame) -> list[str]:
    return [
        name
        for name in matrix.columns
        if name not in ("genes", *get_layer_columns(matrix))
    ]


def collect_distinct_entries() -> Column:
    """Aggregate: a cell's ``(gene, raw_count)`` pairs. Repeated rows collapse before the shuffle."""
    return F.collect_set(F.struct("gene", "raw_count"))


def build_packed_matrix(
    count_rows: DataFrame, cells: DataFrame, n_partitions: int | None = None
) -> DataFrame:
    """The given cells with their counts still in ``pieces``, for callers that move the matrix once more."""
    # Compressed counts look small enough to broadcast long before they are; they are already
    # partitioned by cell, so this join moves only the cell table.
    placed = cells.repartition(n_partitions, "cell_id") if n_partitions else cells
    return placed.hint("shuffle_hash").join(
        group_pieces_by_cell(count_rows, n_partitions), "cell_id", "left"
    )


def build_matrix(
    count_rows: DataFrame, cells: DataFrame, n_partitions: int | None = None
) -> DataFrame:
    """The matrix of the finite positive counts of exactly the given cells, carrying their columns.

    A matrix that is built in as many partitions as it will have buckets is stored without a further shuffle.
    """
    return opened(build_packed_matrix(count_rows, cells, n_partitions))


def entries(
    matrix: DataFrame, *names: str, keep: Sequence[str] = ("cell_id",)
) -> DataFrame:
    """The long form: one row per stored value, with ``gene`` and a column for each named layer."""
    zipped = F.arrays_zip(F.col("genes").alias("gene"), *names)
    return matrix.select(*keep, F.inline(zipped))


def compute_gene_totals(matrix: DataFrame) -> DataFrame:
    """Per gene with an entry: ``n_cells`` and ``total_counts``."""
    grouped = entries(matrix, "counts", keep=()).groupBy("gene")
    return grouped.agg(
        F.count("*").alias("n_cells"), F.sum("counts").alias("total_counts")
    )


def get_distinct_genes(matrix: DataFrame) -> DataFrame:
    """The distinct genes with an entry."""
    return matrix.select(F.explode("genes").alias("gene")).distinct()


def drop_genes_per_row(matrix: DataFrame, unwanted: str) -> DataFrame:
    """Remove from each row the genes in its own array column ``unwanted``, which may be null."""

    def remaining(array: str) -> Column:
        kept = filter_by_gene(array, lambda gene: ~F.array_contains(unwanted, gene))
        return F.when(F.size(unwanted) > 0, kept).otherwise(F.col(array))

    return matrix.withColumns(
        {name: remaining(name) for name in ("genes", *get_layer_columns(matrix))}
    ).drop(unwanted)


def filter_cells(matrix: DataFrame, min_genes: int | None) -> DataFrame:
    """Keep the cells with at least ``min_genes`` entries."""
    return matrix.filter(F.size("genes") >= (min_genes or 0))


def filter_genes(matrix: DataFrame, min_cells: int | None) -> DataFrame:
    """Keep the genes with entries in at least ``min_cells`` cells. No cell is dropped.

    Rare genes have fewer than ``min_cells`` entries each, so the list of cells to edit does not grow
    with the matrix, and the matrix itself stays where it is.
    """
    if (min_cells or 0) <= 1:
        return matrix
    counts = matrix.select(F.explode("genes").alias("gene")).groupBy("gene").count()
    return drop_genes(matrix, counts.filter(F.col("count") < min_cells))


def drop_genes(matrix: DataFrame, genes: DataFrame) -> DataFrame:
    """Remove the entries of these genes. Only those entries are gathered, to find the cells to edit."""
    unwanted = matrix.select("cell_id", F.explode("genes").alias("gene")).join(
        lookup(genes.select("gene")), "gene"
    )
    edits = unwanted.groupBy("cell_id").agg(
        F.collect_list("gene").alias("unwanted_genes")
    )
    return drop_genes_per_row(
        matrix.join(lookup(edits), "cell_id", "left"), "unwanted_genes"
    )


def collect_gene_names(genes: DataFrame) -> list[str]:
    """The sorted names of a short gene table, such as a marker or antibody panel."""
    table = collect_bounded(genes.select("gene"), MAX_DENSE_GENES, "genes in a panel")
    return sorted(set(table["gene"].to_pylist()))


def densify(matrix: DataFrame, genes: list[str]) -> DataFrame:
    """Give every row exactly these genes, in this order, with explicit zeros."""
    wanted = array_literal(genes, "string")

    def look_up(stored: Column) -> Column:
        return F.transform(wanted, lambda gene: F.coalesce(stored[gene], F.lit(0.0)))

    def filled(layer: str) -> Column:
        # Passing through a one-element array computes the row once rather than once per gene.
        return F.transform(F.array(F.map_from_arrays("genes", layer)), look_up)[0]

    return matrix.withColumns(
        {
            **{layer: filled(layer) for layer in get_layer_columns(matrix)},
            "genes": wanted,
        }
    )
