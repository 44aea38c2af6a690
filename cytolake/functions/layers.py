"""Column expressions on sparse matrix rows (one per cell), and aggregates that account for implicit zeros."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

TARGET_SUM = 10_000.0


def row_sum(layer: Column | str) -> Column:
    return F.aggregate(layer, F.lit(0.0), lambda acc, value: acc + value)


def top_sum(layer: Column | str, n: int) -> Column:
    """Sum the ``n`` largest values in the row."""
    return row_sum(F.slice(F.sort_array(layer, asc=False), 1, n))


def filter_by_gene(layer: str, predicate: Callable[[Column], Column]) -> Column:
    """Filter an array aligned with ``genes`` to the elements whose gene satisfies ``predicate``.

    The arrays are zipped rather than indexed inside the filter, where the optimizer could inline the
    expression behind ``genes`` and re-evaluate it for every element.
    """
    pairs = F.arrays_zip(F.col("genes").alias("gene"), F.col(layer).alias("value"))
    return F.filter(pairs, lambda pair: predicate(pair["gene"]))["value"]


def filter_gene_entries(layer: str, predicate: Callable[[Column], Column]) -> Column:
    """Return a layer's ``(gene, value)`` structs, building them only for genes that satisfy ``predicate``."""

    def build_entry(gene: Column, value: Column) -> Column:
        return F.when(
            predicate(gene), F.struct(gene.alias("gene"), value.alias("value"))
        )

    return F.array_compact(F.zip_with("genes", layer, build_entry))


def log_normalized(counts: Column | str, target_sum: float = TARGET_SUM) -> Column:
    """Compute ``ln(1 + target_sum * count / total)`` for each count in the row.

    Dividing first maps equal proportions to identical values, which rank tests rely on. The total is bound
    in the aggregate's finish function, because the optimizer would inline a separate column into the
    per-element lambda and recompute the row sum for every element.
    """
    return F.aggregate(
        counts,
        F.lit(0.0),
        lambda acc, count: acc + count,
        lambda total: F.transform(
            counts, lambda count: F.log1p(count / total * target_sum)
        ),
    )


def mean_with_zeros(value: Column | str, n_cells: Column) -> Column:
    """Aggregate a group's stored values into the mean over ``n_cells`` cells, including implicit zeros."""
    return F.try_divide(F.sum(value), n_cells)


def variance_with_zeros(value: Column | str, n_cells: Column) -> Column:
    """Aggregate a group's stored values into the sample variance over ``n_cells`` cells, including implicit zeros.

    The result is null for a single cell and exactly 0 for constant values.
    """
    n_stored = F.count(value)
    stored_mean = F.avg(value)
    zero_correction = (
        stored_mean * stored_mean * F.try_divide(n_cells - n_stored, n_cells)
    )
    return F.try_divide(n_stored * (F.var_pop(value) + zero_correction), n_cells - 1)


def scaling_sd(variance: Column) -> Column:
    """Return the standard deviation used to scale a gene, or 1 if its variance is 0 or undefined."""
    return F.when(variance > 0, F.sqrt(variance)).otherwise(1.0)
