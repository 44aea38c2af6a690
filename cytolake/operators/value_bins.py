"""Range partitioning of each gene's values into bins small enough to sort in one task.

The cut points come from a sample of the cells and only affect load balancing: ranks computed within each bin
and offset by the sizes of the lower bins are exact, regardless of the sample.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.operators.matrix import entries
from cytolake.runtime import materialize

BIN_VALUES = 1_000_000
# Once these limits are reached, bins grow larger instead. MAX_CUT_POINTS bounds the broadcast (8 bytes per cut point).
MAX_BINS_PER_GENE = 4096
MAX_CUT_POINTS = 2_000_000
SAMPLED_VALUES_PER_BIN = 16


def assign_bins(
    values: DataFrame, matrix: DataFrame, layer: str, n_cells: int
) -> DataFrame:
    """Add ``bin`` to the ``(gene, layer)`` entries of a matrix with ``n_cells`` cells, without shuffling them.

    Bin IDs increase with the values. Odd bins hold values equal to a cut point, so they need no sorting. A value
    frequent enough to overflow a bin is almost certain to be chosen as a cut point.
    """
    cuts, max_cuts = _compute_cut_points(matrix, layer, n_cells)
    with_cuts = values.join(F.broadcast(cuts), "gene", "left").withColumn(
        "below", F.lit(0)
    )
    # Unroll the binary search so that it stays in whole-stage codegen.
    for step in (1 << bit for bit in reversed(range(max_cuts.bit_length()))):
        next_index = F.expr(
            f"if(get(cuts, below + {step - 1}) < {layer}, below + {step}, below)"
        )
        with_cuts = with_cuts.withColumn("below", next_index)
    # explode() blocks predicate pushdown on the bin; a pushed-down filter would triple in size with every search step.
    return with_cuts.selectExpr(
        *values.columns,
        f"explode(array(2 * below + int(get(cuts, below) <=> {layer}))) AS bin",
    )


def _compute_cut_points(
    matrix: DataFrame, layer: str, n_cells: int
) -> tuple[DataFrame, int]:
    """Return the sorted ``cuts`` of the genes that need them, and an upper bound on the number of cuts per gene."""
    n_bins = min(n_cells // BIN_VALUES + 1, MAX_BINS_PER_GENE)
    stride = max(1, n_cells // (n_bins * SAMPLED_VALUES_PER_BIN))
    sampled = entries(
        matrix.filter(f"pmod(xxhash64(cell_id), {stride}) = 0"), layer, keep=()
    )
    samples = materialize(
        sampled.groupBy("gene").agg(F.sort_array(F.collect_list(layer)).alias("sample"))
    )
    n_sampled, max_sample_size = samples.selectExpr(
        "nvl(sum(size(sample)), 0)", "nvl(max(size(sample)), 0)"
    ).first()
    cut_stride = max(SAMPLED_VALUES_PER_BIN, math.ceil(n_sampled / MAX_CUT_POINTS))
    cuts = f"array_distinct(filter(sample, (value, place) -> place % {cut_stride} = {cut_stride - 1})) AS cuts"
    return (
        samples.filter(F.size("sample") >= cut_stride).selectExpr("gene", cuts),
        max_sample_size // cut_stride,
    )
