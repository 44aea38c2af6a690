"""Doublet detection by comparison with synthetic doublets (Wolock et al. 2019).

Each input file has its own embedding space, model, neighbourhood size and threshold. All files are processed in
the same Spark jobs, and each file is split into random shards to limit the memory used per task.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cytolake.config import DoubletConfig
from cytolake.functions.arrays import to_coo_entries, flat, lengths, to_lists
from cytolake.functions.layers import (
    TARGET_SUM,
    mean_with_zeros,
    row_sum,
    variance_with_zeros,
)
from cytolake.functions.values import SCALE_LIMIT
from cytolake.operators.matrix import entries
from cytolake.operators.neighbors import MAX_SPACES, count_odd_neighbors
from cytolake.operators.partial_sums import tree_sum
from cytolake.operators.pca import compute_top_eigenpairs
from cytolake.operators.qc import rollup_by_file, ensure_source_file
from cytolake.runtime import (
    collect_bounded,
    create_local_dataframe,
    lookup,
    materialize,
    spread,
)

MIN_CELLS = 10
SHARD_CELLS = 2048
HISTOGRAM_BINS = 128
# Maximum height of an accepted histogram valley, as a fraction of the lower peak.
MAX_VALLEY_HEIGHT = 0.95

PLAN_SCHEMA = (
    "source_file string, space int, n_cells bigint, first_shard int, n_shards int"
)
SHARD_SCHEMA = "space int, shard int, origin int, ids binary, counts binary, scaling binary, gram binary"
POINT_SCHEMA = "space int, id bigint, cell_id bigint, vector array<double>"


def score_doublets(matrix: DataFrame, config: DoubletConfig) -> DataFrame:
    """Return ``cell_id, source_file, doublet_score, threshold, predicted_doublet`` for a materialized count matrix.

    The score increases with the fraction of synthetic doublets among a cell's neighbours. Files with fewer than
    ten cells get null scores, and a file without a clear threshold has no predicted doublets.
    """
    matrix = ensure_source_file(matrix).select(
        "cell_id", "source_file", "genes", "counts"
    )
    plans = _plan_shards(matrix)
    points = materialize(_embed_profiles(matrix, plans, config))
    # Synthetic profiles have odd ids.
    knn_counts = count_odd_neighbors(
        points, {plan.space: _neighborhood_size(plan.n_cells, config) for plan in plans}
    )
    knn_counts = materialize(
        knn_counts.withColumnRenamed("n_odd", "n_synthetic").join(
            points.drop("vector"), "id"
        )
    )

    histograms = (
        knn_counts.filter("cell_id IS NULL")
        .groupBy("space", "k", "n_synthetic")
        .count()
    )
    thresholds = histograms.groupBy("space").applyInArrow(
        lambda histogram: _compute_doublet_threshold(histogram, config),
        "space int, threshold double",
    )
    scores = knn_counts.join(lookup(thresholds), "space").select(
        "cell_id",
        doublet_score(F.col("n_synthetic"), F.col("k"), config).alias("doublet_score"),
        "threshold",
    )
    cells = matrix.select("cell_id", "source_file").join(scores, "cell_id", "left")
    return cells.withColumn(
        "predicted_doublet", F.expr("nvl(doublet_score > threshold, false)")
    )


def _neighborhood_size(n_cells: int, config: DoubletConfig) -> int:
    """Return half the square root of the cell count, scaled up to account for the synthetic profiles."""
    return round(
        math.floor(math.sqrt(n_cells) / 2 + 0.5) * (1 + config.sim_doublet_ratio)
    )


def doublet_score(n_synthetic, k, config: DoubletConfig):
    """Return the doublet probability given the synthetic count among ``k`` neighbours. Accepts columns or arrays."""
    synthetic_fraction = (n_synthetic + 1) / (k + 2)
    doublet_weight = synthetic_fraction * (
        config.doublet_rate / config.sim_doublet_ratio
    )
    return doublet_weight / (
        doublet_weight + (1 - synthetic_fraction) * (1 - config.doublet_rate)
    )


def with_doublet_report(calls: DataFrame, config: DoubletConfig) -> DataFrame:
    """Add the detection method, the expected doublet rate and the rate detected in each cell's file."""
    rates = calls.groupBy("source_file").agg(
        F.expr("avg(int(predicted_doublet)) AS detected_doublet_rate")
    )
    annotated = calls.withColumns(
        {
            "doublet_method": F.lit(config.method),
            "doublet_rate": F.lit(config.doublet_rate),
        }
    )
    return annotated.join(lookup(rates), "source_file")


def doublet_rates(calls: DataFrame, config: DoubletConfig) -> DataFrame:
    """Return the detected and expected doublet rates, per file and overall."""
    return rollup_by_file(
        calls,
        F.expr("count(*) AS n_cells"),
        F.expr("count_if(predicted_doublet) AS n_doublets"),
        F.expr("count_if(NOT predicted_doublet) AS n_remaining"),
        F.expr("avg(int(predicted_doublet)) AS detected_doublet_rate"),
    ).withColumn("doublet_rate", F.lit(config.doublet_rate))


class _FileShardPlan(NamedTuple):
    """A file's space id, cell count and range of global shard ids."""

    source_file: str
    space: int
    n_cells: int
    first_shard: int
    n_shards: int


def _plan_shards(matrix: DataFrame) -> list[_FileShardPlan]:
    """Build a shard plan for every file with at least ``MIN_CELLS`` cells."""
    files = collect_bounded(
        matrix.groupBy("source_file").count(), MAX_SPACES, "input files"
    ).to_pydict()
    plans, first_shard = [], 0
    for name, n_cells in sorted(zip(files["source_file"], files["count"])):
        if n_cells >= MIN_CELLS:
            plans.append(
                _FileShardPlan(
                    name,
                    len(plans),
                    n_cells,
                    first_shard,
                    math.ceil(n_cells / SHARD_CELLS),
                )
            )
            first_shard += plans[-1].n_shards
    return plans


def _embed_profiles(
    matrix: DataFrame, plans: list[_FileShardPlan], config: DoubletConfig
) -> DataFrame:
    """Project real and synthetic profiles onto the principal components of their file's real cells."""
    files = create_local_dataframe(matrix.sparkSession, plans, PLAN_SCHEMA)
    shard_keys = {
        "space": F.col("space"),
        "shard": F.expr("first_shard + slot"),
        "origin": F.col("slot"),
    }
    slot = F.expr(f"int(pmod(xxhash64(cell_id, {config.seed}), n_shards))")
    cells = (
        matrix.join(F.broadcast(files), "source_file")
        .withColumn("slot", slot)
        .withColumns(shard_keys)
    )
    file_shards = files.withColumn(
        "slot", F.expr("explode(sequence(0, n_shards - 1))")
    ).withColumns(shard_keys)
    variable_genes = materialize(_select_variable_genes_per_file(cells, config.n_genes))
    panels = file_shards.select(*shard_keys).join(
        variable_genes.drop("gene"), "space", "left"
    )

    n_shards = sum(plan.n_shards for plan in plans)
    panel_counts = _extract_panel_counts(
        cells, variable_genes, len(plans) * config.n_genes
    )
    by_shard = [
        spread(df, "shard", n_shards).groupBy("shard") for df in (panel_counts, panels)
    ]
    shards = materialize(
        by_shard[0].cogroup(by_shard[1]).applyInArrow(_summarize_shard, SHARD_SCHEMA)
    )

    grams = shards.selectExpr("space AS key", "origin", "gram AS numbers")
    grams = tree_sum(grams, max((plan.n_shards for plan in plans), default=1))
    fits = grams.mapInArrow(
        lambda batches: _compute_pca_loadings(batches, config.n_components),
        "space int, loadings binary",
    )
    loadings = file_shards.select("space", "shard").join(fits, "space").drop("space")

    def simulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _simulate_and_project(shard, config) for shard in batch.to_pylist()
            )

    return spread(
        shards.drop("gram").join(loadings, "shard"), "shard", n_shards
    ).mapInArrow(simulate, POINT_SCHEMA)


def _select_variable_genes_per_file(cells: DataFrame, n_genes: int) -> DataFrame:
    """Return each file's most variable genes after log-normalisation, with their means and standard deviations."""
    values = entries(
        cells.withColumn("total", row_sum("counts")),
        "counts",
        keep=["space", "n_cells", "total"],
    )
    values = values.withColumn(
        "norm_data", F.log1p(F.col("counts") / F.col("total") * TARGET_SUM)
    )
    moments = values.groupBy("space", "gene").agg(
        mean_with_zeros("norm_data", F.first("n_cells")).alias("mean"),
        F.sqrt(variance_with_zeros("norm_data", F.first("n_cells"))).alias("sd"),
    )
    rank = F.row_number().over(
        Window.partitionBy("space").orderBy(F.desc("sd"), "gene")
    )
    return (
        moments.filter("sd > 0")
        .withColumn("place", rank)
        .filter(F.col("place") <= n_genes)
    )


def _extract_panel_counts(
    cells: DataFrame, panels: DataFrame, n_panel_genes: int
) -> DataFrame:
    """Return each cell's ``total`` and its ``counts`` for its file's gene panel, with panel indices in ``places``.

    Counts for all other genes are dropped before the shuffle.
    """
    table = collect_bounded(
        panels.select("space", "place", "gene"),
        n_panel_genes,
        "genes in the files' panels",
    )
    table = table.sort_by([("space", "ascending"), ("place", "ascending")])
    spaces = np.asarray(table["space"])
    genes = pc.dictionary_encode(table["gene"].combine_chunks(), "encode")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("space")
            for space, start, size in zip(
                *np.unique(batch["space"], return_index=True, return_counts=True)
            ):
                rows, (gene_start, gene_end) = batch.slice(
                    start, size
                ), np.searchsorted(spaces, [space, space + 1])
                row_idx, col_idx, values = to_coo_entries(
                    rows, "counts", genes[gene_start:gene_end].dictionary_decode()
                )
                sizes = np.bincount(row_idx, minlength=size)
                cell_idx = np.arange(size).repeat(lengths(rows["counts"]))
                columns = {
                    "total": np.bincount(cell_idx, flat(rows["counts"]), size).astype(
                        float
                    ),
                    "places": to_lists(col_idx, sizes),
                    "counts": to_lists(values, sizes),
                }
                yield pa.record_batch(
                    {name: rows[name] for name in ("shard", "cell_id")} | columns
                )

    wide = cells.selectExpr(
        "space",
        "shard",
        "bigint(cell_id) AS cell_id",
        "genes",
        "CAST(counts AS array<double>)",
    )
    return wide.mapInArrow(
        extract,
        "shard int, cell_id bigint, total double, places array<int>, counts array<double>",
    )


def _standardize(counts: np.ndarray, scaling: np.ndarray) -> np.ndarray:
    """Log-normalise panel counts and return clipped z-scores. The last column of ``counts`` is the cell's total."""
    log_counts = np.log1p(
        counts[:, :-1] / np.maximum(counts[:, -1:], np.finfo(float).tiny) * TARGET_SUM
    )
    return np.clip((log_counts - scaling[0]) / scaling[1], -SCALE_LIMIT, SCALE_LIMIT)


def _summarize_shard(cells: pa.Table, panel: pa.Table) -> pa.Table:
    """Return one row with a shard's compressed panel counts and the lower triangle of its partial Gram matrix."""
    shard_keys = {name: panel[name][:1] for name in ("space", "shard", "origin")}
    cells, panel = cells.sort_by("cell_id"), panel.drop_null().sort_by("place")
    counts = np.zeros((cells.num_rows, panel.num_rows + 1))
    row_idx = np.arange(cells.num_rows).repeat(lengths(cells["places"]))
    counts[row_idx, flat(cells["places"])], counts[:, -1] = (
        flat(cells["counts"]),
        cells["total"],
    )
    scaling = np.array([panel["mean"], panel["sd"]])
    scaled = _standardize(counts, scaling)
    gram = (scaled.T @ scaled)[np.tri(panel.num_rows, dtype=bool)]
    arrays = {
        "ids": np.asarray(cells["cell_id"]),
        "counts": counts,
        "scaling": scaling,
        "gram": gram,
    }
    serialized = {name: array.tobytes() for name, array in arrays.items()}
    serialized["counts"] = zlib.compress(serialized["counts"], 1)
    return pa.table(
        shard_keys | {name: [payload] for name, payload in serialized.items()}
    )


def _compute_pca_loadings(
    batches: Iterator[pa.RecordBatch], n_components: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        loadings = []
        for triangle in map(np.frombuffer, batch["numbers"].to_pylist()):
            gram = np.zeros((math.isqrt(2 * len(triangle)),) * 2)
            gram[np.tri(len(gram), dtype=bool)] = triangle
            loadings.append(compute_top_eigenpairs(gram, n_components)[1].tobytes())
        yield pa.record_batch({"space": batch["key"], "loadings": loadings})


def _simulate_and_project(shard: dict, config: DoubletConfig) -> pa.RecordBatch:
    """Simulate doublets within a shard and project its real and synthetic profiles onto the principal components.

    A shard is a random subset of its file, so sampling pairs within it is equivalent to sampling from the file.
    """
    ids = np.frombuffer(shard["ids"], np.int64)
    scaling = np.frombuffer(shard["scaling"]).reshape(2, -1)
    n_genes = scaling.shape[1]
    counts = np.frombuffer(zlib.decompress(shard["counts"])).reshape(-1, n_genes + 1)
    loadings = np.frombuffer(shard["loadings"]).reshape(n_genes, -1 if n_genes else 0)
    rng = np.random.default_rng([config.seed, *ids[:1].view(np.uint64).tolist()])
    first_parents = rng.choice(len(ids), round(len(ids) * config.sim_doublet_ratio))
    second_parents = (
        first_parents + 1 + rng.choice(max(len(ids) - 1, 1), len(first_parents))
    ) % max(len(ids), 1)
    profiles = np.vstack([counts, counts[first_parents] + counts[second_parents]])
    is_synthetic = np.arange(len(profiles)) >= len(ids)
    return pa.record_batch(
        {
            "space": np.full(len(profiles), shard["space"], np.int32),
            # Permute the ids so that distance tie-breaking favours neither real nor synthetic profiles.
            "id": (shard["shard"] << 32)
            + 2 * rng.permutation(len(profiles))
            + is_synthetic,
            "cell_id": pa.array(np.resize(ids, len(profiles)), mask=is_synthetic),
            "vector": to_lists(_standardize(profiles, scaling) @ loadings),
        }
    )


def _compute_doublet_threshold(histogram: pa.Table, config: DoubletConfig) -> pa.Table:
    """Compute a file's score threshold from the histogram of ``n_synthetic`` over its synthetic profiles."""
    k = histogram["k"][0].as_py()
    n_synthetic = np.asarray(histogram["n_synthetic"])
    # Scores take only k + 1 values. Spread each over its interval so that the gaps are not mistaken for valleys.
    edges = doublet_score(np.arange(k + 2) - 0.5, k, config)
    cumulative_counts = np.concatenate(
        [[0], np.cumsum(np.bincount(n_synthetic, histogram["count"], k + 1))]
    )
    grid = np.linspace(edges[0], edges[-1], HISTOGRAM_BINS + 1)
    valley = find_histogram_valley(np.diff(np.interp(grid, edges, cumulative_counts)))
    threshold = None if valley is None else float(grid[valley : valley + 2].mean())
    return pa.table(
        {
            "space": histogram["space"][:1],
            "threshold": pa.array([threshold], pa.float64()),
        }
    )


def find_histogram_valley(density: np.ndarray) -> int | None:
    """Smooth a histogram until at most two peaks remain, and return the index of the minimum between them.

    Return None if fewer than two peaks remain or the valley is too shallow.
    """
    while True:
        density = np.convolve(
            np.pad(density, 1, mode="edge"), [0.25, 0.5, 0.25], mode="valid"
        )
        padded = np.pad(density, 1)
        peaks = np.flatnonzero((density > padded[:-2]) & (density >= padded[2:]))
        if len(peaks) <= 2:
            break
    if len(peaks) < 2:
        return None
    valley = int(peaks[0] + density[peaks[0] : peaks[1]].argmin())
    return (
        valley if density[valley] <= MAX_VALLEY_HEIGHT * density[peaks].min() else None
    )
