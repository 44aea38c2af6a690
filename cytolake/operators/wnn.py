"""Weighted nearest neighbours: a joint RNA and protein graph with per-cell modality weights (Hao et al. 2021)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.functions.arrays import (
    concatenated_ranges,
    argsort_by_distance,
    flat,
    lengths,
    paired_distances,
    position_in_run,
    split_batches,
    to_lists,
    to_matrix,
)
from cytolake.functions.values import euclidean_distance, sigmoid, unit_vector
from cytolake.operators.neighbors import compute_tile_group_size, nearest_neighbors
from cytolake.runtime import materialize, spread

MODALITIES = ("rna", "prot")
CANDIDATES_PER_MODALITY = 200
BANDWIDTH_PARTNERS = 20
MIN_BANDWIDTH = 1e-8
CROSS_AFFINITY_FLOOR = 1e-4
# Keep searching while a candidate could be within this tolerance of the top k, so none is lost to ties or rounding.
SIMILARITY_SLACK = 1e-12
# Approximate limit on the number of shared-neighbour cells that a tile processes in one group.
MAX_GUESTS = 200_000
# Up to this many adjacent tiles are merged, to avoid replicating a cell to each of them.
MAX_POOLED_TILES = 16
PAIRS_PER_BLOCK = 100_000

SURROUNDINGS_SCHEMA = (
    "space int, kind array<bigint>, overlaps array<bigint>, negated_distances array<double>, "
    "mean_vector array<double>, mean_companion array<double>"
)
SHORTLIST_SCHEMA = (
    "id bigint, space int, tile int, carried array<double>, neighbors array<bigint>, similarities array<double>, "
    "n_read int, ceiling double"
)


@dataclass(frozen=True)
class JointNeighbors:
    """Each cell's modality weights, and its joint ``neighbors`` with ``similarities`` and ``distances``."""

    weights: DataFrame
    neighbors: DataFrame


def compute_modality_weights(
    points: DataFrame, k: int, *, exact: bool = True
) -> DataFrame:
    """Compute ``rna_weight`` and ``prot_weight`` for every ``(id, rna, prot)`` row.

    A modality gets a higher weight when its own neighbours predict the cell better than the other modality's do.
    """
    stacked = _stack_modalities(points)
    return _select_weight_columns(
        _compute_affinity_profiles(
            stacked, nearest_neighbors(stacked.drop("companion"), k, exact=exact)
        )
    )


def find_joint_neighbors(
    points: DataFrame,
    k: int,
    *,
    candidates: int = CANDIDATES_PER_MODALITY,
    exact: bool = True,
) -> JointNeighbors:
    """Find each cell's top ``k`` neighbours by weighted similarity, among its nearest cells in either modality.

    The weights are computed from an initial kNN search. The full candidate lists are then scanned only as far as the
    threshold algorithm (Fagin, Lotem and Naor 2003) requires: the last entries scanned in the two lists bound the
    similarity of any unseen candidate. Each cell extends the search in its higher-weighted modality, and falls back
    to the other only if that list is exhausted first.
    """
    stacked = _stack_modalities(points)
    candidates = max(k, candidates)
    knn = materialize(nearest_neighbors(stacked, k, exact=exact))
    profiles = materialize(_compute_affinity_profiles(stacked, knn))
    kernel_params = "array(rna_weight, rna.nearest, rna.bandwidth, prot.nearest, prot.bandwidth) AS carried"
    shortlists = materialize(
        _shortlists(knn.join(profiles.selectExpr("id", kernel_params), "id"), k)
    )

    for space, n_read in {
        "int(carried[0] < 0.5)": k,
        "int(carried[0] >= 0.5)": candidates,
    }.items():
        radii = _compute_search_radii(
            _merge_shortlists(shortlists, k).filter(F.col("n_read") == n_read), space, k
        )
        defaults = {
            "horizon": F.expr("nvl(horizon, -1)"),
            "carried": F.expr("nvl(carried, array_repeat(-1d, 5))"),
        }
        search_points = materialize(
            stacked.join(radii, ["id", "space"], "left").withColumns(defaults)
        )
        if search_points.filter("horizon >= 0").isEmpty():
            break
        extended_knn = nearest_neighbors(search_points, candidates, exact=exact).filter(
            "carried[0] >= 0"
        )
        shortlists = shortlists.union(
            materialize(_shortlists(extended_knn, k)).withColumn("tile", F.lit(None))
        )

    neighbors = _merge_shortlists(shortlists, k).selectExpr(
        "id",
        "tile",
        "best.id AS neighbors",
        "transform(best, c -> -c.negated) AS similarities",
        "transform(best, c -> sqrt(greatest(0, 1 + c.negated) / 2)) AS distances",
    )
    return JointNeighbors(_select_weight_columns(profiles), neighbors)


def _merge_shortlists(shortlists: DataFrame, k: int) -> DataFrame:
    """Merge each cell's shortlists into its top ``k`` distinct candidates, ``best``.

    ``n_read`` is the maximum scan depth, and ``ceilings`` bounds each modality's score for any unseen candidate.
    """
    sort_keys = "zip_with(similarities, neighbors, (similarity, id) -> struct(-similarity AS negated, id AS id))"
    merged = shortlists.groupBy("id").agg(
        F.expr("min(tile) FILTER (WHERE space = 0) AS tile"),
        F.expr("first(carried) AS carried"),
        F.expr("max(n_read) AS n_read"),
        F.array(
            *[
                F.expr(f"min(ceiling) FILTER (WHERE space = {space})")
                for space in (0, 1)
            ]
        ).alias("ceilings"),
        F.expr(f"sort_array(flatten(collect_list({sort_keys}))) AS pooled"),
    )
    distinct_top_k = f"transform(slice(array_distinct(ids), 1, {k}), one -> pooled[int(array_position(ids, one)) - 1])"
    # Bind the IDs through a one-element array so they are evaluated once rather than once per candidate.
    return merged.withColumn(
        "best", F.expr(f"transform(array(pooled.id), ids -> {distinct_top_k})[0]")
    )


def _compute_search_radii(merged: DataFrame, space: str, k: int) -> DataFrame:
    """Return the search radius in ``space`` for each cell whose top ``k`` an unseen candidate could still enter."""
    cells = merged.selectExpr(
        *["id", "carried", "ceilings", f"{space} AS space"],
        f"-get(best, {k - 1}).negated - {SIMILARITY_SLACK}D - ceilings[1 - space] AS lacking",
    )
    min_affinity = "lacking / if(space = 0, carried[0], 1 - carried[0])"
    radius = f"if(lacking > 0, carried[1 + 2 * space] - carried[2 + 2 * space] * ln({min_affinity}), double('inf'))"
    return cells.filter("lacking <= ceilings[space]").selectExpr(
        "id", "space", "carried", f"{radius} AS horizon"
    )


def _stack_modalities(points: DataFrame) -> DataFrame:
    """Unpivot to unit vectors in space 0 (RNA) and space 1 (protein), with the other modality as ``companion``."""
    normalized = points.select(
        "id",
        *[
            unit_vector(F.col(name).cast("array<double>")).alias(name)
            for name in MODALITIES
        ],
    )
    return materialize(
        normalized.selectExpr(
            "id", "stack(2, 0, rna, prot, 1, prot, rna) AS (space, vector, companion)"
        )
    )


def _select_weight_columns(profiles: DataFrame) -> DataFrame:
    return profiles.selectExpr("id", "rna_weight", "1 - rna_weight AS prot_weight")


def _shortlists(found: DataFrame, k: int) -> DataFrame:
    """Reduce candidate lists to the top ``k`` map-side, in the task that produced them."""
    return found.mapInArrow(
        lambda batches: (
            _shortlist_candidates(batch, k)
            for batch in split_batches(batches, 8 * CANDIDATES_PER_MODALITY)
        ),
        SHORTLIST_SCHEMA,
    )


def _shortlist_candidates(rows: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Select the ``k`` most similar candidates from one space.

    ``ceiling`` is that space's weighted affinity for the last candidate scanned.
    """
    counts = lengths(rows["neighbors"])
    cell = np.repeat(np.arange(rows.num_rows), counts)
    neighbors = flat(rows["neighbors"])
    own_distances = flat(rows["distances"])
    other_distances = flat(rows["companion_distances"])
    is_rna, (rna_weight, *kernel_params) = (
        np.asarray(rows["space"])[cell] == 0,
        to_matrix(rows["carried"])[cell].T,
    )

    def compute_affinity(
        distances: np.ndarray, nearest: np.ndarray, bandwidth: np.ndarray
    ) -> np.ndarray:
        return np.exp(-np.maximum(distances - nearest, 0) / bandwidth)

    rna = rna_weight * compute_affinity(
        np.where(is_rna, own_distances, other_distances), *kernel_params[:2]
    )
    prot = (1 - rna_weight) * compute_affinity(
        np.where(is_rna, other_distances, own_distances), *kernel_params[2:]
    )
    upper_bounds = np.zeros(rows.num_rows)
    upper_bounds[counts > 0] = np.where(is_rna, rna, prot)[
        np.cumsum(counts)[counts > 0] - 1
    ]
    top_k = np.lexsort((neighbors, -(rna + prot), cell))[position_in_run(cell) < k]
    n_top = np.minimum(counts, k)
    shortlist = {
        "neighbors": to_lists(neighbors[top_k], n_top),
        "similarities": to_lists((rna + prot)[top_k], n_top),
    }
    passthrough = {name: rows[name] for name in ("id", "space", "tile", "carried")}
    return pa.record_batch(
        passthrough | shortlist | {"n_read": counts, "ceiling": upper_bounds}
    )


def _compute_affinity_profiles(stacked: DataFrame, knn: DataFrame) -> DataFrame:
    """Compute ``rna_weight`` and one struct per modality for each cell.

    The struct holds the affinity kernel's ``nearest`` distance and ``bandwidth``, and the errors from predicting
    the cell's vector in each modality as the mean over this modality's neighbours.
    """
    neighbors = knn.selectExpr(
        "space",
        "id",
        "tile",
        "sort_array(neighbors) AS near",
        "get(distances, 0) AS nearest",
    )
    dedup_key = F.array(F.xxhash64("vector"), F.xxhash64("near"))
    cells = materialize(
        neighbors.join(stacked, ["space", "id"]).withColumn("kind", dedup_key)
    )
    profile = F.struct(
        F.expr("nvl(nearest, 0) AS nearest"),
        F.expr(f"greatest(fringe - nearest, {MIN_BANDWIDTH}) AS bandwidth"),
        euclidean_distance(F.col("vector"), F.col("mean_vector")).alias("own_miss"),
        euclidean_distance(F.col("companion"), F.col("mean_companion")).alias(
            "other_miss"
        ),
    )
    with_profiles = cells.join(
        _surroundings(cells), ["space", "kind"], "left"
    ).withColumn("profile", profile)
    pivoted = with_profiles.groupBy("id").agg(
        F.expr("min_by(profile, space) AS rna"),
        F.expr("max_by(profile, space) AS prot"),
    )

    def score_sql(own: str, other: str) -> str:
        within_affinity, cross_affinity = (
            f"exp(-greatest(0, {error} - {own}.nearest) / {own}.bandwidth)"
            for error in (f"{own}.own_miss", f"{other}.other_miss")
        )
        return f"{within_affinity} / ({cross_affinity} + {CROSS_AFFINITY_FLOOR})"

    return pivoted.withColumn(
        "rna_weight",
        sigmoid(F.expr(f"{score_sql('rna', 'prot')} - {score_sql('prot', 'rna')}")),
    )


def _surroundings(cells: DataFrame) -> DataFrame:
    """Compute the mean neighbour vectors and ``fringe``, the mean distance to the cells sharing the fewest neighbours.

    Cells with identical vectors and neighbours are deduplicated into one weighted row; only the first of
    them can be another cell's neighbour. Each tile receives one copy of every cell that is, or shares, a
    neighbour of its own cells, and counts the overlaps in memory. When a high-degree neighbour causes skew,
    the incoming cells are salted into buckets (``lane``), the tile is replicated to each bucket, and the
    partial results are merged.
    """
    n_tiles = cells.selectExpr("nvl(max(tile) + 1, 0)").first()[0]
    group_size = min(
        compute_tile_group_size(cells.sparkSession, n_tiles), MAX_POOLED_TILES
    )
    cells = cells.withColumn(
        "tile",
        F.expr(f"int(tile DIV {group_size}) + space * {n_tiles // group_size + 1}"),
    )
    first_values = [
        F.min_by(name, "id").alias(name)
        for name in ("id", "tile", "vector", "near", "companion")
    ]
    deduplicated = materialize(
        cells.groupBy("space", "kind").agg(*first_values, F.count("*").alias("copies"))
    )
    tile_neighbors = deduplicated.selectExpr(
        "space", "tile AS host", "explode(near) AS shared"
    ).distinct()
    edges = deduplicated.selectExpr(
        "space", "id", "explode(array_append(near, id)) AS shared"
    )
    replicas = (
        tile_neighbors.join(edges.hint("merge"), ["space", "shared"])
        .select("space", "id", "host")
        .distinct()
    )
    bucket_counts = replicas.groupBy("host").agg(
        F.expr(f"int(ceil(count(*) / {MAX_GUESTS})) AS n_lanes")
    )
    salted = (
        replicas.join(bucket_counts, "host")
        .join(deduplicated, ["space", "id"])
        .withColumn("counted_in", F.expr("host + pmod(hash(id), n_lanes)"))
        .withColumn(
            "lane",
            F.expr(
                "explode(if(tile = host, sequence(host, host + n_lanes - 1), array(counted_in)))"
            ),
        )
    )
    partials = (
        spread(salted, "lane", n_tiles)
        .groupBy("lane", "host")
        .applyInArrow(_compute_partial_neighborhood_stats, SURROUNDINGS_SCHEMA)
    )
    mean_cols = ("mean_vector", "mean_companion")
    sorted_pairs = F.sort_array(
        F.flatten(F.collect_list(F.arrays_zip("overlaps", "negated_distances")))
    )
    merged = partials.groupBy("space", "kind").agg(
        F.slice(sorted_pairs, 1, BANDWIDTH_PARTNERS)["negated_distances"].alias(
            "negated"
        ),
        *[F.collect_list(name).alias(name) for name in mean_cols],
    )
    sum_template = "aggregate(slice({0}, 2, size({0})), {0}[0], (a, b) -> zip_with(a, b, (x, y) -> x + y)) AS {0}"
    mean_distance = "try_divide(aggregate(negated, 0d, (total, value) -> total - value), size(negated)) AS fringe"
    return merged.selectExpr(
        "space", "kind", mean_distance, *map(sum_template.format, mean_cols)
    )


def _compute_partial_neighborhood_stats(guests: pa.Table) -> pa.Table:
    """Compute one salt bucket's contribution to the neighbourhood statistics of the tile's own cells."""
    guests = guests.sort_by("id")
    own = np.flatnonzero(np.asarray(guests["tile"]) == np.asarray(guests["host"]))
    in_bucket = np.asarray(guests["counted_in"]) == np.asarray(guests["lane"])
    ids = np.asarray(guests["id"])
    neighbors = to_matrix(guests["near"])
    columns = {"space": guests["space"].take(own), "kind": guests["kind"].take(own)}
    columns |= _find_lowest_overlap_neighbors(
        neighbors,
        to_matrix(guests["vector"]),
        np.asarray(guests["copies"]) * in_bucket,
        own,
    )
    indices = np.minimum(np.searchsorted(ids, neighbors[own]), len(ids) - 1)
    neighbor_in_bucket = (ids[indices] == neighbors[own]) & in_bucket[indices]
    for name in ("vector", "companion"):
        vectors = to_matrix(guests[name])
        total = sum(
            vectors[idx] * mask[:, None]
            for idx, mask in zip(indices.T, neighbor_in_bucket.T)
        )
        columns[f"mean_{name}"] = to_lists(total / neighbors.shape[1])
    return pa.table(columns)


def _find_lowest_overlap_neighbors(
    neighbors: np.ndarray,
    vectors: np.ndarray,
    multiplicity: np.ndarray,
    own: np.ndarray,
) -> dict:
    """For each row in ``own``, find the cells with the lowest nonzero neighbour overlap, farthest first on ties."""
    n_rows, k = neighbors.shape
    edge_order = np.argsort(neighbors, axis=None)
    edge_dst = neighbors.ravel()[edge_order]
    edge_src = edge_order // k
    starts, ends = (
        np.searchsorted(edge_dst, neighbors[own], side) for side in ("left", "right")
    )
    block_ids = np.cumsum((ends - starts).sum(axis=1)) // PAIRS_PER_BLOCK

    block_results = []
    for rows in np.split(np.arange(len(own)), np.flatnonzero(np.diff(block_ids)) + 1):
        sizes = (ends[rows] - starts[rows]).ravel()
        candidates = edge_src[concatenated_ranges(starts[rows].ravel(), sizes)]
        pairs, overlap = np.unique(
            own[rows].repeat(k).repeat(sizes) * n_rows + candidates, return_counts=True
        )
        cell, candidate = np.divmod(pairs, n_rows)
        distance = paired_distances(vectors, cell, vectors, candidate)
        order = argsort_by_distance(
            cell * (k + 1) + overlap, distance.max() - distance, candidate
        )
        weight = np.maximum(multiplicity[candidate] - (cell == candidate), 0)[order]
        preceding_weight = np.cumsum(weight) - weight
        preceding_weight -= preceding_weight[
            np.arange(len(cell)) - position_in_run(cell)
        ]
        selected = order.repeat(
            np.clip(BANDWIDTH_PARTNERS - preceding_weight, 0, weight)
        )
        block_results.append((cell[selected], overlap[selected], -distance[selected]))
    cell, overlap, negated_distances = map(np.concatenate, zip(*block_results))
    counts = np.bincount(cell, minlength=n_rows)[own]
    return {
        "overlaps": to_lists(overlap, counts),
        "negated_distances": to_lists(negated_distances, counts),
    }
