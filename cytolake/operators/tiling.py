"""Spatial partitioning of vectors into tiles: groups of nearby points that fit in one task.

Centroids fitted on a bounded sample partition each space into regions, with every point assigned to its nearest
centroid. Each region covers a range of tiles. Executors recursively split regions with too many tiles, producing
a tree of arbitrary depth. Tiles with nearby IDs are spatially close.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.functions.arrays import split_batches, squared_distances, to_matrix
from cytolake.runtime import collect_bounded, lookup, materialize

TILE_SIZE = 6000
# A region is split into at most FAN_OUT subregions, and only if it has more than MAX_HASHED_TILES tiles.
FAN_OUT = 512
MAX_HASHED_TILES = 4
SAMPLE_PER_REGION = 32

SPLIT_SCHEMA = "tile int, span int, centres binary, first_tile binary"


@dataclass(frozen=True)
class Regions:
    """Centroids of sibling regions. Region ``r`` covers the tile range ``[first_tile[r], first_tile[r + 1])``."""

    centres: np.ndarray
    first_tile: np.ndarray

    @staticmethod
    def read(row: dict) -> Regions:
        first_tile = np.frombuffer(row["first_tile"], np.int64)
        return Regions(
            np.frombuffer(row["centres"]).reshape(len(first_tile) - 1, -1), first_tile
        )

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        if len(self.centres) == 1:
            return np.zeros(len(vectors), np.int64)
        return squared_distances(vectors, self.centres).argmin(axis=1)

    def assign(self, rows: pa.RecordBatch, level: int) -> pa.RecordBatch:
        """Add ``tile`` and ``span``, the start and length of the tile range of each row's region.

        Rows whose ``detour`` equals this tree level are assigned to their second-nearest centroid.
        """
        vectors = to_matrix(rows["vector"])
        bounds = self.first_tile.astype(np.int32)
        region = self.nearest(vectors)
        if "detour" in rows.column_names and len(self.centres) > 1:
            use_second = np.asarray(rows["detour"]) == level
            region[use_second] = np.argpartition(
                squared_distances(vectors[use_second], self.centres), 1
            )[:, 1]
        return rows.append_column("tile", bounds[region]).append_column(
            "span", np.diff(bounds)[region]
        )


@dataclass(frozen=True)
class Tiling:
    """The ``points`` with their ``tile``, each space's top-level regions, and one split table per deeper level.

    Tiles from ``first_query_tile`` onward belong to no region. They hold query points, whose neighbours are
    searched for in the other tiles.
    """

    points: DataFrame
    spaces: dict[int, Regions]
    splits: list[DataFrame]
    n_tiles: int
    first_query_tile: int | None = None

    def runners_up(self, points: DataFrame) -> DataFrame:
        """Return one row per point and tree level, with the ``tile`` reached via that level's second-nearest centroid.

        The final level instead selects the next tile within the point's own region.
        """
        n_levels = len(self.splits) + 1
        assigned = _assign_top_regions(
            points.selectExpr("*", f"explode(sequence(0, {n_levels})) AS detour"),
            self.spaces,
        )
        for level, splits in enumerate(self.splits, start=1):
            assigned = _assign_subregions(assigned, splits, level)
        tile = F.expr(
            f"tile + (pmod(hash(id), span) + int(detour = {n_levels})) % span"
        )
        return assigned.withColumn("tile", tile).drop("span", "detour")


def tile_points(
    points: DataFrame, space_sizes: Mapping[int, int], min_region_size: int
) -> Tiling:
    """Partition ``(space, id, vector)`` points into tiles, given the number of points in each space."""
    n_points = sum(space_sizes.values())
    region_size = min(
        max(4 * math.isqrt(n_points), min_region_size, 1), TILE_SIZE * 2 // 3
    )
    region_size = max(region_size, n_points // FAN_OUT)
    stride = max(2, region_size // SAMPLE_PER_REGION)
    sampled = points.filter(
        F.expr(f"pmod(xxhash64(id, 'sample'), {stride}) = 0")
    ).select("space", "id", "vector")
    sample = collect_bounded(sampled, 4 * SAMPLE_PER_REGION * FAN_OUT, "sampled points")
    sample = sample.sort_by([("space", "ascending"), ("id", "ascending")])
    sampled_space = np.asarray(sample["space"])

    spaces, n_tiles = {}, 0
    for space, size in sorted(space_sizes.items()):
        start, end = np.searchsorted(sampled_space, [space, space + 1])
        vectors = to_matrix(sample["vector"][start:end])
        centres, fractions = np.zeros((1, 0)), np.ones(1)
        if (n_regions := min(round(size / region_size), len(vectors))) > 1:
            centres = np.array(_find_bisecting_centroids(vectors, n_regions))
            fractions = _compute_region_fractions(vectors, centres)
        tile_counts = np.maximum(1, np.ceil(fractions * size / TILE_SIZE)).astype(
            np.int64
        )
        # Over-allocate tiles for regions that will be split again, to allow for sampling error in that split.
        tile_counts = np.where(
            tile_counts > MAX_HASHED_TILES, tile_counts * 3 // 2, tile_counts
        )
        spaces[space] = Regions(
            centres, n_tiles + np.concatenate([[0], np.cumsum(tile_counts)])
        )
        n_tiles += int(tile_counts.sum())

    assigned = _assign_top_regions(points, spaces)
    splits = []
    max_span = max(
        (np.diff(regions.first_tile).max() for regions in spaces.values()), default=0
    )
    prev_span = math.inf
    # Centroids cannot separate identical points, so stop when splitting stalls and hash-partition those points.
    while MAX_HASHED_TILES < max_span < 0.95 * prev_span:
        splits.append(lookup(_split_regions(assigned, len(splits))))
        assigned = materialize(_assign_subregions(assigned, splits[-1], len(splits)))
        max_span, prev_span = assigned.agg(F.max("span")).first()[0], max_span
    tiled = assigned.withColumn("tile", F.expr("tile + pmod(hash(id), span)")).drop(
        "span"
    )
    return Tiling(tiled, spaces, splits, n_tiles)


def _find_bisecting_centroids(sample: np.ndarray, n_regions: int) -> list[np.ndarray]:
    """Find the centroids of roughly balanced clusters using bisecting k-means."""
    if n_regions == 1 or len(sample) == 1:
        return [sample.mean(axis=0)]
    centred = sample - sample.mean(axis=0)
    is_left = np.zeros(len(sample), dtype=bool)
    is_left[
        np.argsort(centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1])[
            : len(sample) // 2
        ]
    ] = True
    min_fraction = max(0.1, 0.6 / n_regions)
    for _ in range(8):
        means = np.array(
            [centred[~is_left].mean(axis=0), centred[is_left].mean(axis=0)]
        )
        new_is_left = squared_distances(centred, means).argmin(axis=1) == 1
        if not min_fraction <= new_is_left.mean() <= 1 - min_fraction:
            break
        is_left = new_is_left
    n_left = min(max(round(n_regions * is_left.mean()), 1), n_regions - 1)
    return _find_bisecting_centroids(
        sample[is_left], n_left
    ) + _find_bisecting_centroids(sample[~is_left], n_regions - n_left)


def _compute_region_fractions(sample: np.ndarray, centres: np.ndarray) -> np.ndarray:
    chunks = np.array_split(sample, math.ceil(len(sample) / 1024))
    nearest = np.concatenate(
        [squared_distances(chunk, centres).argmin(axis=1) for chunk in chunks]
    )
    return np.bincount(nearest, minlength=len(centres)) / len(sample)


def _assign_top_regions(points: DataFrame, spaces: dict[int, Regions]) -> DataFrame:
    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, FAN_OUT):
            space_ids = np.asarray(batch["space"])
            yield from (
                spaces[space].assign(batch.filter(space_ids == space), 0)
                for space in np.unique(space_ids)
            )

    return points.mapInArrow(
        assign_batches,
        points.schema.toNullable().add("tile", "integer").add("span", "integer"),
    )


def _split_regions(assigned: DataFrame, level: int) -> DataFrame:
    """Split each region with too many tiles into subregions, fitted on a bounded sample of its points."""

    def split_region(sample: pa.Table) -> pa.Table:
        vectors = to_matrix(sample.sort_by("id")["vector"])
        span = sample["span"][0].as_py()
        centres = np.array(_find_bisecting_centroids(vectors, min(span // 2, FAN_OUT)))
        excess = np.cumsum(
            np.maximum(_compute_region_fractions(vectors, centres) * span - 1, 0)
        )
        ends = np.arange(1, len(centres) + 1) + np.rint(
            excess / excess[-1] * (span - len(centres))
        ).astype(np.int64)
        first_tile = sample["tile"][0].as_py() + np.append(0, ends)
        serialized = {
            "centres": [centres.tobytes()],
            "first_tile": [first_tile.tobytes()],
        }
        return pa.table(
            {"tile": sample["tile"][:1], "span": sample["span"][:1], **serialized}
        )

    stride = f"greatest(1, bigint(span) * {TILE_SIZE} DIV (least(span, {FAN_OUT}) * {2 * SAMPLE_PER_REGION}))"
    sampled = assigned.filter(
        f"span > {MAX_HASHED_TILES} AND pmod(xxhash64(id, {level}), {stride}) = 0"
    )
    return (
        sampled.select("tile", "span", "id", "vector")
        .groupBy("tile")
        .applyInArrow(split_region, SPLIT_SCHEMA)
    )


def _assign_subregions(assigned: DataFrame, splits: DataFrame, level: int) -> DataFrame:
    """Assign points to subregions at the next tree level, processing them in tile-sized groups."""

    def assign_group(group: pa.Table, split: pa.Table) -> pa.Table:
        group = group.drop_columns("lane")
        if not group or not split:
            return group
        regions = Regions.read(split.to_pylist()[0])
        batches = group.drop_columns(["tile", "span"]).to_batches()
        return pa.Table.from_batches(
            regions.assign(batch, level) for batch in split_batches(batches, FAN_OUT)
        )

    salted_groups = assigned.withColumn(
        "lane", F.expr("tile + pmod(hash(id), span)")
    ).groupBy("lane")
    replicated_splits = splits.selectExpr(
        "explode(sequence(tile, tile + span - 1)) AS lane", "centres", "first_tile"
    )
    return salted_groups.cogroup(replicated_splits.groupBy("lane")).applyInArrow(
        assign_group, assigned.schema
    )
