"""Euclidean k-nearest-neighbour search that avoids an all-pairs comparison.

1. Points are partitioned into tiles. Each point gets a search radius covering ``k`` neighbours in its own (``home``)
   tile. If there are many tiles, an initial search of the nearest few regions tightens that radius.
2. Each point is routed down the region tree. A region is pruned unless the radius crosses the bisecting hyperplane
   between that region's centre and the sibling centre nearest to the point.
3. Adjacent tiles form tile groups (the ``district`` column). The points sent from one tile to a group are packed
   into one row, a point batch, so each is shuffled only once however many of the group's tiles it searches.
4. Each batch is compared with its candidate tiles, and the top ``k`` hits per point are merged by home tile.
"""

from __future__ import annotations

import dataclasses
import functools
import math
import pickle
import tempfile
from collections.abc import Callable, Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytolake.functions.arrays import (
    argsort_by_distance,
    paired_distances,
    position_in_run,
    squared_distances,
    to_lists,
    to_matrix,
)
from cytolake.functions.values import euclidean_distance
from cytolake.operators.dual_tree import (
    BallTree,
    OddNeighborCounter,
    compute_ball_tree_order,
)
from cytolake.operators.screening import DistancePrefilter
from cytolake.operators.tiling import TILE_SIZE, Regions, Tiling, tile_points
from cytolake.runtime import (
    collect_bounded,
    create_local_dataframe,
    lookup,
    materialize,
    spread,
)

MAX_SPACES = 100_000
# Above this many identical vectors, duplicates that cannot be any point's neighbour are excluded from the search.
MAX_COPIES = 256
# Fraction of a point's radius that the approximate search uses to select other regions. In high dimensions,
# hardly any neighbour lies further than that along any one direction.
APPROXIMATE_REACH = 0.4
# Above this many tiles, an initial search of TIGHTENING_PROBES regions is worth the extra shuffles.
MIN_TILES_TO_TIGHTEN = 256
TIGHTENING_PROBES = 3
# Relative tolerance for floating-point error in distances computed by matrix multiplication.
SLACK = 1e-12
QUERY_BLOCK = 256
# Candidate lists longer than this multiple of ``k`` are pruned before exact distances are computed.
LOOSE_FACTOR = 4
TILES_PER_LANE = 256
MAX_LANES = 16
# A point is shuffled at most once per tile group. A task holds one group in memory, so the group size is capped.
DISTRICTS_PER_CORE = 3
MAX_DISTRICT_TILES = 128
# Groups of home tiles per core when counting neighbours. Each tile is shuffled at most once per group.
PARTIES_PER_CORE = 4
# Above this size, the tiles buffered for a group of home tiles spill to a temporary file.
MAX_HELD_BYTES = 64 << 20

PARCEL_SCHEMA = (
    "tile int, span int, home int, k int, "
    "rows binary, ids binary, radii binary, vectors binary, companions binary, carried binary"
)
VISIT_SCHEMA = (
    "district int, home int, k int, tiles binary, enters binary, "
    "rows binary, ids binary, radii binary, vectors binary, companions binary, carried binary"
)
ROUTE_SCHEMA = "tile int, home int, k int, rows binary, radii binary, ids binary, vectors binary, balls binary"
HITS_SCHEMA = "home int, k int, ids binary, carried binary, hits binary"
HIT = np.dtype(
    [
        ("row", np.int32),
        ("id", np.int64),
        ("distance", np.float64),
        ("companion", np.float64),
    ]
)
RESULT_SCHEMA = (
    "space int, id bigint, tile int, neighbors array<bigint>, "
    "distances array<double>, companion_distances array<double>, carried array<double>"
)


class SearchBudget(NamedTuple):
    """Search limits: the fraction of the radius used to select regions, and the maximum sibling regions to probe."""

    reach: float = 1.0
    n_probes: int | None = None


def nearest_neighbors(
    points: DataFrame,
    k: int | Mapping[int, int],
    *,
    exact: bool = True,
    n_probes: int | None = None,
) -> DataFrame:
    """Find the ``k`` nearest other points for each ``(id, vector)`` row, breaking ties by the smaller id.

    An optional integer column ``space`` splits the points into independent searches, and ``k`` may differ by space.
    If a second vector ``companion`` is present, distances between companion vectors are also computed. A ``carried``
    vector is passed through, which avoids a join on the wide result. ``horizon`` caps a point's search radius, and
    a negative value skips the search for that point. ``points`` is read several times.

    The approximate search probes every region within its reduced radius, so it probes more as the region count grows.
    ``n_probes`` limits it to that many of the nearest sibling regions, which lowers recall on large inputs.

    Returns one row per point: ``space``, ``id``, ``tile``, and the parallel arrays ``neighbors``,
    ``distances`` and ``companion_distances``, nearest first.
    """
    tiling, k_by_space, duplicate_neighbors = prepare_search(points, k)
    if exact and tiling.n_tiles > MIN_TILES_TO_TIGHTEN:
        tiling = _tighten_search_radii(tiling, k_by_space)
    neighbors = _search_tiles(
        tiling,
        k_by_space,
        SearchBudget() if exact else SearchBudget(APPROXIMATE_REACH, n_probes),
    )
    if duplicate_neighbors is not None:
        neighbors = neighbors.unionByName(duplicate_neighbors)
    optional = {"companion": "companion_distances", "carried": "carried"}
    return neighbors.drop(
        *[output for source, output in optional.items() if source not in points.columns]
    )


def find_nearest_references(
    queries: DataFrame, references: DataFrame, k: int
) -> DataFrame:
    """Find the exact ``k`` nearest ``references`` for each ``(id, vector)`` query, breaking ties by the smaller id.

    Queries are tiled separately, so any number may fall in one region. An initial search of the nearest few regions
    sets each query's radius. Returns one row per query: ``id`` and the parallel arrays ``neighbors`` and
    ``distances``, which are shorter if there are too few references. Both inputs are read several times.
    """
    ref_tiling, k_by_space, _ = prepare_search(references.select("id", "vector"), k)
    queries = _normalize_point_schema(queries.select("id", "vector"))
    if not k_by_space:
        return queries.selectExpr(
            "id", "CAST(array() AS array<bigint>) AS neighbors", "carried AS distances"
        )
    query_tiling = tile_points(queries, {0: queries.count()}, min_region_size=12 * k)
    points = ref_tiling.points.unionByName(
        query_tiling.points.withColumn("tile", F.col("tile") + ref_tiling.n_tiles)
    )
    combined = Tiling(
        points,
        ref_tiling.spaces,
        ref_tiling.splits,
        ref_tiling.n_tiles + query_tiling.n_tiles,
        ref_tiling.n_tiles,
    )
    return _search_tiles(
        _tighten_search_radii(combined, k_by_space), k_by_space, SearchBudget()
    ).select("id", "neighbors", "distances")


def count_odd_neighbors(points: DataFrame, k: int | Mapping[int, int]) -> DataFrame:
    """Return, per ``id``, the number of nearest neighbours (``k``) and how many of them have an odd id (``n_odd``).

    Intended for neighbourhoods so large that a point searches most nearby tiles. Those tiles are shuffled to the
    queries instead, once per group of adjacent home tiles (``party``), and counted by dual-tree traversal, so
    neighbour lists are never shuffled. ``n_compared`` is the number of distances the traversal computed for the point.
    Distances that agree to nine digits count as ties, which are broken by the low bits of the ids.
    """
    tiling, k_by_space, duplicate_neighbors = prepare_search(points, k)
    routes = materialize(
        _route_point_batches(tiling, k_by_space, SearchBudget()).mapInArrow(
            _build_routing_batches, ROUTE_SCHEMA
        )
    )
    group_size = (
        tiling.n_tiles
        // (PARTIES_PER_CORE * points.sparkSession.sparkContext.defaultParallelism)
        + 1
    )
    requests = routes.selectExpr(
        f"int(home DIV {group_size}) AS party", "tile", "home", "rows"
    )
    requested_tiles = (
        routes.filter("tile = home")
        .drop("home")
        .join(lookup(requests.select("tile", "party").distinct()), "tile")
    )
    partitioned = spread(
        requested_tiles.unionByName(requests, allowMissingColumns=True),
        "party",
        tiling.n_tiles,
    )
    ordered = partitioned.sortWithinPartitions(
        "party", F.asc_nulls_first("home"), F.expr("abs(tile - home)"), "tile"
    )
    count_partition = functools.partial(
        _count_odd_in_partition, max_held_bytes=MAX_HELD_BYTES
    )
    counts = ordered.mapInArrow(
        count_partition, "id bigint, k int, n_odd int, n_compared bigint"
    )
    if duplicate_neighbors is None:
        return counts
    n_odd_expr = "size(filter(neighbors, n -> n % 2 != 0))"
    return counts.union(
        duplicate_neighbors.selectExpr("id", "size(neighbors)", n_odd_expr, "0L")
    )


def prepare_search(
    points: DataFrame, k: int | Mapping[int, int], min_region_size: int = 0
) -> tuple[Tiling, dict[int, int], DataFrame | None]:
    """Return the tiling to search, ``k`` by space, and the result rows of any duplicates excluded from the search."""
    points = _normalize_point_schema(points)
    sizes, max_duplicates = _count_points_and_duplicates(points)
    k_by_space = {space: k if isinstance(k, int) else k[space] for space in sizes}
    max_k = max(k_by_space.values(), default=1)
    min_region_size = max(min_region_size, 12 * max_k)
    if max_duplicates <= max(MAX_COPIES, max_k + 1):
        return tile_points(points, sizes, min_region_size), k_by_space, None

    retained = materialize(_limit_duplicates(points, max_k + 1))
    retained_sizes = _count_points_and_duplicates(retained)[0]
    tiling = tile_points(retained, retained_sizes, min_region_size)
    n_extra_tiles = math.ceil(
        (sum(sizes.values()) - sum(retained_sizes.values())) / (TILE_SIZE // 2)
    )
    tile = F.expr(f"{tiling.n_tiles} + pmod(hash(id), {max(n_extra_tiles, 1)})")
    return (
        tiling,
        k_by_space,
        _get_excess_duplicate_neighbors(points, retained, k_by_space).withColumn(
            "tile", tile
        ),
    )


def explode_neighbors(found: DataFrame, id_column: str, **columns: str) -> DataFrame:
    """Explode to one row per point and neighbour, ranked from 1. ``columns`` maps extra arrays to output names."""
    arrays = {"neighbors": "neighbor_id", **columns, "distances": "distance"}
    zipped = F.arrays_zip(*[F.col(array).alias(name) for array, name in arrays.items()])
    exploded = found.select("id", F.posexplode(zipped))
    return exploded.selectExpr(
        f"id AS {id_column}", "pos + 1 AS neighbor_rank", "col.*"
    )


def _normalize_point_schema(points: DataFrame) -> DataFrame:
    """Add defaults for missing optional columns and cast all columns to the types the tasks expect."""
    optional = {
        name: name if name in points.columns else "array()"
        for name in ("companion", "carried")
    }
    return points.selectExpr(
        "int(space) AS space" if "space" in points.columns else "0 AS space",
        "bigint(id) AS id",
        *[
            f"CAST({source} AS array<double>) AS {name}"
            for name, source in {"vector": "vector", **optional}.items()
        ],
        (
            "double(horizon) AS horizon"
            if "horizon" in points.columns
            else "double('inf') AS horizon"
        ),
    )


def _count_points_and_duplicates(points: DataFrame) -> tuple[dict[int, int], int]:
    """Return the point count per space and the size of the largest group of identical vectors."""
    vector_counts = points.groupBy("space", F.xxhash64("vector")).count()
    space_stats = vector_counts.groupBy("space").agg(
        F.sum("count").alias("size"), F.max("count").alias("copies")
    )
    stats = collect_bounded(space_stats, MAX_SPACES, "spaces to search").to_pydict()
    return dict(zip(stats["space"], stats["size"])), max(stats["copies"], default=0)


def _limit_duplicates(points: DataFrame, n: int) -> DataFrame:
    """Keep the ``n`` smallest ids in each group of identical vectors, since ties are broken by the smaller id."""
    for salt in ([F.expr("pmod(hash(id), 1024)")], []):
        row_number = F.row_number().over(
            Window.partitionBy("space", "vector", *salt).orderBy("id")
        )
        points = (
            points.withColumn("place", row_number)
            .filter(F.col("place") <= n)
            .drop("place")
        )
    return points


def _get_excess_duplicate_neighbors(
    points: DataFrame, retained: DataFrame, k_by_space: dict[int, int]
) -> DataFrame:
    """Return each excluded duplicate's neighbours: the first ``k`` retained points with its vector, at distance 0."""
    duplicate_groups = (
        retained.groupBy("space", "vector")
        .agg(F.expr("sort_array(collect_list(struct(id, companion))) AS firsts"))
        .join(
            create_local_dataframe(
                points.sparkSession, k_by_space.items(), "space int, k int"
            ),
            "space",
        )
        .filter("size(firsts) > k")
        .selectExpr("space", "vector", "slice(firsts, 1, k) AS firsts")
    )
    excluded = points.join(retained.select("space", "id"), ["space", "id"], "left_anti")
    companion_distances = F.transform(
        "firsts.companion", lambda other: euclidean_distance(F.col("companion"), other)
    )
    return excluded.join(materialize(duplicate_groups), ["space", "vector"]).select(
        "space",
        "id",
        F.col("firsts.id").alias("neighbors"),
        F.expr("array_repeat(0d, size(firsts)) AS distances"),
        companion_distances.alias("companion_distances"),
        "carried",
    )


class PointBatch(NamedTuple):
    """A subset of one tile's points: row indices, ids, squared search radii (NaN to skip the search) and vectors."""

    rows: np.ndarray
    ids: np.ndarray
    radii: np.ndarray
    vectors: np.ndarray
    companions: np.ndarray
    carried: np.ndarray

    def take(self, selection: np.ndarray | slice) -> PointBatch:
        return PointBatch(*(array[selection] for array in self))

    def call(self, selection: np.ndarray) -> PointBatch:
        """Return a batch containing only the row indices of the selected points."""
        return PointBatch(self.rows[selection], *(array[:0] for array in self[1:]))

    def addressed(self, tile: int, span: int, home: int, k: int) -> pa.RecordBatch:
        """Serialise as a ``PARCEL_SCHEMA`` row, routed from tile ``home`` to ``span`` tiles starting at ``tile``."""
        return self.labelled({"tile": tile, "span": span, "home": home, "k": k})

    def labelled(
        self, metadata: dict[str, int], **arrays: np.ndarray
    ) -> pa.RecordBatch:
        header = {
            name: pa.array([value], pa.int32()) for name, value in metadata.items()
        }
        return pa.record_batch(
            header
            | {
                name: [array.tobytes()]
                for name, array in (arrays | self._asdict()).items()
            }
        )

    @staticmethod
    def read(row: dict) -> PointBatch:
        rows = np.frombuffer(row["rows"], np.int32)
        ids = np.frombuffer(row["ids"], np.int64)
        matrices = (
            np.frombuffer(row[name]).reshape(len(ids), -1)
            for name in PointBatch._fields[3:]
        )
        return PointBatch(rows, ids, np.frombuffer(row["radii"]), *matrices)


def _tighten_search_radii(tiling: Tiling, k_by_space: dict[int, int]) -> Tiling:
    """Search each point's nearest few regions, and add its neighbour count and maximum neighbour distance."""
    tiling = dataclasses.replace(tiling, points=materialize(tiling.points))
    without_payload = tiling.points.withColumns(
        dict.fromkeys(["companion", "carried"], F.array().cast("array<double>"))
    )
    nearby = _search_tiles(
        dataclasses.replace(tiling, points=without_payload),
        k_by_space,
        SearchBudget(n_probes=TIGHTENING_PROBES),
    )
    bounds = nearby.selectExpr(
        "tile", "id", "size(distances) AS n_nearby", "array_max(distances) AS bound"
    )
    return dataclasses.replace(
        tiling, points=tiling.points.join(materialize(bounds), ["tile", "id"], "left")
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0]
        for batch in batches
        for i in range(batch.num_rows)
    )


def _route_point_batches(
    tiling: Tiling, k_by_space: dict[int, int], budget: SearchBudget
) -> DataFrame:
    """Route points down the region tree. Each tile gets its own full batch and the ``rows`` of other tiles' queries."""
    top_regions = tiling.spaces
    first_query_tile = tiling.first_query_tile
    n_levels = len(tiling.splits)

    def route_top_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = pa.Table.from_batches(batches).sort_by("id")
        space = members["space"][0].as_py()
        home = members["tile"][0].as_py()
        batch = _build_tile_batch(
            members, k_by_space[space], among_themselves=first_query_tile is None
        )
        if first_query_tile is not None:
            yield batch.addressed(home, 1, home, k_by_space[space])
        if home >= (first_query_tile or 0):
            yield from _route_to_regions(
                batch,
                home,
                k_by_space[space],
                top_regions[space],
                budget,
                is_last=n_levels == 0,
            )

    def route_next_level(
        batches: Iterator[pa.RecordBatch], is_last: bool
    ) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            if row["centres"] is None:
                yield PointBatch.read(row).addressed(
                    row["tile"], row["span"], row["home"], row["k"]
                )
            else:
                yield from _route_to_regions(
                    PointBatch.read(row),
                    row["home"],
                    row["k"],
                    Regions.read(row),
                    budget,
                    is_last,
                )

    routed = (
        spread(tiling.points, "tile", tiling.n_tiles)
        .groupBy("tile")
        .applyInArrow(route_top_level, PARCEL_SCHEMA)
    )
    for level, splits in enumerate(tiling.splits, start=1):
        route_level = functools.partial(route_next_level, is_last=level == n_levels)
        routed = routed.join(splits, ["tile", "span"], "left").mapInArrow(
            route_level, PARCEL_SCHEMA
        )
    routed = routed.withColumn(
        "tile", F.expr("explode(sequence(tile, tile + span - 1))")
    ).drop("span")
    return routed.withColumns(
        {
            name: F.expr(f"if(tile = home, {name}, NULL)")
            for name in PointBatch._fields[1:]
        }
    )


def compute_tile_group_size(spark: SparkSession, n_tiles: int) -> int:
    """Return the number of adjacent tiles per group, chosen to keep all cores busy."""
    n_groups = DISTRICTS_PER_CORE * spark.sparkContext.defaultParallelism
    return min(n_tiles // n_groups + 1, MAX_DISTRICT_TILES)


def _search_tiles(
    tiling: Tiling, k_by_space: dict[int, int], budget: SearchBudget
) -> DataFrame:
    spaces = np.array(sorted(tiling.spaces), dtype=np.int32)
    first_tiles = [tiling.spaces[space].first_tile[0] for space in spaces]

    def merge_tile_hits(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        home = key[0].as_py()
        ids, carried, hits = _merge_hits(batches)
        counts = np.bincount(hits["row"], minlength=len(ids))
        yield pa.record_batch(
            {
                "space": np.full(
                    len(ids),
                    spaces[np.searchsorted(first_tiles, home, side="right") - 1],
                ),
                "id": ids,
                "tile": np.full(len(ids), home, np.int32),
                "neighbors": to_lists(hits["id"], counts),
                "distances": to_lists(hits["distance"], counts),
                "companion_distances": to_lists(hits["companion"], counts),
                "carried": to_lists(carried.reshape(len(ids), -1)),
            }
        )

    requests = _route_point_batches(tiling, k_by_space, budget)
    group_size = compute_tile_group_size(tiling.points.sparkSession, tiling.n_tiles)
    if tiling.splits:
        # The join with the splits may have scattered a home tile's requests across partitions.
        requests = spread(requests, "home", tiling.n_tiles).sortWithinPartitions("home")
    group_requests = requests.mapInArrow(
        functools.partial(_batch_by_tile_group, size=group_size), VISIT_SCHEMA
    )
    compare = functools.partial(_compare, first_query_tile=tiling.first_query_tile)
    hits = _partition_requests(group_requests, tiling, group_size).mapInArrow(
        compare, HITS_SCHEMA
    )
    return (
        spread(hits, "home", tiling.n_tiles)
        .groupBy("home")
        .applyInArrow(merge_tile_hits, RESULT_SCHEMA)
    )


def _batch_by_tile_group(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Combine each home tile's requests into one batch per tile group, with a tile-by-point bitmask in ``enters``."""
    for home, rows in groupby(_iter_rows(batches), lambda row: row["home"]):
        requests = {row["tile"]: row for row in rows}
        home_batch = PointBatch.read(requests[home])
        k = requests[home]["k"]
        for group_id, tiles in groupby(sorted(requests), lambda tile: tile // size):
            tiles = np.fromiter(tiles, np.int32)
            probe_mask = np.zeros((len(tiles), len(home_batch.ids)), bool)
            for tile_mask, tile in zip(probe_mask, tiles):
                tile_mask[np.frombuffer(requests[tile]["rows"], np.int32)] = True
            is_routed = probe_mask.any(axis=0)
            batch = (
                home_batch
                if group_id == home // size
                else home_batch._replace(carried=home_batch.carried[:, :0]).take(
                    is_routed
                )
            )
            metadata = {"district": group_id, "home": home, "k": k}
            yield batch.labelled(
                metadata,
                tiles=tiles,
                enters=np.packbits(probe_mask[:, is_routed], axis=1),
            )


def _partition_requests(requests: DataFrame, tiling: Tiling, size: int) -> DataFrame:
    """Partition by tile group, sorting the group's own (``resident``) tiles before incoming requests.

    If a group may receive many requests, the partition key (``lane``) is salted and its tiles are replicated per salt.
    """
    n_sources = (
        tiling.n_tiles // size
        if tiling.first_query_tile is None
        else tiling.n_tiles - tiling.first_query_tile
    )
    n_salts = min(MAX_LANES, n_sources // TILES_PER_LANE + 1)
    salted = requests.selectExpr(
        "*", f"district = home DIV {size} AS resident"
    ).selectExpr(
        "*",
        f"explode(if(resident, sequence(0, {n_salts - 1}), array(home % {n_salts}))) AS place",
    )
    salted = salted.selectExpr(
        "*",
        f"district * {n_salts} + place AS lane",
        f"place = home % {n_salts} AS seeks",
    )
    return spread(salted, "lane", tiling.n_tiles).sortWithinPartitions(
        "lane", F.desc("resident")
    )


def _add_rounding_tolerance(squared: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return squared + SLACK * (np.abs(squared) + np.einsum("ij,ij->i", vectors, vectors))


def _build_tile_batch(members: pa.Table, k: int, among_themselves: bool) -> PointBatch:
    """Build a tile's batch. Each ``k``-neighbour radius comes from a prior search or the tile, or is infinite."""
    vectors = to_matrix(members["vector"])
    max_radii = np.asarray(members["horizon"])
    radii = np.full(len(vectors), np.inf)
    query_rows = np.flatnonzero(max_radii >= 0)
    if "bound" in members.column_names:
        radii = np.where(
            np.asarray(members["n_nearby"]) == k,
            np.asarray(members["bound"]) ** 2,
            radii,
        )
    if among_themselves and len(vectors) > k:
        for block in _iter_query_blocks(query_rows[np.isinf(radii[query_rows])]):
            radii[block] = np.partition(squared_distances(vectors[block], vectors), k)[
                :, k
            ]
    radii = np.where(
        max_radii >= 0,
        _add_rounding_tolerance(np.minimum(radii, max_radii**2), vectors),
        np.nan,
    )
    rows = np.arange(len(vectors), dtype=np.int32)
    ids = np.asarray(members["id"])
    companions = to_matrix(members["companion"])
    carried = to_matrix(members["carried"])
    return PointBatch(rows, ids, radii, vectors, companions, carried)


def _iter_query_blocks(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + QUERY_BLOCK] for start in range(0, len(rows), QUERY_BLOCK)
    )


def _route_to_regions(
    batch: PointBatch,
    home: int,
    k: int,
    regions: Regions,
    budget: SearchBudget,
    is_last: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per candidate sibling region, containing the points that may have neighbours there.

    At the last level, vectors are no longer needed for routing, so other regions receive only row indices.
    """
    first_tiles = regions.first_tile[:-1]
    spans = np.diff(regions.first_tile)
    lower_bounds = _region_distance_lower_bounds(batch.vectors, regions)
    probe_mask = lower_bounds <= budget.reach * np.sqrt(np.abs(batch.radii))[:, None]
    if budget.n_probes is not None and budget.n_probes < len(first_tiles):
        probe_mask &= (
            lower_bounds
            <= np.partition(lower_bounds, budget.n_probes - 1)[
                :, budget.n_probes - 1, None
            ]
        )
    is_home_region = (first_tiles <= home) & (home < first_tiles + spans)
    probe_mask[:, is_home_region] = True
    for region in np.flatnonzero(probe_mask.any(axis=0)):
        select_points = (
            batch.call if is_last and not is_home_region[region] else batch.take
        )
        yield select_points(probe_mask[:, region]).addressed(
            first_tiles[region], spans[region], home, k
        )


def _region_distance_lower_bounds(vectors: np.ndarray, regions: Regions) -> np.ndarray:
    """Return a lower bound on the distance from each point to each region.

    The bound is the distance to the hyperplane halfway between the region's centre and the point's nearest centre.
    """
    lower_bounds = np.zeros((len(vectors), len(regions.centres)))
    nearest = regions.nearest(vectors)
    for region in np.unique(nearest) if len(regions.centres) > 1 else ():
        region_vectors = vectors[nearest == region]
        centre = regions.centres[region]
        centre_offsets = regions.centres - centre
        centre_distances = np.linalg.norm(centre_offsets, axis=1)
        scaled = centre_distances**2 / 2 - (region_vectors - centre) @ centre_offsets.T
        scaled -= _add_rounding_tolerance(np.zeros(1), region_vectors)[
            :, None
        ] + SLACK * (centre @ centre + centre_distances**2)
        lower_bounds[nearest == region] = scaled / np.where(
            centre_distances > 0, centre_distances, 1
        )
    return lower_bounds


def _compare(
    batches: Iterator[pa.RecordBatch], first_query_tile: int | None
) -> Iterator[pa.RecordBatch]:
    """Compare each query batch with the tile group sorted first in its ``lane``, keeping only those two in memory."""
    for _, rows in groupby(_iter_rows(batches), lambda row: row["lane"]):
        ref_tiles, local_requests = {}, []
        for row in rows:
            if not row["resident"]:
                yield from _search_tile_group(row, ref_tiles)
                continue
            if first_query_tile is None or row["home"] < first_query_tile:
                references = PointBatch.read(row)
                ref_tiles[row["home"]] = references, DistancePrefilter(
                    references.vectors
                )
            if row["seeks"] and row["home"] >= (first_query_tile or 0):
                local_requests.append(row)
        for row in local_requests:
            yield from _search_tile_group(row, ref_tiles)


def _search_tile_group(
    row: dict, ref_tiles: dict[int, tuple[PointBatch, DistancePrefilter]]
) -> Iterator[pa.RecordBatch]:
    """Yield a batch's top ``k`` hits in its candidate tiles. Its home group also emits ``ids`` and ``carried``."""
    queries = PointBatch.read(row)
    tiles = np.frombuffer(row["tiles"], np.int32).tolist()
    k = row["k"]
    probe_mask = np.unpackbits(
        np.frombuffer(row["enters"], np.uint8).reshape(len(tiles), -1),
        1,
        len(queries.ids),
    )
    hit_buffer = bytearray()
    for tile, query_mask in zip(
        tiles, probe_mask.view(bool) & ~np.isnan(queries.radii)
    ):
        for rows in (
            _iter_query_blocks(np.flatnonzero(query_mask)) if tile in ref_tiles else ()
        ):
            hit_buffer += _find_hits(
                queries.take(rows), *ref_tiles[tile], k, tile == row["home"]
            ).tobytes()
        if len(hit_buffer) > 4 * k * len(queries.ids) * HIT.itemsize:
            hit_buffer = bytearray(_select_top_k_hits(hit_buffer, k).tobytes())
    if hit_buffer or row["resident"]:
        header = {name: pa.array([row[name]], pa.int32()) for name in ("home", "k")}
        home_columns = {
            name: [row[name] if row["resident"] else b""] for name in ("ids", "carried")
        }
        yield pa.record_batch(
            {
                **header,
                **home_columns,
                "hits": [_select_top_k_hits(hit_buffer, k).tobytes()],
            }
        )


def _build_routing_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit each tile's own batch in ball-tree order with its tree, and only the ``rows`` of all other batches."""
    for row in _iter_rows(batches):
        payload = {
            "rows": row["rows"],
            **dict.fromkeys(("radii", "ids", "vectors", "balls"), b""),
        }
        if row["tile"] == row["home"]:
            tile = PointBatch.read(row)
            tile = tile.take(compute_ball_tree_order(tile.vectors))
            payload = {
                name: getattr(tile, name).tobytes()
                for name in ("rows", "radii", "ids", "vectors")
            }
            payload["balls"] = BallTree.around(tile.ids, tile.vectors).to_bytes()
        header = {
            name: pa.array([row[name]], pa.int32()) for name in ("tile", "home", "k")
        }
        yield pa.record_batch(
            header | {name: [packed] for name, packed in payload.items()}
        )


def _count_odd_in_partition(
    batches: Iterator[pa.RecordBatch], max_held_bytes: int
) -> Iterator[pa.RecordBatch]:
    """For each ``party``, buffer the requested tiles, which must sort first, then process the requests by home tile."""
    for _, group_rows in groupby(_iter_rows(batches), lambda row: row["party"]):
        with tempfile.SpooledTemporaryFile(max_held_bytes) as spool:
            offsets = {}

            def load_tile(tile: int) -> dict:
                spool.seek(offsets[tile])
                return pickle.load(spool)

            for home, rows in groupby(group_rows, lambda row: row["home"]):
                if home is None:
                    for row in rows:
                        offsets[row["tile"]] = spool.tell()
                        pickle.dump(row, spool)
                else:
                    requests = {
                        row["tile"]: row["rows"]
                        for row in rows
                        if row["tile"] != home and row["tile"] in offsets
                    }
                    yield _count_odd_for_tile(load_tile(home), requests, load_tile)


def _count_odd_for_tile(
    home: dict, requests: dict[int, bytes], load_tile: Callable[[int], dict]
) -> pa.RecordBatch:
    """Count the odd-id neighbours of one tile's points, with only two tiles loaded at a time.

    Scans the ball trees of the requested tiles first, then searches the home tile, then the requested tiles.
    """
    ids = np.frombuffer(home["ids"], np.int64)
    positions = np.argsort(np.frombuffer(home["rows"], np.int32))
    vectors = np.frombuffer(home["vectors"]).reshape(len(ids), -1)
    home_tree = BallTree.from_bytes(home["balls"], vectors.shape[1])
    counter = OddNeighborCounter(
        ids, vectors, home_tree, np.frombuffer(home["radii"]), home["k"]
    )
    for tile in map(load_tile, requests):
        counter.survey(BallTree.from_bytes(tile["balls"], vectors.shape[1]))
    counter.meet(ids, vectors, home_tree, np.arange(len(ids)))
    for tile in map(load_tile, requests):
        ref_ids = np.frombuffer(tile["ids"], np.int64)
        rows = positions[np.frombuffer(requests[tile["tile"]], np.int32)]
        ref_tree = BallTree.from_bytes(tile["balls"], vectors.shape[1])
        counter.meet(
            ref_ids,
            np.frombuffer(tile["vectors"]).reshape(len(ref_ids), -1),
            ref_tree,
            np.sort(rows),
        )
    k, n_odd = (counts.astype(np.int32) for counts in counter.counts())
    return pa.record_batch(
        {"id": ids, "k": k, "n_odd": n_odd, "n_compared": counter.n_compared}
    )


def _find_hits(
    queries: PointBatch,
    references: PointBatch,
    prefilter: DistancePrefilter,
    k: int,
    is_home_tile: bool,
) -> np.ndarray:
    """Prefilter pairs in float32, prune long candidate lists in float64, then compute exact distances."""
    query_idx, ref_idx = prefilter.pairs(queries.vectors, queries.radii)
    needs_pruning = np.bincount(query_idx) > LOOSE_FACTOR * (k + 1)
    if len(prune_idx := np.flatnonzero(needs_pruning)):
        approx_squared = squared_distances(
            queries.vectors[prune_idx], references.vectors
        )
        radii = np.minimum(
            _add_rounding_tolerance(
                np.partition(approx_squared, k)[:, k], queries.vectors[prune_idx]
            ),
            queries.radii[prune_idx],
        )
        row_idx, col_idx = np.divmod(
            np.flatnonzero(approx_squared <= radii[:, None]), len(references.ids)
        )
        query_idx, ref_idx = np.append(
            query_idx[~needs_pruning[query_idx]], prune_idx[row_idx]
        ), np.append(ref_idx[~needs_pruning[query_idx]], col_idx)
    distances = paired_distances(
        queries.vectors, query_idx, references.vectors, ref_idx
    )
    is_hit = (distances**2 <= queries.radii[query_idx]) & (
        (queries.ids[query_idx] != references.ids[ref_idx]) | (not is_home_tile)
    )
    query_idx = query_idx[is_hit]
    ref_idx = ref_idx[is_hit]
    hits = np.empty(len(query_idx), HIT)
    hits["row"], hits["id"], hits["distance"] = (
        queries.rows[query_idx],
        references.ids[ref_idx],
        distances[is_hit],
    )
    hits["companion"] = paired_distances(
        queries.companions, query_idx, references.companions, ref_idx
    )
    return hits


def _merge_hits(
    batches: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's ids, ``carried`` vectors and merged hits, keeping only a running top ``k`` between batches."""
    ids = b""
    carried = b""
    top_hits = np.empty(0, HIT)
    for batch in batches:
        ids += b"".join(batch["ids"].to_pylist())
        carried += b"".join(batch["carried"].to_pylist())
        top_hits = _select_top_k_hits(
            b"".join([top_hits.tobytes(), *batch["hits"].to_pylist()]),
            batch["k"][0].as_py(),
        )
    return np.frombuffer(ids, np.int64), np.frombuffer(carried), top_hits


def _select_top_k_hits(hit_buffer: bytes | bytearray, k: int) -> np.ndarray:
    """Return each point's ``k`` nearest hits, ordered by row, distance and id."""
    hits = np.frombuffer(hit_buffer, HIT)
    order = argsort_by_distance(hits["row"], hits["distance"], hits["id"])
    return hits.take(order[position_in_run(hits["row"][order]) < k])
