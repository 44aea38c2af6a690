"""Approximate nearest neighbours by NN-descent (Dong, Charikar and Li 2011), with cost that scales with the point count.

A neighbour's neighbour is likely a neighbour. Each round runs a local join around every point, in that point's tile:

1. Each tile receives one replica of every forward or reverse neighbour that its points have in other tiles. The first
   round has no neighbour lists, so a tile instead receives the points for which its region is the next nearest.
2. The task compares the neighbours of each local point with one another until it finds almost no improvements.
3. The candidates from all tiles are merged into each point's neighbour list.
4. Recall is estimated by checking a sample of the lists against all points. Rounds repeat until it reaches the target.

If there are many tiles, adjacent ones are coalesced into pools to reduce replication.
"""

from __future__ import annotations

import functools
import itertools
import logging
import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cytolake.functions.arrays import lengths, to_matrix
from cytolake.operators.local_joins import NeighborLists
from cytolake.operators.neighbors import SLACK, nearest_neighbors, prepare_search
from cytolake.operators.partial_sums import sum_over_partitions
from cytolake.operators.tiling import Tiling
from cytolake.runtime import (
    create_local_dataframe,
    materialize,
    materialize_with_cleanup,
    spread,
)

log = logging.getLogger(__name__)

# Batch size for the replicas a tile processes, regardless of how many points have neighbours in it.
MAX_GUESTS = 60_000
# Work per tile is not quadratic, so tiles can be large, which reduces replication.
MIN_REGION_SIZE = 2000
# Target number of pools when coalescing tiles, and the maximum number of tiles per pool.
N_POOLS = 24
MAX_POOLED_TILES = 8
AUDITED_POINTS = 256
# If a round replaces less than this fraction of the neighbours, the lists grow by 50%, up to ``MAX_WIDTH_FACTOR * k``.
STALLED_SHARE = 0.05
MAX_WIDTH_FACTOR = 4

ARCS_TYPE = "array<struct<distance: double, id: bigint, tile: int, born: int>>"
SPACES_SCHEMA = "space int, k int, first_tile int, first_pool int, end_pool int"
FINDINGS = ["space", "id", "tile", "vector", "arcs", "n_compared"]
RESULT = ["space", "id", "tile", "neighbors", "distances", "n_compared"]


class _RoundParams(NamedTuple):
    """Parameters of one round, which joins the previous round's new arcs, or all arcs if the lists were just widened."""

    number: int
    width: int
    joins_all: bool
    seed: int


def approximate_neighbors(
    points: DataFrame,
    k: int | Mapping[int, int],
    *,
    min_recall: float = 0.96,
    n_extra: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each ``(id, vector)`` row, excluding the point itself.

    Distances are exact, and recall on a sample is at least ``min_recall``. During the search, neighbour lists hold
    ``n_extra`` additional candidates and are widened if progress stalls. If the data has too little structure for that
    to help, this falls back to exact search. An optional ``space`` column splits the points into independent searches,
    as in ``nearest_neighbors``. ``points`` is read several times.

    Return one row per point: ``space``, ``id``, ``tile``, the parallel arrays ``neighbors`` and ``distances``
    (nearest first), and ``n_compared``, the point's share of the distance computations.
    """
    input_cols = [name for name in ("space", "id", "vector") if name in points.columns]
    return materialize_with_cleanup(
        points.sparkSession,
        lambda: _descend(points.select(input_cols), k, min_recall, n_extra, seed),
    )


def _descend(
    points: DataFrame,
    k: int | Mapping[int, int],
    min_recall: float,
    n_extra: int,
    seed: int,
) -> DataFrame:
    tiling, k_by_space, duplicates = prepare_search(points, k, MIN_REGION_SIZE)
    max_k = max(k_by_space.values(), default=1)
    pool_size = min(tiling.n_tiles // N_POOLS + 1, MAX_POOLED_TILES)
    pool_ranges = []
    n_pools = 0
    for space, layout in tiling.spaces.items():
        first_tile, end_tile = layout.first_tile[[0, -1]].tolist()
        end_pool = n_pools + math.ceil((end_tile - first_tile) / pool_size)
        pool_ranges.append((space, k_by_space[space], first_tile, n_pools, end_pool))
        n_pools = end_pool
    spaces = F.broadcast(
        create_local_dataframe(points.sparkSession, pool_ranges, SPACES_SCHEMA)
    )
    tiled = materialize(tiling.points.select("space", "id", "tile", "vector"))

    params = _RoundParams(number=0, width=max_k + n_extra, joins_all=True, seed=seed)
    assignments = _initial_tile_assignments(
        tiling, tiled, spaces, pool_size, params.width
    )
    while True:
        partitioned = spread(assignments, "host", n_pools).sortWithinPartitions(
            "host", F.expr("tile != host"), "id"
        )
        candidates = partitioned.mapInArrow(
            functools.partial(_join_in_tile, turn=params),
            assignments.select(FINDINGS).schema,
        )
        neighbor_lists = materialize(_merge_candidates(candidates, params.width))
        top_k = neighbor_lists.join(spaces, "space").withColumn(
            "arcs", F.slice("arcs", 1, F.col("k"))
        )
        result = top_k.withColumns(
            {"neighbors": F.col("arcs.id"), "distances": F.col("arcs.distance")}
        )
        recall = _estimate_recall(result, params)
        log.info(
            "Round %d of the neighbour descent leaves a sample's recall at %.3f",
            params.number + 1,
            recall,
        )
        if recall >= min_recall:
            break
        (update_rate,) = (
            neighbor_lists.selectExpr("inline(arcs)")
            .selectExpr(f"avg(int(born = {params.number}))")
            .first()
        )
        has_stalled = update_rate < STALLED_SHARE
        params = _RoundParams(
            params.number + 1,
            math.ceil(1.5 * params.width) if has_stalled else params.width,
            has_stalled,
            seed,
        )
        if params.width > MAX_WIDTH_FACTOR * max_k + n_extra:
            return (
                nearest_neighbors(points, k)
                .withColumn("n_compared", F.lit(None).cast("double"))
                .select(RESULT)
            )
        assignments = _neighbor_tile_assignments(neighbor_lists)

    if pool_size > 1:
        result = (
            result.select(RESULT)
            .drop("tile")
            .join(tiled.drop("vector"), ["space", "id"])
        )
    if duplicates is None:
        return result.select(RESULT)
    return result.select(RESULT).union(
        duplicates.withColumn("n_compared", F.lit(0.0)).select(RESULT)
    )


def _estimate_recall(found: DataFrame, turn: _RoundParams) -> float:
    """Estimate recall on a sample of query points, using one scan of all points.

    A neighbour is a true positive if fewer than ``k`` points are closer.
    """
    sample = found.orderBy(
        F.xxhash64("id", F.lit(turn.seed), F.lit(turn.number))
    ).limit(AUDITED_POINTS)
    queries = (
        sample.select("space", "id", "k", "vector", "distances").toArrow().to_pylist()
    )
    shape = len(queries), 1 + turn.width

    def count_closer_points(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        """For each query, count all other points in its space, then those closer than each of its neighbours."""
        counts = np.zeros(shape)
        for batch in batches:
            for space in np.unique(batch["space"]):
                space_rows = batch.filter(np.asarray(batch["space"]) == space)
                ids = np.asarray(space_rows["id"])
                vectors = to_matrix(space_rows["vector"])
                for row, query in (
                    pair for pair in zip(counts, queries) if pair[1]["space"] == space
                ):
                    diffs = vectors - query["vector"]
                    thresholds = np.square(query["distances"]) * (1 - SLACK)
                    sq_distances = np.einsum("ij,ij->i", diffs, diffs)[
                        ids != query["id"]
                    ]
                    closest = np.sort(
                        sq_distances[sq_distances < thresholds.max(initial=0)]
                    )
                    row[: 1 + len(thresholds)] += [
                        len(sq_distances),
                        *np.searchsorted(closest, thresholds),
                    ]
        return counts

    counts = sum_over_partitions(
        found.select("space", "id", "vector"), count_closer_points, math.prod(shape)
    ).reshape(shape)
    n_expected = sum(min(query["k"], row[0]) for row, query in zip(counts, queries))
    n_correct = sum(
        (row[1:][: len(query["distances"])] < query["k"]).sum()
        for row, query in zip(counts, queries)
    )
    return n_correct / n_expected if n_expected else 1.0


def _initial_tile_assignments(
    tiling: Tiling, tiled: DataFrame, spaces: DataFrame, pool_size: int, width: int
) -> DataFrame:
    """Assign each point to its own tile and replicate it to its next-nearest regions.

    A few seed points are replicated to every tile in their space, so that even a tiny tile can fill its neighbour
    lists. From here on, ``tile`` identifies a pool of ``pool_size`` tiles.
    """

    def map_to_pools(df: DataFrame) -> DataFrame:
        pool = F.expr(f"int(first_pool + (tile - first_tile) DIV {pool_size})")
        return df.join(spaces, "space").withColumn("tile", pool).select(df.columns)

    points = map_to_pools(tiled)
    next_nearest = map_to_pools(
        tiling.runners_up(points.withColumnRenamed("tile", "home"))
    ).withColumnRenamed("tile", "host")
    row_number = F.row_number().over(Window.partitionBy("space").orderBy("id"))
    seed_points = (
        points.withColumn("place", row_number)
        .filter(F.col("place") <= width + 1)
        .join(spaces, "space")
    )
    seed_replicas = seed_points.selectExpr(
        *points.columns, "explode(sequence(first_pool, end_pool - 1)) AS host"
    )
    replicas = next_nearest.withColumnRenamed("home", "tile").withColumn(
        "learns", F.lit(True)
    )
    replicas = replicas.unionByName(
        seed_replicas.withColumn("learns", F.lit(False))
    ).filter("host != tile")
    assignments = points.selectExpr("*", "tile AS host", "true AS learns").unionByName(
        replicas
    )
    return assignments.withColumns(
        {"arcs": F.array().cast(ARCS_TYPE), "n_compared": F.lit(0.0)}
    )


def _neighbor_tile_assignments(neighbor_lists: DataFrame) -> DataFrame:
    """Assign each point to its own tile and to the tiles of its forward and reverse neighbours."""
    reverse = neighbor_lists.selectExpr(
        "space",
        "tile AS host",
        "explode(filter(arcs, arc -> arc.tile != tile).id) AS id",
    )
    forward = neighbor_lists.selectExpr(
        "space", "explode(array_distinct(array_append(arcs.tile, tile))) AS host", "id"
    )
    return (
        reverse.union(forward)
        .distinct()
        .join(neighbor_lists, ["space", "id"])
        .withColumn("learns", F.lit(True))
    )


def _merge_candidates(candidates: DataFrame, width: int) -> DataFrame:
    """Deduplicate each point's candidate arcs and keep the nearest ``width``, in one row per point.

    Each tile contributes at most ``width`` new arcs per point, and only those that improve its current list.
    """
    grouped = candidates.groupBy("space", "id", "tile").agg(
        F.expr("flatten(collect_list(vector)) AS vector"),
        F.expr("sort_array(flatten(collect_list(arcs))) AS pooled"),
        F.expr("sum(n_compared) AS n_compared"),
    )
    nearest_expr = f"transform(slice(array_distinct(pooled.id), 1, {width}), id -> pooled[array_position(pooled.id, id) - 1])"
    return grouped.withColumn("arcs", F.expr(nearest_expr)).drop("pooled")


def _join_in_tile(
    batches: Iterator[pa.RecordBatch], turn: _RoundParams
) -> Iterator[pa.RecordBatch]:
    """Run the local joins in each host tile, yielding its local points unchanged and then the new candidates.

    Rows must be sorted by host, with local points before replicas.
    """
    for host, host_batches in itertools.groupby(
        _split_by_host(batches), lambda batch: batch["host"][0].as_py()
    ):
        for batch_idx, (local_points, replicas) in enumerate(
            _iter_guest_batches(host_batches, host)
        ):
            if batch_idx == 0:
                yield from local_points.select(FINDINGS).to_batches()
            if local_points:
                yield _find_candidate_arcs(
                    local_points,
                    replicas,
                    turn,
                    np.random.default_rng([turn.seed, host, batch_idx]),
                )


def _split_by_host(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        boundaries = np.flatnonzero(np.diff(batch["host"], prepend=-1, append=-1))
        for start, end in itertools.pairwise(
            np.union1d(boundaries, np.arange(0, batch.num_rows, MAX_GUESTS))
        ):
            yield batch.slice(start, end - start)


def _iter_guest_batches(
    pieces: Iterator[pa.RecordBatch], host: int
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield the host tile's local points paired with each bounded batch of its replicas."""
    local_batches, replica_batches = [], []
    for batch in pieces:
        if sum(map(len, replica_batches)) >= MAX_GUESTS:
            yield pa.Table.from_batches(local_batches), pa.Table.from_batches(
                replica_batches
            )
            replica_batches = []
        n_local = np.count_nonzero(np.asarray(batch["tile"]) == host)
        local_batches.append(batch[:n_local])
        replica_batches.append(batch[n_local:])
    yield pa.Table.from_batches(local_batches), pa.Table.from_batches(replica_batches)


def _find_candidate_arcs(
    own: pa.Table, replicas: pa.Table, turn: _RoundParams, rng: np.random.Generator
) -> pa.RecordBatch:
    """Run local joins around a tile's own points and return the new arcs for both those points and the replicas."""
    replicas = replicas.sort_by([("learns", "descending")])
    rows = pa.concat_tables(
        [own, replicas.take(np.unique(replicas["id"], return_index=True)[1])]
    )
    ids = np.asarray(rows["id"])
    tiles = np.asarray(rows["tile"])
    arcs = pc.list_flatten(rows["arcs"])
    is_filled = np.arange(turn.width) < lengths(rows["arcs"])[:, None]

    def pad_field(field: str, fill_value: float) -> np.ndarray:
        values = np.full(is_filled.shape, fill_value)
        values[is_filled] = pc.struct_field(arcs, field)
        return values

    # Intra-tile arcs found in the first round were already joined in that round.
    is_new = (pad_field("born", 0) == turn.number - 1) & (
        (turn.number > 1) | (pad_field("tile", 0) != tiles[:, None])
    )
    needs_join = is_filled & (is_new | turn.joins_all)
    neighbor_lists = NeighborLists(
        ids,
        to_matrix(rows["vector"]),
        pad_field("id", 0),
        pad_field("distance", np.inf),
        needs_join,
    )
    if turn.number == 0:
        neighbor_lists.seed(rng)
    neighbor_lists.descend(own.num_rows)

    is_candidate = neighbor_lists.found & np.asarray(rows["learns"])[:, None]
    output_idx = np.flatnonzero(
        is_candidate.any(axis=1) | (np.arange(len(ids)) < own.num_rows)
    )
    fields = [
        neighbor_lists.distances[is_candidate],
        neighbor_lists.neighbors[is_candidate],
        tiles[neighbor_lists.slots[is_candidate]],
    ]
    new_arcs = pa.StructArray.from_arrays(
        [*fields, np.full(is_candidate.sum(), turn.number, np.int32)],
        fields=arcs.type.fields,
    )
    offsets = np.append(0, np.cumsum(is_candidate.sum(axis=1)[output_idx])).astype(
        np.int32
    )
    schema = own.select(FINDINGS).schema
    columns = [
        np.asarray(rows["space"])[output_idx],
        ids[output_idx],
        tiles[output_idx],
        [[]] * len(output_idx),
    ]
    n_compared = np.where(
        output_idx < own.num_rows, neighbor_lists.n_compared / own.num_rows, 0
    )
    return pa.record_batch(
        [
            *columns,
            pa.ListArray.from_arrays(offsets, new_arcs, own["arcs"].type),
            n_compared,
        ],
        schema,
    )
