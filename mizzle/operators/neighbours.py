"""Exact k-nearest-neighbour search within each station, and isolation scores derived from it.

A k-d tree splits a station's points at medians until every *cell* is small. Each point is first
queried against its own cell. That gives a radius bounding its true neighbours, and only the other
cells within that radius are then searched. No search holds more than a few cells in memory.

A station that fits into one cell (about fifteen years of hourly data) skips the tree. Its points
are shuffled once, and neither they nor their neighbours are materialized.

Points are rows of ``station``, a ``point_id`` unique within the station, and an array ``point``.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizzle.operators.cell_search import search_cell
from mizzle.operators.columns import union_by_name
from mizzle.operators.joins import SALT_COL
from mizzle.session import get_shuffle_partitions
from mizzle.sources.folders import materialize

MAX_POINTS_PER_CELL = 2**17

# Maximum jitter added to break ties, so that points with equal coordinates can still be split.
_JITTER = 1e-6
_CELLS_PER_TASK = 2
_CELL_KEYS = ["station", "cell"]
_NEIGHBOURS_SCHEMA = "station string, point_id long, neighbours array<struct<distance double, point_id long>>"


class _KdTreeLevel(NamedTuple):
    """A k-d tree level: the ``cut`` on one axis splitting each oversized cell n into 2n and 2n + 1."""

    cuts: DataFrame
    axis: int
    lanes: int

    def with_cut(self, points: DataFrame) -> DataFrame:
        """Join each point to its cell's ``cut``, if any. Salting avoids skew from large cells."""
        replicated_cuts = self.cuts.withColumn(
            SALT_COL, F.explode(F.sequence(F.lit(0), F.lit(self.lanes - 1)))
        )
        salted = points.withColumn(
            SALT_COL, F.pmod(F.hash("point_id"), F.lit(self.lanes))
        )
        return salted.join(replicated_cuts, [*_CELL_KEYS, SALT_COL], "left").drop(
            SALT_COL
        )


def find_nearest_neighbours(
    points: DataFrame, dimensions: int, k: int, cell_points: int = MAX_POINTS_PER_CELL
) -> DataFrame:
    """Return each point's ``neighbours``: the ``distance`` and ``point_id`` of the k nearest others.

    For stations flagged ``in_one_cell``, the result also has ``other_distance``: the average of the
    neighbours' own mean neighbour distances.
    """
    if k < 1:
        raise ValueError("a point needs at least one neighbour")
    station_counts = materialize(points.groupBy("station").count())
    is_large = F.col("count") > cell_points
    n_points, n_large = station_counts.agg(F.sum("count"), F.count_if(is_large)).first()
    n_tasks = math.ceil((n_points or 0) / MAX_POINTS_PER_CELL)
    n_tasks = max(n_tasks, points.sparkSession.sparkContext.defaultParallelism)
    if not n_large:
        return _search_single_cell_stations(points, k, n_tasks)
    # Each of these stations has more than a full cell of points, so there are few to broadcast.
    large_stations = F.broadcast(station_counts.where(is_large).select("station"))
    return union_by_name(
        _search_single_cell_stations(
            points.join(large_stations, "station", "left_anti"), k, n_tasks
        ),
        _search_cells(
            points.join(large_stations, "station", "left_semi"),
            dimensions,
            k,
            cell_points,
        ),
    )


def isolation(neighbourhoods: DataFrame) -> DataFrame:
    """Score each point by its mean neighbour distance relative to that of its neighbours.

    An ``isolation`` near 1 means the local density matches that of the neighbours, and a much
    higher value indicates an outlier. It is null for a point without neighbours.
    """
    distance_sum = F.aggregate(
        "neighbours.distance", F.lit(0.0), lambda acc, x: acc + x
    )
    mean_distance = F.try_divide(distance_sum, F.size("neighbours")).alias(
        "mean_distance"
    )
    point_cols = ["station", "point_id", mean_distance]
    # The flag is a literal in each search branch, so each filter prunes the other branch.
    single_cell = neighbourhoods.where("in_one_cell").select(
        *point_cols, "other_distance"
    )
    neighbour_ids = F.col("neighbours.point_id").alias("others")
    mean_distances = materialize(
        neighbourhoods.where(~F.col("in_one_cell")).select(*point_cols, neighbour_ids)
    )
    edges = mean_distances.withColumn("other", F.explode_outer("others"))
    neighbour_means = mean_distances.select(
        "station",
        F.col("point_id").alias("other"),
        F.col("mean_distance").alias("other_distance"),
    )
    multi_cell = (
        edges.join(neighbour_means, ["other", "station"], "left")
        .groupBy("station", "point_id")
        .agg(F.max("mean_distance"), F.avg("other_distance"))
    )
    # Add a small epsilon to avoid dividing by zero for duplicate points.
    ratio = (F.col("mean_distance") + _JITTER) / (F.col("other_distance") + _JITTER)
    return (
        single_cell.union(multi_cell)
        .withColumn("isolation", ratio)
        .drop("other_distance")
    )


def _search_single_cell_stations(points: DataFrame, k: int, n_tasks: int) -> DataFrame:
    """Find nearest neighbours for stations that each fit into one cell."""

    def search_station(table: pa.Table) -> pa.Table:
        table = table.sort_by("point_id")
        ids = table["point_id"].to_numpy()
        coords = (
            table["point"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        )
        neighbours = search_cell(ids, coords, np.full(len(ids), np.inf), ids, coords, k)
        neighbour_means = neighbours.mean(
            neighbours.mean(neighbours.distances)[ids.searchsorted(neighbours.ids)]
        )
        return pa.table(
            {
                "station": table["station"],
                "point_id": ids,
                "neighbours": neighbours.as_lists(),
                "other_distance": pa.array(neighbour_means, from_pandas=True),
            }
        )

    partitioned = points.select("station", "point_id", "point").repartition(
        n_tasks, "station"
    )
    results = partitioned.groupBy("station").applyInArrow(
        search_station, f"{_NEIGHBOURS_SCHEMA}, other_distance double"
    )
    return results.withColumn("in_one_cell", F.lit(True))


def _search_cells(
    points: DataFrame, dimensions: int, k: int, cell_points: int
) -> DataFrame:
    """Find nearest neighbours for stations of any size using a k-d tree."""
    assigned, levels = _build_kd_tree(points, dimensions, cell_points)
    n_partitions = get_shuffle_partitions(points.sparkSession)
    unbounded = assigned.repartition(n_partitions, *_CELL_KEYS).withColumn(
        "radius", F.lit(math.inf)
    )
    cell_members = _collect_points(unbounded, _CELL_KEYS, "residents")
    same_cell_matches = materialize(
        _search_grouped_points(
            cell_members.withColumn("seekers", F.col("residents")), k
        )
    )

    radius = F.coalesce(F.get("neighbours", k - 1)["distance"], F.lit(math.inf))
    search_radii = same_cell_matches.select(
        "station", "point_id", radius.alias("radius")
    )
    query_points = assigned.where(F.col("cell") > 1).join(
        search_radii, ["point_id", "station"]
    )
    replicated = _replicate_to_nearby_cells(
        query_points.where(F.col("radius") > 0), levels
    )
    batched = replicated.withColumn("party", F.floor(F.col("home") / _CELLS_PER_TASK))
    query_batches = _collect_points(
        batched, [*_CELL_KEYS, "party"], "seekers"
    ).repartition(n_partitions, *_CELL_KEYS)
    cross_cell_matches = _search_grouped_points(
        query_batches.join(cell_members.hint("merge"), _CELL_KEYS), k
    )

    candidates = F.sort_array(F.flatten(F.collect_list("neighbours")))
    matches = same_cell_matches.unionByName(
        cross_cell_matches.where(F.size("neighbours") > 0)
    )
    top_k = matches.groupBy("point_id", "station").agg(
        F.slice(candidates, 1, k).alias("neighbours")
    )
    return top_k.withColumn("in_one_cell", F.lit(False))


def _build_kd_tree(
    points: DataFrame, dimensions: int, leaf_size: int
) -> tuple[DataFrame, list[_KdTreeLevel]]:
    """Return the points with their leaf ``cell``, and the tree levels from the root (cell 1) down."""
    assigned = materialize(points.withColumn("cell", F.lit(1).cast("bigint")))
    max_station_points = (
        assigned.groupBy("station").count().agg(F.max("count")).first()[0] or 1
    )
    n_levels = math.ceil(math.log2(max(max_station_points / leaf_size, 1)))
    jitter = F.xxhash64("point_id") / 2.0**63 * _JITTER
    levels, leaves = [], []
    for depth in range(n_levels):
        axis = depth % dimensions
        coordinate = F.col("point")[axis] + jitter
        medians = assigned.groupBy(*_CELL_KEYS).agg(
            F.percentile_approx(coordinate, 0.5, 100).alias("cut"),
            F.count("*").alias("size"),
        )
        cuts = materialize(medians.where(F.col("size") > leaf_size).drop("size"))
        level = _KdTreeLevel(
            cuts, axis, math.ceil(2 ** (n_levels - depth) / _CELLS_PER_TASK)
        )
        reassigned = level.with_cut(assigned).withColumn(
            "cell", _child_cell_id(coordinate)
        )
        # Cells that are small enough become leaves, so deeper levels only process oversized ones.
        reassigned = materialize(reassigned)
        leaves.append(reassigned.where(F.col("cut").isNull()).drop("cut"))
        assigned = reassigned.where(F.col("cut").isNotNull()).drop("cut")
        levels.append(level)
    return union_by_name(assigned, *leaves), levels


def _child_cell_id(coordinate: Column) -> Column:
    cell = F.col("cell")
    return F.coalesce(2 * cell + (coordinate > F.col("cut")).cast("int"), cell)


def _replicate_to_nearby_cells(
    points: DataFrame, levels: list[_KdTreeLevel]
) -> DataFrame:
    """Replicate each point to every cell within its ``radius``, except its own (``home``)."""
    # A point's distance to a cell is the Euclidean norm of its per-axis distances to that cell.
    distance_cols = {level.axis: f"_gap_{level.axis}" for level in levels}
    initial_cols = {"home": F.col("cell"), "cell": F.lit(1).cast("bigint")}
    replicated = points.withColumns(
        initial_cols | dict.fromkeys(distance_cols.values(), F.lit(0.0))
    )
    for level in levels:
        coordinate = F.col("point")[level.axis]
        distance_col = distance_cols[level.axis]
        child_cells = F.sequence(
            _child_cell_id(F.lit(-math.inf)), _child_cell_id(F.lit(math.inf))
        )
        cut_distance = F.abs(coordinate - F.col("cut")) - _JITTER
        replicated = (
            level.with_cut(replicated)
            .withColumn("near_half", _child_cell_id(coordinate))
            .withColumn("cell", F.explode(child_cells))
            .withColumn(
                distance_col,
                F.greatest(
                    distance_col,
                    F.when(F.col("cell") != F.col("near_half"), cut_distance),
                ),
            )
            .where(
                sum(F.col(name) * F.col(name) for name in distance_cols.values())
                <= F.col("radius") ** 2
            )
            .drop("cut", "near_half")
        )
    return replicated.where(F.col("cell") != F.col("home"))


def _collect_points(points: DataFrame, keys: list[str], output_col: str) -> DataFrame:
    members = F.sort_array(F.collect_list(F.struct("point_id", "point", "radius")))
    return points.groupBy(*keys).agg(members.alias(output_col))


def _search_grouped_points(point_groups: DataFrame, k: int) -> DataFrame:
    """For each query point in a row's ``seekers``, find the k nearest ``residents`` in its radius."""

    def unpack_points(
        members: pa.ListScalar,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, points, radii = members.values.flatten()
        return (
            ids.to_numpy(),
            points.flatten().to_numpy().reshape(len(ids), -1),
            radii.to_numpy(),
        )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for station, queries, candidates in (
            row for batch in batches for row in zip(*batch)
        ):
            (query_ids, query_coords, radii), (candidate_ids, candidate_coords, _) = (
                unpack_points(queries),
                unpack_points(candidates),
            )
            neighbours = search_cell(
                query_ids, query_coords, radii, candidate_ids, candidate_coords, k
            )
            yield pa.record_batch(
                {
                    "station": pa.repeat(station, len(query_ids)),
                    "point_id": query_ids,
                    "neighbours": neighbours.as_lists(),
                }
            )

    return point_groups.select("station", "seekers", "residents").mapInArrow(
        search_batches, _NEIGHBOURS_SCHEMA
    )
