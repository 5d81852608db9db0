"""Nearest-neighbour search within a single large cell is exact and writes no per-point data."""

from pathlib import Path

import numpy as np
import pytest

from mizzle.operators.cell_search import search_cell
from mizzle.operators.neighbours import isolation, find_nearest_neighbours
from mizzle.sources.folders import workspace
from mizzle.sources.tables import create_literal_df


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(sum((a[:, None] - b) ** 2 for a, b in zip(left.T, right.T)))


def create_points_df(spark, station_points: dict[str, np.ndarray]):
    rows = [
        {"station": station, "point_id": 7 * n, "point": point}
        for station, points in station_points.items()
        for n, point in enumerate(points.tolist())
    ]
    return create_literal_df(
        spark, rows[::-1], "station string, point_id long, point array<double>"
    )


def exact_isolation_scores(points: np.ndarray, k: int) -> np.ndarray:
    distances = pairwise_distances(points, points)
    neighbour_indices = distances.argsort()[:, 1 : k + 1]
    mean_distances = np.take_along_axis(distances, neighbour_indices, 1).mean(axis=1)
    return (mean_distances + 1e-6) / (
        mean_distances[neighbour_indices].mean(axis=1) + 1e-6
    )


@pytest.mark.parametrize("radius", [np.inf, 0.3])
def test_large_cell_search_matches_brute_force(radius):
    rng = np.random.default_rng(2)
    tied_points = [np.zeros((600, 3)), rng.integers(0, 5, size=(600, 3))]
    points = np.vstack([rng.normal(size=(1800, 3)), *tied_points])
    ids = np.arange(len(points))
    actual = search_cell(ids, points, np.full(len(ids), radius), ids, points, 5)

    expected = np.sort(pairwise_distances(points, points))[:, 1:6]
    np.testing.assert_allclose(
        actual.distances, np.where(expected < radius, expected, np.inf)
    )


def test_single_cell_station_is_scored_without_materializing_points(spark):
    points = np.random.default_rng(3).normal(size=(3000, 6))
    folder = Path(workspace(spark).path)
    files_before = set(folder.rglob("part-*"))
    scores = isolation(
        find_nearest_neighbours(create_points_df(spark, {"A": points}), 6, 10)
    ).toPandas()

    actual = scores.sort_values("point_id")["isolation"]
    np.testing.assert_allclose(actual, exact_isolation_scores(points, 10))
    bytes_written = sum(
        path.stat().st_size for path in set(folder.rglob("part-*")) - files_before
    )
    assert bytes_written < points.nbytes / 10


def test_single_and_multi_cell_scores_match_brute_force(spark):
    rng = np.random.default_rng(4)
    station_points = {
        "large": rng.normal(size=(150, 2)),
        "small": rng.normal(size=(60, 2)),
    }
    neighbours_df = find_nearest_neighbours(
        create_points_df(spark, station_points), 2, 5, cell_points=100
    )
    scores = isolation(neighbours_df).toPandas().sort_values(["station", "point_id"])
    expected = np.concatenate(
        [exact_isolation_scores(points, 5) for points in station_points.values()]
    )
    np.testing.assert_allclose(scores["isolation"], expected)
