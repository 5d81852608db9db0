"""Exact k-nearest-neighbour search over the points of one cell, held in a task's memory."""

import math
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Up to this many points, brute-force search is as fast as building a k-d tree first.
_BRUTE_FORCE_THRESHOLD = 2048
_POINTS_PER_BOX = 512
_QUERY_BATCH_SIZE = 128
_RADIUS_QUERY_BATCH_SIZE = 4096

# Pickle by value because this module runs on executors, which may not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class NeighbourResult(NamedTuple):
    """One row of neighbours per query, nearest first. Unused slots have infinite distance."""

    distances: np.ndarray
    ids: np.ndarray

    def as_lists(self) -> pa.ListArray:
        """Return each query's neighbours as a list of ``distance, point_id`` structs."""
        is_valid = np.isfinite(self.distances)
        fields = [self.distances[is_valid], self.ids[is_valid]]
        neighbours = pa.StructArray.from_arrays(fields, ["distance", "point_id"])
        offsets = np.append(0, is_valid.sum(axis=1).cumsum()).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, neighbours)

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Return the mean of ``values`` over each query's neighbours, or NaN if it has none."""
        is_valid = np.isfinite(self.distances)
        with np.errstate(invalid="ignore"):
            return values.sum(axis=1, where=is_valid) / is_valid.sum(axis=1)


class _Box(NamedTuple):
    members: np.ndarray
    natives: np.ndarray
    """Indices of the queries whose search starts in this k-d tree node."""
    low: np.ndarray
    high: np.ndarray
    halves: list["_Box"]


def search_cell(
    query_ids: np.ndarray,
    queries: np.ndarray,
    radii: np.ndarray,
    point_ids: np.ndarray,
    points: np.ndarray,
    k: int,
) -> NeighbourResult:
    """Find the k nearest points within each query's radius, excluding self-matches."""
    # Fetch k + 1 candidates, since a query that belongs to this cell matches itself.
    n_candidates = min(k + 1, len(points))
    leaf_size = (
        len(points)
        if len(points) <= _BRUTE_FORCE_THRESHOLD
        else max(_POINTS_PER_BOX, 2 * n_candidates)
    )
    neighbour_idx = np.zeros((len(queries), n_candidates), int)
    distances = np.full((len(queries), n_candidates), np.inf)
    search_radii = radii.copy()

    def merge_candidates(
        query_idx: np.ndarray, candidate_idx: np.ndarray, candidate_dists: np.ndarray
    ) -> None:
        candidate_idx = np.hstack([neighbour_idx[query_idx], candidate_idx])
        candidate_dists = np.hstack([distances[query_idx], candidate_dists])
        nearest = (
            np.arange(len(query_idx))[:, None],
            candidate_dists.argsort(kind="stable")[:, :n_candidates],
        )
        neighbour_idx[query_idx], distances[query_idx] = (
            candidate_idx[nearest],
            candidate_dists[nearest],
        )
        search_radii[query_idx] = np.minimum(
            search_radii[query_idx], distances[query_idx, -1]
        )

    def search_brute_force(query_idx: np.ndarray, point_idx: np.ndarray) -> None:
        if len(query_idx):
            candidate_idx = point_idx[
                _find_nearest_indices(
                    queries[query_idx], points[point_idx], n_candidates
                )
            ]
            merge_candidates(
                query_idx,
                candidate_idx,
                _l2_norms(
                    points.take(candidate_idx, axis=0) - queries[query_idx, None]
                ),
            )

    def search_within_radius(query_idx: np.ndarray, point_idx: np.ndarray) -> None:
        # Most queries from other leaves have so few points in range that no ranking is needed.
        rows, columns = _find_pairs_within_radius(
            queries.take(query_idx, axis=0), search_radii[query_idx], points[point_idx]
        )
        n_matches = np.bincount(rows, minlength=len(query_idx))
        search_brute_force(query_idx[n_matches > n_candidates], point_idx)
        pair_mask = n_matches[rows] <= n_candidates
        has_few_matches = (n_matches > 0) & (n_matches <= n_candidates)
        pair_query_idx = query_idx[rows[pair_mask]]
        pair_point_idx = point_idx[columns[pair_mask]]
        slot_mask = np.arange(n_candidates) < n_matches[has_few_matches, None]
        candidate_idx = np.zeros(slot_mask.shape, int)
        candidate_dists = np.full(slot_mask.shape, np.inf)
        candidate_idx[slot_mask] = pair_point_idx
        candidate_dists[slot_mask] = _l2_norms(
            points.take(pair_point_idx, axis=0) - queries.take(pair_query_idx, axis=0)
        )
        merge_candidates(query_idx[has_few_matches], candidate_idx, candidate_dists)

    def build_and_search_tree(point_idx: np.ndarray, query_idx: np.ndarray) -> _Box:
        low = points[point_idx].min(axis=0)
        high = points[point_idx].max(axis=0)
        if len(point_idx) <= leaf_size:
            search_brute_force(query_idx, point_idx)
            return _Box(point_idx, query_idx, low, high, [])
        split_axis = points[point_idx].var(axis=0).argmax()
        left_idx, right_idx = np.array_split(
            point_idx[points[point_idx, split_axis].argsort(kind="stable")], 2
        )
        is_left = queries[query_idx, split_axis] < points[right_idx[0], split_axis]
        children = [
            build_and_search_tree(left_idx, query_idx[is_left]),
            build_and_search_tree(right_idx, query_idx[~is_left]),
        ]
        return _Box(point_idx, query_idx, low, high, children)

    def search_other_leaves(node: _Box, query_idx: np.ndarray) -> None:
        box_offsets = queries.take(query_idx, axis=0)
        box_offsets -= np.minimum(np.maximum(box_offsets, node.low), node.high)
        query_idx = query_idx[_l2_norms(box_offsets) < search_radii[query_idx]]
        if not node.halves:
            external_idx = query_idx[~np.isin(query_idx, node.natives, kind="table")]
            for start in range(0, len(external_idx), _RADIUS_QUERY_BATCH_SIZE):
                search_within_radius(
                    external_idx[start : start + _RADIUS_QUERY_BATCH_SIZE], node.members
                )
        elif len(query_idx):
            for child in node.halves:
                search_other_leaves(child, query_idx)

    all_query_idx = np.arange(len(queries))
    search_other_leaves(
        build_and_search_tree(np.arange(len(points)), all_query_idx), all_query_idx
    )
    neighbour_ids = point_ids[neighbour_idx]
    is_valid = (distances < radii[:, None]) & (neighbour_ids != query_ids[:, None])
    distances[~is_valid] = np.inf
    top_k = all_query_idx[:, None], np.lexsort((neighbour_ids, distances))[:, :k]
    return NeighbourResult(distances[top_k], neighbour_ids[top_k])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("...i,...i->...", vectors, vectors))


def _find_pairs_within_radius(
    queries: np.ndarray, radii: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of query-point pairs in range or within rounding error, ordered by query."""
    queries = queries - points[0]
    points = points - points[0]
    tolerance_factor = 1 - 1e-12
    thresholds = (
        radii**2 / tolerance_factor - tolerance_factor * _l2_norms(queries) ** 2
    )
    query_matrix = np.column_stack([queries, np.ones(len(queries)), thresholds])
    point_matrix = np.vstack(
        [2 * points.T, -tolerance_factor * _l2_norms(points) ** 2, np.ones(len(points))]
    )
    batch_starts = range(0, len(queries), _QUERY_BATCH_SIZE)
    with np.errstate(invalid="ignore"):
        in_radius = [
            query_matrix[start : start + _QUERY_BATCH_SIZE] @ point_matrix >= 0
            for start in batch_starts
        ]
    return np.divmod(np.flatnonzero(np.concatenate(in_radius)), len(points))


def _find_nearest_indices(
    queries: np.ndarray, points: np.ndarray, k: int
) -> np.ndarray:
    # Rank by squared distance minus a per-query constant, which does not affect the order.
    squared_norms = (points**2).sum(axis=1)
    doubled_points = 2 * points.T
    batches = np.array_split(queries, math.ceil(len(queries) / _QUERY_BATCH_SIZE))
    partitioned = (
        (squared_norms - batch @ doubled_points).argpartition(k - 1, axis=1)
        for batch in batches
    )
    return np.vstack([indices[:, :k].copy() for indices in partitioned])
