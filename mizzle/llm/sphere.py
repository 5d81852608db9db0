"""Maximum inner product search as nearest-neighbour search on a sphere, with top-k tracking.

Vectors are divided by the maximum norm and augmented with one coordinate that gives each unit
length. Queries are normalised and have 0 in that coordinate. Distance then decreases as the inner
product increases, so any metric index can be used. Distances only guide the search; results are
ranked by scores computed from the original vectors.
"""

import numpy as np

from mizzle.llm.arrays import distinct

DIAMETER = 2.0
# Well above the rounding error of a distance, so that bounds never prune a tie.
DISTANCE_TOLERANCE = 1e-5

_VALUES_PER_BATCH = 2**19


def distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return pairwise Euclidean distances between two sets of points on the unit sphere."""
    squared = points @ other_points.T
    squared *= -2.0
    squared += 2.0
    return np.sqrt(np.maximum(squared, 0.0, out=squared), out=squared)


def project_vectors(vectors: np.ndarray) -> np.ndarray:
    """Project the indexed vectors onto the unit sphere."""
    scaled = vectors / (np.abs(vectors.astype(float)).max() or 1.0)
    scaled /= np.linalg.norm(scaled, axis=1).max() or 1.0
    extra_coordinate = np.sqrt(np.maximum(1.0 - np.square(scaled).sum(axis=1), 0.0))
    return np.column_stack([scaled, extra_coordinate])


def project_queries(queries: np.ndarray) -> np.ndarray:
    """Project queries onto the unit sphere. Zero queries stay zero, equidistant from all points."""
    max_abs = np.abs(queries.astype(float)).max(axis=1, keepdims=True)
    scaled = queries / np.where(max_abs > 0, max_abs, 1.0)
    scaled /= np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1.0)
    return np.column_stack([scaled, np.zeros(len(queries))])


class TopKNeighbours:
    """Tracks the top ``k`` rows for each query, breaking ties by lowest row index.

    ``excluded_rows`` holds the row to exclude from each query's results, or -1 for none.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        queries: np.ndarray,
        excluded_rows: np.ndarray,
        k: int,
    ):
        self._vectors = vectors
        self._queries = queries
        self._barred = excluded_rows
        self.k = k
        self.points = project_queries(queries)
        self.radius = np.full(len(queries), np.inf)
        """Pruning radius per query. Rows beyond it cannot enter the top k."""
        self.n_verified = 0
        min_score = -np.inf if vectors.dtype.kind == "f" else -np.iinfo(np.int64).max
        self._scores = np.full((len(queries), k), min_score, vectors.dtype)
        self._rows = np.full((len(queries), k), len(vectors))

    def verify(
        self, query_ids: np.ndarray, rows: np.ndarray, points: np.ndarray
    ) -> None:
        """Score (query, row) pairs exactly and update the top k. ``points`` must cover all rows."""
        self.n_verified += len(query_ids)
        batch_size = max(_VALUES_PER_BATCH // self._vectors.shape[1], 1)
        for start in range(0, len(query_ids), batch_size):
            self._keep_best(
                query_ids[start : start + batch_size], rows[start : start + batch_size]
            )
        unique_ids = distinct(query_ids)
        filled_ids = unique_ids[self._rows[unique_ids, -1] < len(self._vectors)]
        products = self.points[filled_ids] * points[self._rows[filled_ids, -1]]
        self.radius[filled_ids] = (
            np.sqrt(np.maximum(2.0 - 2.0 * products.sum(axis=1), 0.0))
            + DISTANCE_TOLERANCE
        )

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, row indices and scores of the current top k."""
        query_ids, ranks = np.nonzero(self._rows < len(self._vectors))
        return query_ids, self._rows[query_ids, ranks], self._scores[query_ids, ranks]

    def _keep_best(self, query_ids: np.ndarray, rows: np.ndarray) -> None:
        # Sum row by row, since a matrix product may round identical vectors differently.
        scores = (self._queries[query_ids] * self._vectors[rows]).sum(axis=1)
        kth_score = self._scores[query_ids, -1]
        kth_row = self._rows[query_ids, -1]
        is_better = (scores > kth_score) | ((scores == kth_score) & (rows < kth_row))
        is_better &= rows != self._barred[query_ids]
        updated_ids = distinct(query_ids[is_better])
        query_ids = np.concatenate(
            [np.repeat(updated_ids, self.k), query_ids[is_better]]
        )
        rows = np.concatenate([self._rows[updated_ids].ravel(), rows[is_better]])
        scores = np.concatenate([self._scores[updated_ids].ravel(), scores[is_better]])
        order = np.lexsort((rows, -scores, query_ids))
        top_k = order[
            np.searchsorted(query_ids[order], updated_ids)[:, None] + np.arange(self.k)
        ]
        self._rows[updated_ids], self._scores[updated_ids] = rows[top_k], scores[top_k]
