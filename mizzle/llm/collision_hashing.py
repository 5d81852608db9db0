"""Approximate nearest neighbour search using query-aware LSH (Huang et al., 2015).

Each hash function is a random projection stored as a sorted array. A point collides with a query
if it falls in a window centred on the query's projection. Increasing the search radius only widens
the windows, so no rehashing is needed. Points that reach the collision threshold are verified.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mizzle.llm.sphere import DIAMETER, TopKNeighbours, distances, project_queries
from mizzle.llm.vector_search import TilingConfig, search_in_tiles

PAGES = 128
# Half-widths of each projection's two nested windows, as multiples of the radius. A point in the
# inner window collides twice, which separates distances better than doubling the projections.
WINDOW_HALF_WIDTHS = np.array([1.2, 1.9])
MIN_RADIUS = 0.01

_TRIAL_DIRECTIONS = 2048
_PROBES = 32
_QUERIES_PER_BATCH = 4


@dataclass(frozen=True)
class HashingConfig:
    """LSH settings: projection count, radius growth per round, and acceptable miss probability.

    ``miss_chance`` applies to a query's k-th neighbour; closer ones are missed far less often.
    """

    projections: int = 128
    growth: float = 1.2
    miss_chance: float = 0.03
    seed: int = 0

    def __post_init__(self) -> None:
        if self.projections < 1 or self.projections.bit_count() != 1:
            raise ValueError("the number of projections must be a power of two")
        if self.growth <= 1:
            raise ValueError("the radius must grow by a factor above 1")


def approximate_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    skip_own: bool = True,
    hashing: HashingConfig = HashingConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each query's approximate top ``k`` by inner product: ``query_id, rank, vec_id, score``.

    All vectors are indexed and scores are exact. Schemas, tie-breaking and invalid row handling
    match ``exact_top_k``, except that zero vectors are also excluded, as they have no direction.
    """
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    vectors = vectors.filter(is_nonzero)
    queries = queries.filter(is_nonzero)
    build_index = partial(CollisionIndex, hashing=hashing)
    return search_in_tiles(vectors, queries, k, build_index, skip_own, tiling)


class CollisionIndex:
    """Index of sorted projections of points on the unit sphere, split into pages.

    Each page boundary has a bitmap of the points before it. A window, rounded out to whole pages,
    is then the difference of two bitmaps, and collisions are counted for 64 points at a time.
    """

    def __init__(self, points: np.ndarray, hashing: HashingConfig) -> None:
        self._points, self._hashing = points, hashing
        rng = np.random.default_rng(hashing.seed)
        self._directions = _directions(points.shape[1], hashing.projections, rng)
        self.threshold = _collision_threshold(
            self._directions, hashing.miss_chance, rng
        )

        page_size = math.ceil(len(points) / PAGES)
        first_rows = np.arange(0, len(points), page_size)
        last_rows = np.minimum(first_rows + page_size, len(points)) - 1
        shape = hashing.projections, len(first_rows)
        self._lowest = np.empty(shape)
        self._highest = np.empty(shape)
        self._before = np.empty(
            (shape[0], shape[1] + 1, math.ceil(len(points) / 64)), np.uint64
        )
        page_ids = np.full(64 * self._before.shape[2], PAGES, np.uint8)
        boundaries = np.arange(len(first_rows) + 1, dtype=np.uint8)[:, None]
        for proj_id, values in enumerate(self._directions.T @ points.T):
            order = np.argsort(values)
            self._lowest[proj_id], self._highest[proj_id] = (
                values[order[first_rows]],
                values[order[last_rows]],
            )
            page_ids[order] = np.arange(len(points)) // page_size
            self._before[proj_id] = np.packbits(page_ids < boundaries, axis=1).view(
                np.uint64
            )

    def search(self, top_k: TopKNeighbours) -> None:
        """Expand each query's radius until it contains the ``k`` best verified points."""
        centres = (top_k.points @ self._directions).T
        active = np.arange(len(top_k.points))
        radius = np.full(len(active), self._first_radius(top_k.k))
        seen = np.zeros((len(active), self._before.shape[2]), np.uint64)
        while len(active):
            for start in range(0, len(active), _QUERIES_PER_BATCH):
                batch = active[start : start + _QUERIES_PER_BATCH]
                candidates = (
                    self._frequent(centres[:, batch], radius[batch]) & ~seen[batch]
                )
                seen[batch] |= candidates
                mask = np.unpackbits(candidates.view(np.uint8), axis=1).view(bool)
                query_indices, point_indices = np.divmod(
                    np.flatnonzero(mask), mask.shape[1]
                )
                top_k.verify(batch[query_indices], point_indices, self._points)
            active = active[radius[active] < np.minimum(top_k.radius[active], DIAMETER)]
            radius = np.minimum(radius * self._hashing.growth, top_k.radius)

    def _frequent(self, centres: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Return a bitmap per query of the points that reach the collision threshold."""
        half_widths = WINDOW_HALF_WIDTHS[:, None, None] * np.where(
            radius < DIAMETER, radius, np.inf
        )
        start_page = (self._highest[:, None] < (centres - half_widths)[..., None]).sum(
            -1, np.uint8
        )
        end_page = (self._lowest[:, None] <= (centres + half_widths)[..., None]).sum(
            -1, np.uint8
        )
        proj_ids = np.arange(len(centres))[:, None]
        windows = self._before[proj_ids, end_page] ^ self._before[proj_ids, start_page]
        return threshold_bitmaps(
            windows.reshape(-1, *windows.shape[2:]), self.threshold
        )

    def _first_radius(self, k: int) -> float:
        """Pick a radius one step below the median k-th neighbour distance to skip empty rounds."""
        probes = project_queries(
            self._points[:: math.ceil(len(self._points) / _PROBES), :-1]
        )
        rank = min(k, len(self._points) - 1)
        median_distance = np.median(
            np.partition(distances(probes, self._points), rank)[:, rank]
        )
        return max(median_distance / self._hashing.growth, MIN_RADIUS)


def threshold_bitmaps(bitmaps: np.ndarray, threshold: int) -> np.ndarray:
    """Return the bits that are set in at least ``threshold`` of the bitmaps.

    The number of bitmaps must be a power of two. Counts are bit-sliced (one bitmap per binary
    digit) and summed by repeatedly adding one half to the other.
    """
    digits = [bitmaps]
    while half := len(digits[0]) // 2:
        sums = [digits[0][:half] ^ digits[0][half:]]
        carry = digits[0][:half] & digits[0][half:]
        for digit in digits[1:]:
            partial_sum = digit[:half] ^ digit[half:]
            sums.append(partial_sum ^ carry)
            carry = (digit[:half] & digit[half:]) | (partial_sum & carry)
        digits = [*sums, carry]
    result = ~np.zeros_like(bitmaps[0])
    for bit, digit in enumerate(digits):
        result = result & digit[0] if threshold >> bit & 1 else result | digit[0]
    return result


def _directions(dimensions: int, count: int, rng: np.random.Generator) -> np.ndarray:
    """Sample random directions in orthogonal blocks to reduce the variance of collision counts."""
    shape = dimensions, min(dimensions, count)
    bases = [
        np.linalg.qr(rng.normal(size=shape)).Q for _ in range(0, count, dimensions)
    ]
    return np.hstack(bases)[:, :count] * math.sqrt(dimensions)


def _collision_threshold(
    directions: np.ndarray, miss_probability: float, rng: np.random.Generator
) -> int:
    """Estimate the ``miss_probability`` quantile of collision counts at exactly the radius."""
    offsets = rng.normal(size=(_TRIAL_DIRECTIONS, len(directions)))
    offsets /= np.linalg.norm(offsets, axis=1, keepdims=True)
    counts = (np.abs(offsets @ directions)[..., None] <= WINDOW_HALF_WIDTHS).sum(
        axis=(1, 2)
    )
    return max(int(np.quantile(counts, miss_probability, method="lower")), 1)
