"""Exact top-k search with an M-tree (Ciaccia, Patella and Zezula, 1997)."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from mizzle.llm.sphere import TopKNeighbours, distances
from mizzle.llm.vector_search import TilingConfig, search_in_tiles


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    skip_own: bool = True,
    page_size: int = 128,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each query's exact top ``k`` by inner product as ``query_id, rank, vec_id, score``.

    ``vectors`` needs ``vec_id`` and ``embedding``, and ``queries`` needs ``query_id`` and
    ``embedding``; other columns are ignored. Scores are exact 64-bit integers if both inputs hold
    integers, and doubles otherwise. Ties go to the smaller ``vec_id``. ``skip_own`` excludes
    matches with the same id as the query.

    Rows with a null id, or a null, empty or non-finite vector, are ignored. Duplicate ids resolve
    to the minimum vector. A query is compared only with vectors of the same dimension, and returns
    all of them if there are fewer than ``k``. Empty input returns no rows.
    """
    build_index = partial(MTree, page_size=page_size)
    return search_in_tiles(vectors, queries, k, build_index, skip_own, tiling)


@dataclass(frozen=True)
class Page:
    """An M-tree node. Each entry is a point with the covering radius of its subtree."""

    rows: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray
    """The distance from each entry to this page's pivot (its routing entry in the parent page)."""
    children: np.ndarray | None
    """The child page index of each entry, or None for a leaf."""


class MTree:
    """A bulk-loaded M-tree over points on the unit sphere. Its last page is the root."""

    def __init__(self, points: np.ndarray, page_size: int) -> None:
        if page_size < 2:
            raise ValueError("a page must hold at least two entries")
        self._points, self._page_size = points, page_size
        self._random = np.random.default_rng(0)
        self.pages: list[Page] = []
        self.n_distances = 0
        self._load(np.arange(len(points)), np.zeros(len(points)))

    def search(self, top_k: TopKNeighbours) -> None:
        """Run a best-first search until no remaining page can hold a point within a query's radius.

        Each query has its own priority queue, stored as a row of lower bounds. Each round pops its
        best pages, doubling the batch size whenever leaves are reached. A page is read once per
        round for all queries that selected it.
        """
        shape = len(top_k.points), len(self.pages)
        lower_bounds = np.full(shape, np.inf)
        pivot_dists = np.zeros(shape)
        lower_bounds[:, -1] = 0.0
        batch_size = 1
        while (pending := np.isfinite(lower_bounds)).any():
            selected = pending & (
                lower_bounds
                <= np.partition(lower_bounds, batch_size - 1)[:, [batch_size - 1]]
            )
            lower_bounds[selected] = np.inf
            candidates = []
            for page_idx in np.flatnonzero(selected.any(axis=0)):
                page = self.pages[page_idx]
                query_idx = np.flatnonzero(selected[:, page_idx])
                query_idx, entries, dists = self._read(
                    page, query_idx, pivot_dists[query_idx, page_idx], top_k
                )
                if page.children is None:
                    candidates.append((query_idx, page.rows[entries]))
                else:
                    lower_bounds[query_idx, page.children[entries]] = (
                        dists - page.radii[entries]
                    )
                    pivot_dists[query_idx, page.children[entries]] = dists
            if candidates:
                top_k.verify(*map(np.concatenate, zip(*candidates)), self._points)
                lower_bounds[lower_bounds > top_k.radius[:, None]] = np.inf
                batch_size = min(2 * batch_size, len(self.pages))

    def _read(
        self,
        page: Page,
        query_idx: np.ndarray,
        pivot_dists: np.ndarray,
        top_k: TopKNeighbours,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the (query, entry) pairs whose balls intersect, with their distances."""
        # The triangle inequality gives a lower bound from stored distances, without computing more.
        lower_bounds = np.abs(pivot_dists[:, None] - page.parent_distances) - page.radii
        is_candidate = lower_bounds <= top_k.radius[query_idx, None]
        query_idx = query_idx[is_candidate.any(axis=1)]
        entries = np.flatnonzero(is_candidate.any(axis=0))
        dists = distances(top_k.points[query_idx], self._points[page.rows[entries]])
        self.n_distances += dists.size
        query_pos, entry_pos = np.nonzero(
            dists - page.radii[entries] <= top_k.radius[query_idx, None]
        )
        return query_idx[query_pos], entries[entry_pos], dists[query_pos, entry_pos]

    def _load(self, rows: np.ndarray, parent_dists: np.ndarray) -> int:
        """Bulk-load a subtree from rows and their parent distances, and return its page index."""
        if len(rows) <= self._page_size:
            page = Page(rows, np.zeros(len(rows)), parent_dists, None)
        else:
            pivots, assigned_pivots, pivot_dists = self._cluster(self._points[rows])
            masks = [assigned_pivots == pivot for pivot in pivots]
            radii = np.array([pivot_dists[mask].max() for mask in masks])
            children = np.array(
                [self._load(rows[mask], pivot_dists[mask]) for mask in masks]
            )
            page = Page(rows[pivots], radii, parent_dists[pivots], children)
        self.pages.append(page)
        return len(self.pages) - 1

    def _cluster(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sampled pivots, each point's assigned pivot, and its distance to that pivot."""
        n_pivots = min(self._page_size, math.ceil(2 * len(points) / self._page_size))
        pivots = self._random.choice(len(points), n_pivots, replace=False)
        dists = distances(points, points[pivots])
        labels = dists.argmin(axis=1)
        if np.bincount(labels).max() > 0.9 * len(points):
            # Duplicates share a nearest pivot, so assign round-robin to ensure the recursion ends.
            labels = np.arange(len(points)) % n_pivots
        return (
            pivots[np.unique(labels)],
            pivots[labels],
            dists[np.arange(len(points)), labels],
        )
