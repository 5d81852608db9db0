"""Tests for exact and approximate vector search against brute force."""

import numpy as np
import pytest

from mizzle.llm.collision_hashing import (
    CollisionIndex,
    HashingConfig,
    approximate_neighbours,
    threshold_bitmaps,
)
from mizzle.llm.mtree import MTree, exact_top_k
from mizzle.llm.sphere import (
    DISTANCE_TOLERANCE,
    TopKNeighbours,
    distances,
    project_vectors,
)
from mizzle.llm.vector_search import TilingConfig
from tests.llm.corpus import table

RNG = np.random.default_rng(3)
NORMAL_VECTORS = RNG.normal(size=(3000, 64))
VECTOR_DISTRIBUTIONS = {
    "normal": NORMAL_VECTORS,
    "unit length": NORMAL_VECTORS
    / np.linalg.norm(NORMAL_VECTORS, axis=1, keepdims=True),
    "clustered": RNG.normal(size=(30, 16)).repeat(100, 0)
    + RNG.normal(0, 0.03, (3000, 16)),
    "unequal lengths": RNG.normal(size=(3000, 24)) * RNG.lognormal(0, 1, (3000, 1)),
    "flat": RNG.normal(size=(3000, 2)),
    "ties and zeros": RNG.integers(-1, 2, (3000, 3)),
    "a third copies": np.vstack([np.ones((1000, 8)), RNG.normal(size=(2000, 8))]),
    "beyond doubles": RNG.integers(0, 3, (3000, 4)) + 10**9,
}
QUERY_INDICES = np.arange(0, 3000, 40)


def best_rows(vectors, query_index, k):
    order = np.argsort(-(vectors * vectors[query_index]).sum(axis=1), kind="stable")
    return order[order != query_index][:k]


def search_index(index, vectors, k=10):
    neighbours = TopKNeighbours(vectors, vectors[QUERY_INDICES], QUERY_INDICES, k)
    index.search(neighbours)
    expected = np.array(
        [best_rows(vectors, query_index, k) for query_index in QUERY_INDICES]
    )
    return neighbours, neighbours.results()[1].reshape(-1, k), expected


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
@pytest.mark.parametrize("page_size", [8, 128])
def test_mtree_matches_brute_force(shape, page_size):
    _, actual, expected = search_index(
        MTree(project_vectors(VECTOR_DISTRIBUTIONS[shape]), page_size),
        VECTOR_DISTRIBUTIONS[shape],
    )
    assert (actual == expected).all()


def test_mtree_stores_correct_distances_and_prunes_most_computations():
    points = project_vectors(VECTOR_DISTRIBUTIONS["clustered"])
    tree = MTree(points, 16)

    def validate_and_collect_rows(page):
        if page.children is None:
            return page.rows
        subtree_rows = [
            validate_and_collect_rows(tree.pages[child]) for child in page.children
        ]
        for pivot, radius, child, rows in zip(
            page.rows, page.radii, page.children, subtree_rows
        ):
            assert (
                distances(points[[pivot]], points[rows]).max()
                <= radius + DISTANCE_TOLERANCE
            )
            expected_distances = distances(
                points[[pivot]], points[tree.pages[child].rows]
            )[0]
            assert np.allclose(
                expected_distances,
                tree.pages[child].parent_distances,
                atol=DISTANCE_TOLERANCE,
            )
        return np.concatenate(subtree_rows)

    assert sorted(validate_and_collect_rows(tree.pages[-1])) == list(range(len(points)))
    assert max(len(page.rows) for page in tree.pages) <= 16
    search_index(tree, VECTOR_DISTRIBUTIONS["clustered"])
    assert tree.n_distances < 0.5 * len(QUERY_INDICES) * len(points)


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_collision_counting_meets_minimum_recall(shape):
    vectors = VECTOR_DISTRIBUTIONS[shape]
    neighbours, actual, expected = search_index(
        CollisionIndex(project_vectors(vectors), HashingConfig()), vectors
    )
    assert (
        np.mean(
            [
                np.isin(expected_ids, actual_ids).mean()
                for actual_ids, expected_ids in zip(actual, expected)
            ]
        )
        >= 0.95
    )
    max_verified_fraction = {"unit length": 0.1, "normal": 0.3}.get(shape, 1.0)
    assert neighbours.n_verified <= max_verified_fraction * len(QUERY_INDICES) * len(
        vectors
    )


@pytest.mark.parametrize("threshold", [1, 7, 8, 11, 16])
def test_threshold_bitmaps_matches_direct_count(threshold):
    flags = np.random.default_rng(1).random((16, 640)) < np.linspace(0, 1, 640)
    meets_threshold = threshold_bitmaps(
        np.packbits(flags, axis=1).view(np.uint64), threshold
    )
    assert (
        np.unpackbits(meets_threshold.view(np.uint8))
        == (flags.sum(axis=0) >= threshold)
    ).all()


def test_tiling_does_not_change_results(spark):
    matrix = VECTOR_DISTRIBUTIONS["ties and zeros"][:300]
    vectors_df = table(
        spark, enumerate(matrix.tolist()), "vec_id long, embedding array<int>"
    )
    queries_df = vectors_df.filter("vec_id < 30").withColumnRenamed(
        "vec_id", "query_id"
    )
    actual = exact_top_k(
        vectors_df, queries_df, 4, tiling=TilingConfig(64 * 100, 64 * 10, 2)
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (query_id, rank, vec_id, matrix[query_id] @ matrix[vec_id])
        for query_id in range(30)
        for rank, vec_id in enumerate(best_rows(matrix, query_id, 4), 1)
    ]


@pytest.mark.parametrize(
    "search, zeros", [(exact_top_k, [4]), (approximate_neighbours, [])]
)
def test_search_handles_edge_case_vectors(spark, search, zeros):
    invalid_vectors = [
        None,
        [],
        [None, 1.0],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [9.0, 9.0, 9.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (2, [7.0, 0.0]),
    ]
    rows = [
        *valid_rows,
        (4, [0.0, 0.0]),
        (5, [-1.0, 0.0]),
        (None, [9.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    schema = "vec_id long, embedding array<float>, score int, shard int"
    vectors_df = table(spark, [(*row, 1, 1) for row in rows], schema)
    queries_df = vectors_df.filter("vec_id = 1 OR vec_id > 9").withColumnRenamed(
        "vec_id", "query_id"
    )
    actual = search(vectors_df, queries_df, 9).orderBy("rank").collect()
    assert [(row.query_id, row.vec_id) for row in actual] == [
        (1, n) for n in [2, 3, *zeros, 5]
    ]
    assert search(vectors_df.limit(0), queries_df.limit(0), 3).collect() == []
