"""Tests for set sketches, shingles, connected components and near-duplicate groups against brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mizzle.llm.components import connected_components
from mizzle.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from mizzle.llm.set_sketch import PART_ELEMENTS, JointEstimate, merge, sketch
from mizzle.llm.shingles import compute_shingle_sets
from tests.llm.corpus import DOCS_SCHEMA, collect_by_key, generate_text, table, words


def shingles_of(text):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def generate_random_hashes(count, seed):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAÉé\0 \n\xa0", max_size=40), min_size=2, max_size=4)
)
def test_hashed_shingle_overlap_matches_word_shingle_overlap(texts):
    hashed = compute_shingle_sets(pa.array(texts, pa.string()), 5)
    for (text_a, hashes_a), (text_b, hashes_b) in combinations(
        zip(texts * 2, hashed * 2), 2
    ):
        assert len(set(hashes_a) & set(hashes_b)) == len(
            shingles_of(text_a) & shingles_of(text_b)
        )


def test_merged_sketches_equal_sketch_of_union():
    hashes = generate_random_hashes(2 * PART_ELEMENTS + 9, 0)
    tail, head, union, empty = sketch(
        [hashes[-3:], hashes[:-1], hashes, hashes[:0]], 240
    )
    assert (merge(tail, head) == union).all() and not empty.any()


@pytest.mark.parametrize(
    "common, own, theirs", [(3, 1, 0), (300, 50, 50), (750, 10, 240)]
)
def test_pairs_at_threshold_share_lsh_band_and_have_accurate_estimates(
    common, own, theirs
):
    estimates = []
    for seed in range(100):
        hashes = generate_random_hashes(common + own + theirs, seed)
        query, similar, unrelated = sketch(
            [hashes[: own + common], hashes[own:], hashes[own:] + 1], 240
        )
        sizes = np.full(2, common + theirs)
        estimate = JointEstimate(
            query, own + common, np.array([similar, unrelated]), sizes
        )
        assert (query == similar).reshape(48, 5).all(axis=1).any()
        assert estimate.may_reach(0.75).tolist() == [True, False]
        estimates.append(estimate.similarity()[0])
    assert (
        np.mean(estimates) == pytest.approx(0.75, abs=0.01) and np.std(estimates) < 0.04
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(40)] + [(150, n) for n in range(100, 200)] + [(1, 0)]
    )
    actual = dict(
        connected_components(table(spark, edges, "node long, other long")).collect()
    )
    assert actual == {
        **dict.fromkeys(range(41), 0),
        **dict.fromkeys(range(100, 200), 100),
    }


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)

    def replace_words(source, count, use_unique_words):
        edited = list(source)
        for index in rng.sample(
            range(0, len(source), 1 if use_unique_words else 9), count
        ):
            edited[index] = f"x{rng.random()}" if use_unique_words else "x"
        return " ".join(edited)

    base, template, prefix, window_source = (
        words(rng, count) for count in (120, 120, 80, 200)
    )
    borderline = words(rng, 44)
    corpus = [replace_words(base, rng.randint(0, 9), True) for _ in range(120)]
    corpus += [replace_words(template, rng.randint(3, 8), False) for _ in range(90)]
    corpus += [" ".join(prefix + words(rng, rng.randint(8, 60))) for _ in range(80)]
    corpus += [" ".join(window_source[start : start + 80]) for start in range(0, 60, 8)]
    corpus += [
        " ".join(borderline),
        " ".join(borderline[:34]),
        " ".join(borderline[11:]),
    ]
    corpus += [generate_text(rng, 30) for _ in range(30)] + [
        "A b",
        "a\tB ",
        "É",
        "é",
        None,
        "",
        " ",
    ] * 3
    long_text = generate_text(rng, 70_000)
    corpus += [long_text, f"{long_text} and more"]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize("block_shingles", [2**20, 9000])
def test_groups_match_brute_force_for_small_and_oversized_buckets(
    spark, texts, block_shingles
):
    shingle_sets = list(map(shingles_of, texts))
    edges = [
        (id_a, id_b)
        for (id_a, set_a), (id_b, set_b) in combinations(enumerate(shingle_sets), 2)
        if set_a and 7 * len(set_a & set_b) >= 3 * (len(set_a) + len(set_b))
    ]
    docs_df = table(spark, enumerate(texts), DOCS_SCHEMA)
    actual = collect_by_key(
        find_near_duplicate_groups(docs_df, block_shingles=block_shingles)
    )
    assert {doc_id: row[1:4] for doc_id, row in actual.items()} == {
        doc_id: (len(shingle_sets[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in find_connected_components(
            range(len(shingle_sets)), edges
        ).items()
    }


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    expected = [
        (1, "a b"),
        (3, "the longer one"),
        (4, None),
        (5, None),
        (None, "a b"),
        (None, "a b"),
    ]
    rows = [*expected, (1, "a b"), (2, "A  B"), (3, "a b")]
    schema = f"row string, {DOCS_SCHEMA}, kept int, bitmap_row int, `a.b` int"
    docs_df = table(spark, [("r", *row, 7, 8, 9) for row in rows], schema)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(map(tuple, deduped_df.collect()), key=str) == [
        ("r", *row, 7, 8, 9) for row in expected
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(table(spark, [], DOCS_SCHEMA)).collect() == []
