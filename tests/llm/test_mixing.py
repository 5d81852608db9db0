"""Tests for budget allocation, min-cost max-flow and source mixing."""

import random
from collections import Counter
from itertools import product

import pytest

from mizzle.llm.flow import STEPS_PER_EPOCH, allocate_capped_budget, min_cost_max_flow
from mizzle.llm.mixing import MixConfig, plan_mix
from tests.llm.corpus import DOCS_SCHEMA, collect_by_key, table


def test_redistributes_budget_above_cap():
    assert allocate_capped_budget([5, 2, 1, 1, 0], [10, 42, 90, 90, 90], 100) == [
        10,
        42,
        24,
        24,
        0,
    ]
    assert allocate_capped_budget([1, 1], [0, 5], 100) == [0, 5]


@pytest.mark.parametrize("seed", range(20))
def test_min_cost_max_flow_matches_brute_force(seed):
    rng = random.Random(seed)
    pool_sources = [[0, 1], [1, 2], [0]]
    sizes = rng.choices(range(4), k=3)
    quotas = rng.choices(range(6), k=3)
    arcs = [
        (pool, source)
        for pool, sources in enumerate(pool_sources)
        for source in sources
    ]

    def compute_objective(amounts):
        outflow, inflow = Counter(), Counter()
        for (pool, source), amount in zip(arcs, amounts):
            outflow[pool] += amount
            inflow[source] += amount
        if any(outflow[n] > 2 * sizes[n] or inflow[n] > quotas[n] for n in range(3)):
            return -1, 0
        units = [
            (unit + 1, sizes[pool]) for pool in outflow for unit in range(outflow[pool])
        ]
        return len(units), -sum(
            (-unit * STEPS_PER_EPOCH // size) ** 2 for unit, size in units
        )

    flows = min_cost_max_flow(sizes, pool_sources, quotas, 2)
    optimum = max(
        map(
            compute_objective,
            product(*[range(quotas[source] + 1) for _, source in arcs]),
        )
    )
    assert compute_objective([flows[pool][source] for pool, source in arcs]) == optimum


def test_overlapping_sources_meet_targets_within_tolerance(spark):
    rng = random.Random(1)
    pools = [["web"], ["web"], ["wiki", "web", "web"], ["code"], []]
    rows = [(n, "w " * rng.randint(1, 20), pools[n % 5]) for n in range(1500)]
    docs_df = table(spark, rows, f"{DOCS_SCHEMA}, source array<string>")
    plan = plan_mix(docs_df, {"web": 4, "wiki": 3, "code": 2, None: 1})
    mixed = collect_by_key(plan.with_copies(docs_df))
    tokens_by_source = Counter()
    for row in mixed.values():
        tokens_by_source.update(row.taken_for * len(row.text.split()))
    total_tokens = sum(len(text.split()) for _, text, _ in rows)
    for source, share in {"web": 0.4, "wiki": 0.3, "code": 0.2, None: 0.1}.items():
        assert abs(tokens_by_source[source] - share * total_tokens) <= 20
    # "web" has enough exclusive documents, so the shared ones are allocated to the scarcer source.
    assert {name for n in range(2, 1500, 5) for name in mixed[n].taken_for} == {"wiki"}
    assert {mixed[n].copies for n in range(2, 1500, 5)} == {1, 2}


def test_sources_get_consecutive_ranges_of_shared_pool(spark):
    docs_df = table(
        spark,
        [(n, "w", ["a", "b"]) for n in range(100)],
        f"{DOCS_SCHEMA}, source array<string>",
    )
    mixes = [
        collect_by_key(
            plan_mix(df, {"a": 3, "b": 2}, MixConfig(share=2.5, seed=seed)).with_copies(
                df
            )
        )
        for df, seed in [(docs_df, 0), (docs_df.repartition(3), 0), (docs_df, 1)]
    ]
    assignment_counts = Counter("".join(row.taken_for) for row in mixes[0].values())
    assert (
        assignment_counts == {"aab": 50, "ab": 50} and mixes[0] == mixes[1] != mixes[2]
    )


def test_long_documents_do_not_leave_sources_below_target(spark):
    rows = [(n, "abcd"[n % 4], 50_000 if n < 12 else 10) for n in range(1612)]
    docs_df = table(spark, rows, "doc_id long, source string, size long")
    plan = plan_mix(
        docs_df, dict.fromkeys("abcd", 1), MixConfig(share=0.02), docs_df["size"]
    )
    size_by_source = dict(plan.apply(docs_df).groupBy("source").sum("size").collect())
    assert size_by_source == dict.fromkeys("abcd", 3080)


def test_mixes_edge_case_rows_and_preserves_columns(spark):
    long_text = "w " * 200_000
    rows = [
        (1, long_text, "big"),
        (2, None, "void"),
        (3, "a\tb", None),
        (None, "c", "null"),
    ]
    rows += [(4, "d", "twice"), (4, "d", "twice")]
    schema = f"{DOCS_SCHEMA}, source string, pool int, sources_served int, size int"
    docs_df = table(spark, [(*row, 7, 8, 9) for row in rows], schema)
    plan = plan_mix(docs_df, lambda names: dict.fromkeys(names, 1))
    targets = {row.source: row.target for row in plan.sources.collect()}
    assert targets == {"big": 199_990, "null": 3, "twice": 6, "void": 0, None: 6}
    mixed = plan.apply(docs_df).collect()
    assert Counter(row.doc_id for row in mixed) == {1: 1, 3: 3, None: 3, 4: 6}
    assert {row[3:] for row in mixed} == {(7, 8, 9)}
    with pytest.raises(ValueError, match="memberships"):
        plan_mix(docs_df, {}, MixConfig(max_memberships=4))


def test_empty_input_returns_empty_mix(spark):
    docs_df = table(spark, [], f"{DOCS_SCHEMA}, source string")
    assert plan_mix(docs_df, {"web": 1}).apply(docs_df).collect() == []
