"""Mixing sources to target weights, where a document may belong to several sources.

Documents with the same sources form a *pool*. Only pool sizes are collected to the driver, where a
minimum-cost flow allocates each pool to its sources. Each pool is then sampled in seeded hash order
over one or more epochs, with consecutive ranges assigned to its sources. Each range ends at a
threshold on the sampling hash (the ``draw`` column), so document text is never shuffled.

Rows with the same pool and sampling hash are sampled together as one *unit*.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizzle.llm.flow import allocate_capped_budget, min_cost_max_flow
from mizzle.llm.texts import WORD_PATTERN
from mizzle.operators.columns import make_unique_column_name
from mizzle.operators.ordered import Ordered, sum_before, get_top_n_per_group
from mizzle.sources.folders import materialize
from mizzle.sources.tables import create_literal_df

Source = str | None
Weights = Mapping[Source, float]

# How many of a pool's largest units may be skipped if they would end its final epoch early.
MAX_SKIP_CANDIDATES = 16


@dataclass(frozen=True)
class MixConfig:
    """Settings for the mix size, as a ``share`` of the corpus, and the maximum copies per document.

    ``max_memberships`` limits the number of (pool, source) pairs, which bounds all collected and
    broadcast data. Exceeding it raises an error.
    """

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    max_memberships: int = 200_000


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix."""

    sources: DataFrame
    """One row per ``source``: ``source_size``, ``target`` and the allocated amount, ``routed``."""
    stretches: DataFrame
    """One row per ``pool``, with the end of the sample range for each of its sources."""
    seed: int

    def with_copies(self, docs: DataFrame) -> DataFrame:
        """Add each row's sample count as ``copies`` and each copy's source as ``taken_for``."""
        temp_col = make_unique_column_name(docs, "sources_served")
        assigned = self._with_sources_served(docs, temp_col)
        return assigned.withColumns(
            {"copies": F.size(temp_col), "taken_for": F.col(temp_col)}
        ).drop(temp_col)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed dataset, with one row per sampled copy and the columns unchanged."""
        temp_col = make_unique_column_name(docs, "sources_served")
        return (
            self._with_sources_served(docs, temp_col)
            .withColumn(temp_col, F.explode(temp_col))
            .drop(temp_col)
        )

    def _with_sources_served(self, docs: DataFrame, output_col: str) -> DataFrame:
        pool_col = make_unique_column_name(docs, "pool")
        sample_hash = _sampling_hash(self.seed)

        def append_copies(acc: Column, sample_range: Column) -> Column:
            within_cutoff = (
                sample_hash <= sample_range["last_draw"]
            ) & ~F.array_contains(sample_range["skipped"], sample_hash)
            in_partial_epoch = within_cutoff | (
                sample_hash == sample_range["extra_draw"]
            )
            n_copies = sample_range["epochs"] + F.when(in_partial_epoch, 1).otherwise(0)
            return F.concat(
                acc, F.array_repeat(sample_range["source"], n_copies - F.size(acc))
            )

        sample_ranges = F.broadcast(self.stretches.toDF(pool_col, output_col))
        empty_array = F.array().cast("array<string>")
        copy_sources = F.coalesce(
            F.aggregate(output_col, empty_array, append_copies), empty_array
        )
        joined = docs.join(sample_ranges, _pool_key(docs) == F.col(pool_col), "left")
        return joined.withColumn(output_col, copy_sources).drop(pool_col)


def word_count(text_col: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    rule: MixConfig = MixConfig(),
    size: Column | None = None,
) -> MixPlan:
    """Plan a sample of whole documents that approximates the target source weights.

    ``source`` is a name or an array of names. ``weights`` maps names to weights (default 0), or is
    a callable that builds that mapping from all names, sorted by code point with null last.
    ``size`` is a document's token count and defaults to its word count. Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed. Overlapping sources may
    still exceed their combined capacity, in which case ``routed`` is less than ``target``.

    A null source or empty array is treated as the null source. Null or negative sizes count as 0.
    Within a pool, rows with the same id (including null) all count and get the same number of
    copies. Other columns are ignored, and empty input gives an empty plan. The plan is
    deterministic for a given seed, regardless of partitioning.
    """
    size = F.greatest((word_count() if size is None else size).cast("long"), F.lit(0))
    group_keys = _pool_key(docs).alias("pool"), _sampling_hash(rule.seed).alias("draw")
    units = materialize(docs.groupBy(*group_keys).agg(F.sum(size).alias("size")))
    pool_sizes = _collect_pool_sizes(units, rule.max_memberships)
    source_stats, range_ends = _allocate_pools(pool_sizes, weights, rule)

    spark = docs.sparkSession
    stats_schema = "source string, source_size long, target double, routed long"
    end_schema = (
        "pool string, turn int, source string, epochs int, rest long, is_last boolean"
    )
    sample_ranges = _resolve_sample_ranges(
        units, create_literal_df(spark, range_ends, end_schema)
    )
    return MixPlan(
        create_literal_df(spark, source_stats, stats_schema), sample_ranges, rule.seed
    )


def _pool_key(docs: DataFrame) -> Column:
    """Return a row's sorted, distinct sources as a JSON array."""
    if docs.schema["source"].dataType.typeName() != "array":
        return F.to_json(F.array(F.col("source").cast("string")))
    names = F.sort_array(F.array_distinct(F.col("source").cast("array<string>")))
    return F.when(F.size(names) > 0, F.to_json(names)).otherwise("[null]")


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"))


def _collect_pool_sizes(units: DataFrame, max_memberships: int) -> dict[str, int]:
    pools = materialize(units.groupBy("pool").agg(F.sum("size")))
    memberships = pools.agg(F.sum(F.json_array_length("pool"))).first()[0] or 0
    if memberships > max_memberships:
        raise ValueError(
            f"the pools have {memberships} memberships; merge sources or allow more"
        )
    return dict(sorted(pools.collect()))


def _allocate_pools(
    pool_sizes: dict[str, int],
    weights: Weights | Callable[[Sequence[Source]], Weights],
    rule: MixConfig,
) -> tuple[list[dict], list[dict]]:
    """Allocate pools to sources, returning per-source statistics and sample range ends.

    Each range ends after ``epochs`` full passes over its pool plus a remainder of ``rest``.
    """
    names_by_pool = [json.loads(pool) for pool in pool_sizes]
    names = sorted(set().union(*names_by_pool), key=lambda name: (name is None, name))
    name_to_id = {name: source_id for source_id, name in enumerate(names)}
    pool_sources = [
        [name_to_id[name] for name in source_names] for source_names in names_by_pool
    ]
    source_sizes = [0] * len(names)
    routed = [0] * len(names)
    for source_ids, size in zip(pool_sources, pool_sizes.values()):
        for source in source_ids:
            source_sizes[source] += size

    weights = weights(names) if callable(weights) else weights
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    caps = [rule.max_epochs * size for size in source_sizes]
    budget = Fraction(rule.share) * sum(pool_sizes.values())
    targets = allocate_capped_budget(
        [weights.get(name, 0) for name in names], caps, budget
    )
    flows = min_cost_max_flow(
        list(pool_sizes.values()),
        pool_sources,
        list(map(round, targets)),
        rule.max_epochs,
    )

    range_ends = []
    for (pool, size), pool_flows in zip(pool_sizes.items(), flows):
        amounts = {source: amount for source, amount in pool_flows.items() if amount}
        running_total = 0
        for position, (source, amount) in enumerate(amounts.items(), 1):
            routed[source] += amount
            running_total += amount
            epochs, remainder = divmod(running_total, size)
            end = {
                "epochs": epochs,
                "rest": remainder,
                "is_last": position == len(amounts),
            }
            range_ends.append(
                {"pool": pool, "turn": position, "source": names[source], **end}
            )
    source_stats = [
        {"source": name, "source_size": size, "target": float(target), "routed": amount}
        for name, size, target, amount in zip(names, source_sizes, targets, routed)
    ]
    return source_stats, range_ends


def _resolve_sample_ranges(units: DataFrame, range_ends: DataFrame) -> DataFrame:
    """Convert each remainder (``rest``) to the hash cutoff that fits it with the smallest error.

    A pool's last range also includes the unselected unit that most reduces its gap, if any does.
    """
    size = F.col("size")
    sample_hash = F.col("draw")
    remainder = F.col("rest")
    sorted_units = Ordered.by_range(units.filter(size > 0), ["pool"], ["draw"])
    prefix_sums = materialize(sorted_units.scan({"before": sum_before(size)}))
    candidates = _build_cutoff_candidates(prefix_sums, range_ends)
    is_skipped = F.array_contains("skipped.draw", sample_hash)
    skipped_size = _total_size(
        F.filter("skipped", lambda unit: unit["draw"] < sample_hash)
    )
    fits = ~is_skipped & (F.col("before") - skipped_size + size <= remainder)
    cutoffs = materialize(
        prefix_sums.join(F.broadcast(candidates), "pool")
        .groupBy(*candidates.columns)
        .agg(
            F.max(F.when(fits, sample_hash)).alias("last_draw"),
            (remainder - F.sum(F.when(fits, size).otherwise(0))).alias("gap"),
        )
    )
    gap = F.col("gap")
    is_unselected = is_skipped | F.coalesce(
        sample_hash > F.col("last_draw"), F.lit(True)
    )
    error = F.abs(size - gap)
    reduces_gap = F.col("is_last") & is_unselected & (error < gap)
    extra = F.min(
        F.when(reduces_gap, F.struct(error.alias("miss"), sample_hash))
    ).alias("extra")
    with_extra = (
        prefix_sums.join(F.broadcast(cutoffs), "pool")
        .groupBy(*cutoffs.columns)
        .agg(extra)
    )

    overrides = F.col("skipped.draw").alias("skipped"), F.col("extra.draw").alias(
        "extra_draw"
    )
    sample_range = F.struct("turn", "source", "epochs", "last_draw", *overrides)
    cost = F.struct(F.coalesce("extra.miss", gap), F.size("skipped"))
    best = with_extra.groupBy("pool", "turn").agg(
        F.min_by(sample_range, cost).alias("stretch")
    )
    return materialize(
        best.groupBy("pool").agg(F.sort_array(F.collect_list("stretch")))
    )


def _build_cutoff_candidates(
    prefix_sums: DataFrame, range_ends: DataFrame
) -> DataFrame:
    """Build the candidate ``skipped`` lists for each range end.

    Every range gets a candidate that skips nothing. A pool's last range also gets one that skips
    any large units straddling its cutoff.
    """
    ranked = get_top_n_per_group(
        prefix_sums, ["pool"], [F.desc("size"), "draw"], MAX_SKIP_CANDIDATES, "rank"
    )
    sorted_by_hash = F.sort_array(F.collect_list(F.struct("draw", "before", "size")))
    largest_units = ranked.groupBy("pool").agg(sorted_by_hash.alias("longest"))

    def skip_if_straddling(skipped: Column, unit: Column) -> Column:
        capacity = F.col("rest") - unit["before"] + _total_size(skipped)
        straddles_cutoff = (
            F.col("is_last") & (capacity >= 0) & (capacity < unit["size"])
        )
        return F.when(straddles_cutoff, F.array_append(skipped, unit)).otherwise(
            skipped
        )

    empty_array = F.array().cast("array<struct<draw long, before long, size long>>")
    skip_options = F.array_distinct(
        F.array(empty_array, F.aggregate("longest", empty_array, skip_if_straddling))
    )
    return (
        range_ends.join(largest_units, "pool")
        .withColumn("skipped", F.explode(skip_options))
        .drop("longest")
    )


def _total_size(units: Column) -> Column:
    return F.aggregate(
        units, F.lit(0).cast("long"), lambda acc, unit: acc + unit["size"]
    )
