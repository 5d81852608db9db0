"""Find the feature value ranges where a model is least accurate."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizzle.operators.ordered import get_top_n_per_group
from mizzle.schema import FEATURES

NUM_BINS = 10
MIN_SEGMENT_FRACTION = 0.05
MAX_ACCURACY_DROP = 0.2

_FEATURE_PAIR_KEYS = ["feature_a", "feature_b"]


def find_weakest_segments(
    scored: DataFrame, min_fraction: float = MIN_SEGMENT_FRACTION
) -> DataFrame:
    """Find the least accurate segment with at least ``min_fraction`` of the rows, per feature pair.

    ``scored`` must have all features and a boolean ``hit``. A segment combines a decile range of one
    feature with a decile range of the other. Each range is ``(lower, upper]``, where null means
    unbounded. Hits are counted per decile pair in one pass, and all segments are then aggregated
    from that small grid, so the search is exhaustive.
    """
    deciles = scored.approxQuantile(
        list(FEATURES), [n / NUM_BINS for n in range(1, NUM_BINS)], 0.001
    )
    bin_edges = {name: sorted(set(values)) for name, values in zip(FEATURES, deciles)}
    bins = {
        name: sum(
            [(F.col(name) > edge).cast("int") for edge in bin_edges[name]], F.lit(0)
        )
        for name in FEATURES
    }
    pairs = list(combinations(FEATURES, 2))
    stack_args = [arg for a, b in pairs for arg in (F.lit(a), F.lit(b), a, b)]
    grid = (
        scored.withColumns(bins)
        .select(
            "hit",
            F.stack(F.lit(len(pairs)), *stack_args).alias(
                *_FEATURE_PAIR_KEYS, "bin_a", "bin_b"
            ),
        )
        .groupBy(*_FEATURE_PAIR_KEYS, "bin_a", "bin_b")
        .agg(F.count("*").alias("n_rows"), F.count_if("hit").alias("n_hits"))
    )
    edges_by_feature = F.map_from_arrays(
        F.lit(list(bin_edges)), F.lit(list(bin_edges.values()))
    )
    edges_by_feature = edges_by_feature.cast("map<string, array<double>>")
    segments = _aggregate_bin_ranges(
        _aggregate_bin_ranges(grid, "a", edges_by_feature), "b", edges_by_feature
    )

    total_rows, overall_accuracy = scored.agg(
        F.count("*"), F.avg(F.col("hit").cast("int"))
    ).first()
    accuracy = F.col("n_hits") / F.col("n_rows")
    bounds = ["lower_a", "upper_a", "lower_b", "upper_b"]
    candidates = segments.filter(F.col("n_rows") >= min_fraction * total_rows)
    relative_drop = 1 - F.try_divide(accuracy, F.lit(overall_accuracy))
    return get_top_n_per_group(
        candidates,
        _FEATURE_PAIR_KEYS,
        [accuracy, F.desc("n_rows"), *bounds],
        1,
        "rank_no",
    ).select(
        *[f"{name}_{side}" for side in "ab" for name in ("feature", "lower", "upper")],
        "n_rows",
        F.try_divide("n_rows", F.lit(total_rows)).alias("share"),
        accuracy.alias("accuracy"),
        F.lit(overall_accuracy).cast("double").alias("overall_accuracy"),
        relative_drop.alias("relative_drop"),
        (relative_drop > MAX_ACCURACY_DROP).eqNullSafe(True).alias("is_weak"),
    )


def _aggregate_bin_ranges(
    grid: DataFrame, side: str, edges_by_feature: Column
) -> DataFrame:
    """Sum the counts over every contiguous bin range of one feature, keyed by the range's bounds."""
    bin_edges = edges_by_feature[F.col(f"feature_{side}")]
    bin_index = F.col(f"bin_{side}")
    group_cols = [
        name for name in grid.columns if name not in (f"bin_{side}", "n_rows", "n_hits")
    ]
    return (
        grid.withColumn("first", F.explode(F.sequence(F.lit(0), bin_index)))
        .withColumn("last", F.explode(F.sequence(bin_index, F.size(bin_edges))))
        .groupBy(
            *group_cols,
            F.get(bin_edges, F.col("first") - 1).alias(f"lower_{side}"),
            F.get(bin_edges, F.col("last")).alias(f"upper_{side}"),
        )
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_hits").alias("n_hits"))
    )
