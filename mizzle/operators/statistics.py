"""Compute exact statistics for groups of any size."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizzle.operators.ordered import Ordered, shuffled_by, sum_before, total
from mizzle.schema import FEATURES

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
IQR_MULTIPLIER = 1.5


def aggregate_per_column(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    agg_fn: Callable[[Column], Mapping[str, Column]],
    variable_col: str,
) -> DataFrame:
    """Apply the same named aggregates to several columns, returning one row per group and column.

    Aggregates first and unpivots only the result, to avoid exploding the input rows.
    """
    agg_structs = [
        F.struct(
            F.lit(column).alias(variable_col),
            *[
                aggregate.alias(name)
                for name, aggregate in agg_fn(F.col(column)).items()
            ],
        )
        for column in columns
    ]
    summaries = df.groupBy(*keys).agg(F.array(*agg_structs).alias("_summaries"))
    return summaries.select(*keys, F.inline("_summaries"))


def compute_histogram(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the occurrences ``n`` of each ``value`` per group, including nulls."""
    return df.groupBy(*keys, "value").agg(F.count("*").alias("n"))


def compute_feature_histogram(hourly: Ordered) -> DataFrame:
    """Compute the histogram of each ``feature`` in each station's hourly series.

    The input is already partitioned by station and block, so partial counts need no shuffle. They
    are summed using the same number of partitions, so partition size does not grow with the number
    of stations.
    """
    # Unlike ``unpivot``, a generator preserves the partitioning.
    stack_args = [
        arg for name in FEATURES for arg in (F.lit(name), F.col(name).cast("double"))
    ]
    stacked = F.stack(F.lit(len(FEATURES)), *stack_args).alias("feature", "value")
    unpivoted = hourly.rows.select("station", hourly.block, stacked)
    keys = ["station", "feature"]
    block_counts = compute_histogram(unpivoted, [*keys, hourly.block])
    shuffled = shuffled_by(block_counts, [*keys, "value"], hourly.n_tasks)
    return shuffled.groupBy(*keys, "value").agg(F.sum("n").alias("n"))


def describe(
    histogram: DataFrame, keys: Sequence[str], n_tasks: int | None = None
) -> DataFrame:
    """Compute counts, mean, sample stddev, min, max and exact quartiles per histogram group.

    A quartile is the value at position ``p * (n - 1)`` of the sorted values, interpolated linearly.
    Positions come from cumulative histogram counts, so no task has to hold all of a group's values.
    """
    value = F.col("value")
    weight = F.when(value.isNotNull(), F.col("n")).otherwise(0)
    ranked = Ordered.by_range(histogram, keys, ["value"], n_tasks).scan(
        {
            "_below": sum_before(weight),
            "_size": total(weight),
            "_sum": total(weight * value),
        }
    )
    n_below = F.col("_below")
    n_values = F.col("_size")

    def value_at(position: Column) -> Column:
        return F.max(
            F.when((n_below <= position) & (position < n_below + weight), value)
        )

    def quantile(probability: float) -> Column:
        position = (n_values - 1) * probability
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    mean = F.try_divide("_sum", n_values)
    sum_of_squares = F.sum(weight * (value - mean) * (value - mean))
    return ranked.groupBy(*keys).agg(
        F.sum(weight).alias("n_values"),
        F.sum(F.col("n") - weight).alias("n_null"),
        F.max(mean).alias("mean_value"),
        F.sqrt(F.try_divide(sum_of_squares, F.sum(weight) - 1)).alias("std_value"),
        F.min(value).alias("min_value"),
        *[quantile(probability).alias(name) for name, probability in QUARTILES.items()],
        F.max(value).alias("max_value"),
    )


def compute_tukey_fences(
    histogram: DataFrame, keys: Sequence[str], n_tasks: int | None = None
) -> DataFrame:
    """Compute Tukey's fences per histogram group: ``Q1 - 1.5 * IQR`` and ``Q3 + 1.5 * IQR``."""
    margin = IQR_MULTIPLIER * (F.col("q75") - F.col("q25"))
    return describe(histogram, keys, n_tasks).select(
        *keys,
        "n_values",
        (F.col("q25") - margin).alias("lower_fence"),
        (F.col("q75") + margin).alias("upper_fence"),
    )


def compute_correlations(
    df: DataFrame, keys: Sequence[str], pairs: Iterable[tuple[str, str]]
) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both are non-null.

    Returns ``column_a``, ``column_b``, ``n_pairs`` and ``correlation`` per group, in one pass. The
    correlation is null if either column is constant.
    """
    pairs = list(pairs)
    stack_args = [
        arg for index, pair in enumerate(pairs) for arg in (F.lit(index), *pair)
    ]
    paired = df.select(
        *keys, F.stack(F.lit(len(pairs)), *stack_args).alias("pair_no", "a", "b")
    )

    both_non_null = F.col("a").isNotNull() & F.col("b").isNotNull()
    a = F.when(both_non_null, F.col("a"))
    b = F.when(both_non_null, F.col("b"))
    # Floating-point error in merged sums of squares can give a constant column a nonzero variance,
    # so compare min and max, which are exact.
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    stddev_product = F.sqrt(F.var_pop(a) * F.var_pop(b))
    pearson = F.greatest(
        F.lit(-1.0),
        F.least(F.lit(1.0), F.try_divide(F.covar_pop(a, b), stddev_product)),
    )
    correlations = paired.groupBy(*keys, "pair_no").agg(
        F.count(a).alias("n_pairs"),
        F.when(both_vary & (stddev_product > 0), pearson).alias("correlation"),
    )
    name_a, name_b = (F.lit(list(names))[F.col("pair_no")] for names in zip(*pairs))
    return correlations.select(
        *keys,
        name_a.alias("column_a"),
        name_b.alias("column_b"),
        "n_pairs",
        "correlation",
    )


def build_imputation_report(
    before_df: DataFrame, after_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count the nulls in each column before and after imputation."""

    def count_nulls(df: DataFrame, output_col: str) -> DataFrame:
        return aggregate_per_column(
            df,
            [],
            columns,
            lambda value: {output_col: F.count_if(value.isNull())},
            "column_name",
        )

    return count_nulls(before_df, "nulls_before").join(
        count_nulls(after_df, "nulls_after"), "column_name"
    )
