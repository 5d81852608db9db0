"""Profiling jobs for the archive: column statistics, distributions and correlations."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mizzle.functions.times import utc_date
from mizzle.functions.values import blank_to_null
from mizzle.operators.columns import normalize_nulls
from mizzle.operators.grid import STATION, resample_hourly_in_blocks
from mizzle.operators.ordered import Ordered, sum_before, total
from mizzle.operators.statistics import (
    QUARTILES,
    compute_correlations,
    describe,
    compute_feature_histogram,
    aggregate_per_column,
)
from mizzle.schema import FEATURES, MEASUREMENT_COLUMNS, OBSERVATION_COLUMNS
from mizzle.sources.tables import create_literal_df, read_table

QUANTILE_RANK_ERROR = 0.0005
# 2 ** 14 HLL registers give a standard error of 0.8%. Low-cardinality sketches stay much smaller.
SKETCH_BITS = 14
SKETCHES_PER_TASK = 1000


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and exact non-null, null and distinct counts of each raw column.

    NaN and empty strings count as null, and null counts as one distinct value.
    """
    observations = normalize_nulls(
        read_table(spark, data_dir, "observations"), OBSERVATION_COLUMNS
    )
    column_types = dict(observations.dtypes)
    distinct_types = sorted(set(column_types.values()))

    # Unpivot to long format with one value column per data type, so one scan covers all columns.
    stack_args = []
    for index, (name, data_type) in enumerate(column_types.items()):
        stack_args.append(F.lit(index))
        stack_args += [
            F.col(name) if dtype == data_type else F.lit(None).cast(dtype)
            for dtype in distinct_types
        ]
    unpivoted = observations.select(
        F.stack(F.lit(len(column_types)), *stack_args).alias(
            "column_no", *distinct_types
        )
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("n"))
    is_not_null = F.greatest(*[F.col(dtype).isNotNull() for dtype in distinct_types])
    column_counts = value_counts.groupBy("column_no").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(is_not_null, F.col("n"))).alias("n_filled"),
        F.sum(F.when(~is_not_null, F.col("n"))).alias("n_null"),
        F.count("*").alias("n_distinct"),
    )
    metadata_rows = [
        {"column_no": index, "column_name": name, "data_type": data_type}
        for index, (name, data_type) in enumerate(column_types.items())
    ]
    metadata = create_literal_df(
        spark, metadata_rows, "column_no int, column_name string, data_type string"
    )
    return metadata.join(column_counts, "column_no", "left").drop("column_no").fillna(0)


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts per station and raw column, as a cheap check for stuck sensors."""
    columns = [name for name in OBSERVATION_COLUMNS if name != "station"]
    observations = normalize_nulls(read_table(spark, data_dir, "observations"), columns)

    def build_aggregations(value: Column) -> dict[str, Column]:
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS
        )
        return {"n_filled": F.count(value), "n_rows": F.count("*"), "sketch": sketch}

    # A large station has a sketch in every partition, so merge the sketches in two stages.
    salted = observations.withColumn(
        "lane", F.floor(F.spark_partition_id() / SKETCHES_PER_TASK)
    )
    sketches = aggregate_per_column(
        salted, ["station", "lane"], columns, build_aggregations, "column_name"
    )
    # The extra union of two sketches is needed to make the estimate independent of row order.
    merged_sketch = F.hll_union(F.hll_union_agg("sketch"), F.hll_union_agg("sketch"))
    has_null = (F.sum("n_filled") < F.sum("n_rows")).cast("int")
    return sketches.groupBy("station", "column_name").agg(
        F.sum("n_filled").alias("n_filled"),
        (F.hll_sketch_estimate(merged_sketch) + has_null).alias("approx_distinct"),
    )


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of the hourly series per station and feature."""
    hourly = resample_hourly_in_blocks(
        read_table(spark, data_dir, "observations"), FEATURES
    )
    return describe(
        compute_feature_histogram(hourly), ["station", "feature"], hourly.n_tasks
    )


def describe_measures_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each measurement over the whole raw archive, approximating quartiles for speed."""
    observations = normalize_nulls(
        read_table(spark, data_dir, "observations"), MEASUREMENT_COLUMNS
    )
    # Unlike percentile_approx, approxQuantile merges per-partition sketches by tree aggregation.
    quantiles = observations.approxQuantile(
        MEASUREMENT_COLUMNS, list(QUARTILES.values()), QUANTILE_RANK_ERROR
    )
    quantile_map = F.map_from_arrays(
        F.lit(list(MEASUREMENT_COLUMNS)), F.lit(quantiles).cast("array<array<double>>")
    )
    column_quantiles = quantile_map[F.col("column_name")]
    quartiles = [
        F.get(column_quantiles, index).alias(name)
        for index, name in enumerate(QUARTILES)
    ]

    def build_aggregations(value: Column) -> dict[str, Column]:
        return {
            "n_values": F.count(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }

    exact_stats = aggregate_per_column(
        observations, [], MEASUREMENT_COLUMNS, build_aggregations, "column_name"
    )
    return exact_stats.select(
        "column_name", "n_values", "min_value", *quartiles, "max_value"
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between measurement columns to identify redundant ones."""
    observations = normalize_nulls(
        read_table(spark, data_dir, "observations"), MEASUREMENT_COLUMNS
    )
    upper_triangle = compute_correlations(
        observations, [], combinations_with_replacement(sorted(MEASUREMENT_COLUMNS), 2)
    )
    upper_triangle = upper_triangle.withColumnsRenamed(
        {"column_a": "low", "column_b": "high"}
    )
    column_pairs = [
        {"column_a": a, "column_b": b, "low": min(a, b), "high": max(a, b)}
        for a in MEASUREMENT_COLUMNS
        for b in MEASUREMENT_COLUMNS
    ]
    matrix = create_literal_df(
        spark, column_pairs, "column_a string, column_b string, low string, high string"
    )
    return (
        matrix.join(upper_triangle, ["low", "high"], "left")
        .drop("low", "high")
        .fillna({"n_pairs": 0})
    )


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weather labels per station, including nulls, and rank them by descending frequency."""
    weather = blank_to_null(F.col("weather_conditions")).alias("weather")
    observations = read_table(spark, data_dir, "observations")
    counts = observations.groupBy("station", weather).agg(F.count("*").alias("n_rows"))
    sort_keys = {"rarity": -F.col("n_rows"), "is_null": F.col("weather").isNull()}
    ranked = Ordered.by_range(
        counts.withColumns(sort_keys), STATION, [*sort_keys, "weather"]
    ).scan({"n_before": sum_before(F.lit(1)), "station_rows": total(F.col("n_rows"))})
    return ranked.select(
        "station",
        (F.col("n_before") + 1).cast("int").alias("rank_no"),
        "weather",
        "n_rows",
        (F.col("n_rows") / F.col("station_rows")).alias("share"),
    )


def yearly_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each feature per station and calendar year, for yearly charts.

    Each slice includes midnight on 1 January at both ends, so consecutive charts have no gap.
    """
    hourly = resample_hourly_in_blocks(
        read_table(spark, data_dir, "observations"), FEATURES
    ).rows
    year = F.year(utc_date("ts"))
    year_of_previous_second = F.year(
        utc_date(F.timestamp_seconds(F.unix_seconds("ts") - 1))
    )
    first_year = F.when(F.col("hour_no") > 0, year_of_previous_second).otherwise(year)
    sliced = hourly.withColumn("slice_year", F.explode(F.sequence(first_year, year)))

    def build_aggregations(value: Column) -> dict[str, Column]:
        return {
            "n_hours": F.count("*"),
            "n_values": F.count(value),
            "min_value": F.min(value),
            "mean_value": F.avg(value),
            "max_value": F.max(value),
        }

    return aggregate_per_column(
        sliced, ["station", "slice_year"], FEATURES, build_aggregations, "feature"
    )
