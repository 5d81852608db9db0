"""Parse and deduplicate raw observations into one reading per station and timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizzle.functions.times import MAX_OFFSET_HOURS, parse_instant, add_hours, utc_date
from mizzle.functions.values import prevent_filter_pushdown
from mizzle.operators.columns import drop_columns, require_columns, normalize_nulls
from mizzle.operators.hot_keys import MAX_HOT_KEYS
from mizzle.schema import READING_VALUE_COLUMNS, SERIES_SOURCE_COLUMNS

_SAMPLE_INTERVAL = 64


def with_parsed_timestamp(observations: DataFrame) -> DataFrame:
    """Add the UTC timestamp ``ts`` (null if unparseable) and convert NaN and blanks to null."""
    require_columns(observations, ["obs_time", *READING_VALUE_COLUMNS])
    parsed_ts = prevent_filter_pushdown(parse_instant(F.col("obs_time")))
    return normalize_nulls(observations, READING_VALUE_COLUMNS).withColumn(
        "ts", parsed_ts
    )


def filter_valid_timestamps(observations: DataFrame) -> DataFrame:
    """Keep rows with a parseable timestamp, replacing ``obs_time`` with ``ts``."""
    return (
        with_parsed_timestamp(observations)
        .filter(F.col("ts").isNotNull())
        .drop("obs_time")
    )


def prune_stale_rows(observations: DataFrame) -> DataFrame:
    """Drop rows that cannot be their station's latest, without parsing every timestamp.

    Any valid timestamp is a lower bound on its station's latest, and valid timestamps start with the
    date. Parsing a small sample is therefore enough to prune most rows by string comparison. The
    sample only affects how many stale rows remain; a station without a bound keeps all its rows.
    """
    sample = observations.filter(
        F.pmod(F.xxhash64("s_no"), F.lit(_SAMPLE_INTERVAL)) == 0
    )
    max_ts = F.max(parse_instant(F.col("obs_time")))
    cutoff_date = utc_date(add_hours(max_ts, -MAX_OFFSET_HOURS)).cast("string")
    bounds = sample.groupBy("station").agg(
        cutoff_date.alias("_first_day"), F.count("*").alias("_n")
    )
    top_station_bounds = bounds.orderBy(F.desc("_n"), "station").limit(MAX_HOT_KEYS)
    joined = observations.join(F.broadcast(top_station_bounds), "station", "left")
    is_recent = F.col("_first_day").isNull() | (
        F.col("obs_time") >= F.col("_first_day")
    )
    return joined.filter(is_recent).select(*observations.columns)


def get_invalid_timestamp_rows(observations: DataFrame) -> DataFrame:
    """Return the raw rows whose timestamp cannot be parsed."""
    return observations.filter(parse_instant(F.col("obs_time")).isNull())


def to_series_columns(readings: DataFrame) -> DataFrame:
    """Rename the reading value columns to the hourly series schema and drop the unused ones."""
    unused_cols = [
        name
        for name in READING_VALUE_COLUMNS
        if name not in SERIES_SOURCE_COLUMNS.values()
    ]
    rename_map = {source: name for name, source in SERIES_SOURCE_COLUMNS.items()}
    return drop_columns(readings, unused_cols).withColumnsRenamed(rename_map)


def keep_last(
    rows: DataFrame,
    keys: Sequence[str],
    order: Column | str,
    columns: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping ``columns`` from the last row by ``order``, including nulls.

    This is an aggregation, so duplicates are dropped in each input partition before the shuffle.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    deduplicated = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*columns), order).alias("_last"), *agg_exprs
    )
    return deduplicated.select(*keys, "_last.*", *aggregates)
