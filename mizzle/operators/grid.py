"""Resampling of time series to a regular hourly grid.

A series' grid starts at its earliest timestamp, which need not be on the hour, and advances hourly
up to its latest timestamp. A *span* describes such a range by ``first_ts`` and ``n_hours``.
Each grid row's zero-based ``hour_no`` is derived arithmetically, so numbering needs no sort.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mizzle.functions.times import HOUR, period_index, add_hours, seconds_between
from mizzle.operators.key_sets import KeySet
from mizzle.operators.ordered import (
    BLOCK,
    BLOCK_HOURS,
    Ordered,
    hour_block,
    shuffled_by,
    sum_before,
)
from mizzle.operators.readings import (
    to_series_columns,
    keep_last,
    filter_valid_timestamps,
    with_parsed_timestamp,
)
from mizzle.schema import SERIES_VALUE_COLUMNS
from mizzle.session import get_shuffle_partitions
from mizzle.sources.folders import materialize

STATION = ("station",)
GRID_POSITION = ("hour_no", "n_hours")
OVERLAP_BLOCK = "_overlap_block"
FLOOD_ROWS = 2**18
TASK_ROWS = 2**19


def spans(readings: DataFrame, keys: Sequence[str] = STATION) -> DataFrame:
    """Return the span (``first_ts`` and ``n_hours``) of each series."""
    first_ts, last_ts = F.min("ts"), F.max("ts")
    return readings.groupBy(*keys).agg(
        first_ts.alias("first_ts"),
        _count_grid_hours(first_ts, last_ts).alias("n_hours"),
    )


def explode_spans_to_hours(spans_df: DataFrame) -> DataFrame:
    """Explode each span into one row per hour, with its ``hour_no`` and ``ts``.

    Spans are first split into blocks and repartitioned, so long spans are exploded in parallel.
    """
    last_hour_no = F.col("n_hours") - 1
    block_starts = F.explode(
        F.sequence(F.lit(0).cast("bigint"), last_hour_no, F.lit(BLOCK_HOURS))
    )
    start = F.col("hour_no")
    return (
        spans_df.filter(F.col("n_hours") > 0)
        .withColumn("hour_no", block_starts)
        .repartition(get_shuffle_partitions(spans_df.sparkSession))
        .withColumn(
            "hour_no",
            F.explode(
                F.sequence(start, F.least(start + BLOCK_HOURS - 1, last_hour_no))
            ),
        )
        .withColumn("ts", add_hours("first_ts", F.col("hour_no")))
    )


def lay_on_grid(
    readings: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = STATION,
    order: Column | str = "s_no",
    within: DataFrame | None = None,
) -> DataFrame:
    """Return one row per series and grid timestamp, with the values of its last reading.

    Hours without a reading get nulls, and off-grid readings are dropped. Pass ``within`` to use
    precomputed spans.
    """
    grid = explode_spans_to_hours(spans(readings, keys) if within is None else within)
    # Put the timestamp first so the sorts for the aggregation and join mostly compare numbers.
    join_keys = ["ts", *keys]
    latest = keep_last(readings, join_keys, order, columns)
    aligned = grid.join(latest.hint("merge"), join_keys, "left")
    return aligned.select(*keys, "ts", *GRID_POSITION, *columns)


def resample_hourly(
    observations: DataFrame,
    columns: Sequence[str] = SERIES_VALUE_COLUMNS,
    within: DataFrame | None = None,
) -> DataFrame:
    """Resample raw observations to a regular hourly UTC series per station."""
    return lay_on_grid(
        to_series_columns(filter_valid_timestamps(observations)), columns, within=within
    )


def resample_hourly_in_blocks(
    observations: DataFrame,
    columns: Sequence[Column | str] = SERIES_VALUE_COLUMNS,
    overlap: int = 0,
    flood_rows: int = FLOOD_ROWS,
    task_rows: int = TASK_ROWS,
) -> Ordered:
    """Return the rows of ``resample_hourly`` in time blocks, using one shuffle instead of three.

    Readings are shuffled directly to their block along with a single grid row, which is then
    exploded and matched to the last reading of each hour. A block with more than ``flood_rows``
    readings would overload its task, so it is first deduplicated by timestamp across many tasks.

    Readings compress to a few bytes in a shuffle and the grid to almost nothing, so Spark would
    assign millions of hours to one task. Partitions are sized by row count instead, up to roughly
    ``task_rows`` each.

    ``columns`` may be expressions over a reading's values. String columns force every consumer of
    the blocks to sort them, so encode labels first. A nonzero ``overlap`` gives the same blocks as
    ``build_overlapping_blocks`` with that many hours.
    """
    dedup_keys = ["ts", "station"]
    block_col = OVERLAP_BLOCK if overlap else BLOCK
    readings = to_series_columns(filter_valid_timestamps(observations)).select(
        *dedup_keys, "s_no", *columns
    )
    value_cols = readings.drop(*dedup_keys, "s_no").columns

    block_hash = F.xxhash64("station", hour_block()).alias("key")
    ts_bounds = F.array(F.min("ts"), F.max("ts")).alias("ends")
    block_stats = materialize(
        readings.groupBy("station", block_hash).agg(
            ts_bounds, F.count("*").alias("n_rows")
        )
    )
    n_hours = _count_grid_hours(F.min(F.col("ends")[0]), F.max(F.col("ends")[1]))
    station_stats = block_stats.groupBy("station").agg(
        F.greatest(n_hours, F.sum("n_rows")).alias("size"),
        F.max("n_rows").alias("fullest"),
    )
    total_rows, max_block_rows = (
        station_stats.agg(F.sum("size"), F.max("fullest")).fillna(0).first()
    )
    cores = observations.sparkSession.sparkContext.defaultParallelism
    n_tasks = (
        cores * math.ceil(total_rows / task_rows / cores)
        if total_rows > task_rows
        else None
    )
    if max_block_rows > flood_rows:
        skewed_blocks = block_stats.filter(F.col("n_rows") > flood_rows)
        skewed_rows, other_rows = KeySet(skewed_blocks, "key").divide(
            readings.select("*", block_hash)
        )
        readings = other_rows.drop("key").union(
            keep_last(skewed_rows, dedup_keys, "s_no", ["s_no", *value_cols])
        )
    block_spans = _split_spans_by_block(
        spans(block_stats.withColumn("ts", F.explode("ends"))), overlap, block_col
    )

    # Readings have no hour range to explode, so each stays a single row with its own timestamp.
    ts = F.coalesce("ts", add_hours("first_ts", F.col("hour_no"))).alias("ts")
    position_aggs = [F.max(name).alias(name) for name in GRID_POSITION]
    merged = (
        readings.withColumn(block_col, _explode_block_ids(overlap))
        .unionByName(block_spans, allowMissingColumns=True)
        .transform(shuffled_by, ["station", block_col], n_tasks)
        .withColumn("hour_no", F.explode_outer(F.sequence("first_no", "last_no")))
        .groupBy("station", block_col, ts)
        .agg(
            *position_aggs, *[F.max_by(name, "s_no").alias(name) for name in value_cols]
        )
    )
    return Ordered(
        merged.filter(F.col("hour_no").isNotNull()), STATION, ["ts"], block_col, n_tasks
    )


def resample_records_hourly(records: DataFrame) -> DataFrame:
    """Resample file records hourly, keeping the last duplicate by ``file_name`` and ``row_no``."""
    position = F.struct("file_name", "row_no", "file_id").alias("position")
    readings = to_series_columns(filter_valid_timestamps(records))
    readings = materialize(
        readings.select("station", "ts", position, *SERIES_VALUE_COLUMNS)
    )
    return lay_on_grid(readings, SERIES_VALUE_COLUMNS, order="position")


def get_hourly_slice(
    observations: DataFrame, start: Column | None, end: Column | None
) -> DataFrame:
    """Return ``resample_hourly`` rows from ``start`` to ``end``, both inclusive and optional."""
    readings = to_series_columns(filter_valid_timestamps(observations))
    in_range = readings
    first_hour_no = F.lit(0)
    last_hour_no = F.col("n_hours") - 1
    if start is not None:
        in_range = in_range.filter(F.col("ts") >= start)
        first_hour_no = F.greatest(first_hour_no, F.ceil(_hours_since_start(start)))
    if end is not None:
        in_range = in_range.filter(F.col("ts") <= end)
        last_hour_no = F.least(last_hour_no, F.floor(_hours_since_start(end)))
    clipped_spans = spans(readings).withColumns(
        {
            "first_ts": add_hours("first_ts", first_hour_no),
            "n_hours": last_hour_no - first_hour_no + 1,
        }
    )
    return lay_on_grid(in_range, SERIES_VALUE_COLUMNS, within=clipped_spans)


def get_hourly_rows_at(observations: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Look up ``resample_hourly`` rows by ``station`` and ``ts`` without building the grid.

    Grid membership is computed from the station's span, and readings are prefiltered by the
    on-grid keys before the shuffle.
    """
    readings = to_series_columns(filter_valid_timestamps(observations))
    elapsed = F.unix_micros("ts") - F.unix_micros("first_ts")
    step = HOUR * 10**6
    is_on_grid = (elapsed % step == 0) & elapsed.between(
        0, (F.col("n_hours") - 1) * step
    )
    join_keys = ["ts", "station"]
    requested = (
        lookup_keys.select(*join_keys)
        .distinct()
        .join(materialize(spans(readings)), "station")
    )
    key_hash = F.xxhash64(*join_keys).alias("key")
    grid_keys = materialize(requested.filter(is_on_grid).select(*join_keys, key_hash))
    candidates, _ = KeySet(grid_keys, "key").divide(readings.select("*", key_hash))
    return grid_keys.drop("key").join(
        keep_last(candidates, join_keys, "s_no", SERIES_VALUE_COLUMNS),
        join_keys,
        "left",
    )


def coverage(observations: DataFrame) -> DataFrame:
    """Count each station's raw rows as unparseable, duplicate, off-grid or kept.

    Timestamps are grouped by their offset in seconds within the hour. The grid has the offset of
    the earliest timestamp, so kept readings are counted without joining rows to their span.
    """
    ts_counts = (
        with_parsed_timestamp(observations)
        .groupBy("station", "ts")
        .agg(F.count("*").alias("n"))
    )
    offset_stats = ts_counts.groupBy(
        "station", F.pmod(F.unix_seconds("ts"), F.lit(HOUR))
    ).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("n").alias("n_rows"),
        F.count("ts").alias("n_instants"),
    )
    first_ts = F.min("first_ts")
    last_ts = F.max("last_ts")
    n_unreadable = F.sum(
        F.when(F.col("first_ts").isNull(), F.col("n_rows")).otherwise(0)
    )
    n_kept = F.coalesce(F.min_by("n_instants", "first_ts"), F.lit(0))
    grid_hours = F.coalesce(_count_grid_hours(first_ts, last_ts), F.lit(0))
    return offset_stats.groupBy("station").agg(
        first_ts.alias("first_ts"),
        last_ts.alias("last_ts"),
        F.sum("n_rows").alias("n_rows"),
        n_unreadable.alias("n_unreadable"),
        (F.sum("n_rows") - n_unreadable - F.sum("n_instants")).alias("n_repeated"),
        (F.sum("n_instants") - n_kept).alias("n_off_grid"),
        n_kept.alias("n_kept"),
        grid_hours.alias("grid_hours"),
        (grid_hours - n_kept).alias("n_missing"),
    )


def find_gaps(readings: DataFrame) -> DataFrame:
    """Return the spans of consecutive grid timestamps at which a station has no reading."""
    join_keys = ["ts", "station"]
    present = readings.select(*join_keys).distinct().hint("merge")
    missing = (
        explode_spans_to_hours(spans(readings))
        .select(*join_keys)
        .join(present, join_keys, "left_anti")
    )
    # Gaps and islands: hour index minus the running count of missing hours is constant per outage.
    numbered = Ordered.by_hour(missing, STATION).scan(
        {"n_before": sum_before(F.lit(1))}
    )
    outage_id = period_index("ts", HOUR) - F.col("n_before")
    return spans(numbered.withColumn("outage", outage_id), ["station", "outage"]).drop(
        "outage"
    )


def repartition_by_block(hourly: DataFrame) -> DataFrame:
    """Repartition hourly series by station and time block.

    Resampling spreads a station's rows over all partitions, which makes map-side aggregation
    ineffective for large per-station aggregates.
    """
    return hourly.repartition("station", hour_block())


def build_overlapping_blocks(
    series: DataFrame, keys: Sequence[str], hours: int
) -> Ordered:
    """Split an hourly series into blocks, each prefixed with a copy of the previous ``hours`` rows.

    Any two rows that are ``hours`` apart then share exactly one block.
    """
    replicated = series.withColumn(OVERLAP_BLOCK, _explode_block_ids(hours))
    return Ordered(replicated, keys, ["ts"], OVERLAP_BLOCK)


def with_lag_columns(
    series: DataFrame,
    column: str,
    lags: Mapping[str, int],
    keys: Sequence[str] = STATION,
) -> DataFrame:
    """Add a lag of ``column`` for each name and hour offset in ``lags``; null in the first rows."""
    max_lag = max(lags.values())
    block_window = Window.partitionBy(*keys, OVERLAP_BLOCK).orderBy("ts")
    lag_cols = {
        name: F.lag(column, hours).over(block_window) for name, hours in lags.items()
    }
    shifted = build_overlapping_blocks(series, keys, max_lag).rows.withColumns(lag_cols)
    return shifted.filter(F.col(OVERLAP_BLOCK) == _block_id_at(0, max_lag)).drop(
        OVERLAP_BLOCK
    )


def with_lead_column(
    series: DataFrame, column: str, output_col: str, hours: int
) -> DataFrame:
    """Add the lead of ``column`` by ``hours`` as ``output_col``; null in a station's last rows."""
    lead_value = F.lead(column, hours).over(
        Window.partitionBy(*STATION, OVERLAP_BLOCK).orderBy("ts")
    )
    shifted = build_overlapping_blocks(series, STATION, hours).rows.withColumn(
        output_col, lead_value
    )
    return shifted.filter(F.col(OVERLAP_BLOCK) == _block_id_at(hours, hours)).drop(
        OVERLAP_BLOCK
    )


def _split_spans_by_block(spans_df: DataFrame, overlap: int, block: str) -> DataFrame:
    """Return one row per span and intersecting block, covering hours ``first_no`` to ``last_no``."""
    block_hours = max(BLOCK_HOURS, overlap)
    last_hour_no = F.col("n_hours") - 1
    offset_in_block = F.pmod(period_index("first_ts", HOUR), F.lit(block_hours))
    block_start = F.col("border")
    block_cols = {
        block: period_index(add_hours("first_ts", block_start), block_hours * HOUR),
        "first_no": F.greatest(block_start - overlap, F.lit(0)),
        "last_no": F.least(block_start + block_hours - 1, last_hour_no),
    }
    block_starts = F.explode(
        F.sequence(-offset_in_block, last_hour_no + overlap, F.lit(block_hours))
    )
    return (
        spans_df.withColumn("border", block_starts)
        .withColumns(block_cols)
        .drop("border")
    )


def _explode_block_ids(overlap: int) -> Column:
    return F.explode(
        F.sequence(_block_id_at(0, overlap), _block_id_at(overlap, overlap))
    )


def _block_id_at(hours_ahead: int, overlap: int) -> Column:
    return period_index(add_hours("ts", hours_ahead), max(BLOCK_HOURS, overlap) * HOUR)


def _count_grid_hours(first_ts: Column, last_ts: Column) -> Column:
    return F.floor(seconds_between(first_ts, last_ts) / HOUR) + 1


def _hours_since_start(ts: Column) -> Column:
    return (F.unix_micros(ts) - F.unix_micros("first_ts")) / (HOUR * 10**6)
