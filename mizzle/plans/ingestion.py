"""Jobs that resample the raw archive into hourly series and report on its data quality."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mizzle.functions.times import timestamp_literal, seconds_between
from mizzle.operators import grid
from mizzle.operators.ordered import Ordered, max_before, previous, get_top_n_per_group
from mizzle.operators.readings import (
    keep_last,
    filter_valid_timestamps,
    get_invalid_timestamp_rows,
    with_parsed_timestamp,
)
from mizzle.schema import READING_VALUE_COLUMNS, SERIES_VALUE_COLUMNS
from mizzle.session import run_concurrently
from mizzle.sources.folders import Folder, materialize, resolve_output_folder
from mizzle.sources.station_files import read_raw_observations
from mizzle.sources.stores import write_versioned_table
from mizzle.sources.tables import read_table

log = logging.getLogger(__name__)

HOURLY_COLUMNS = ("station", "ts", *SERIES_VALUE_COLUMNS)


def ingest_hourly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    from_csv: bool = False,
) -> DataFrame:
    """Resample the raw archive into a regular hourly UTC series per station.

    Readings are deduplicated by station and timestamp, keeping the last loaded. Missing hours get
    null values and off-grid readings are dropped, so downstream steps can use row offsets as hours.

    With ``from_csv``, ``data_dir`` is a folder of raw CSV files instead of the input tables. Writes
    ``hourly``, invalid rows to ``quarantine``, and per-station statistics to ``coverage``.
    """
    if from_csv:
        raw = materialize(read_raw_observations(Folder(spark, data_dir)))
    else:
        raw = read_table(spark, data_dir, "observations")
    output = resolve_output_folder(spark, output_dir)

    has_key = F.col("s_no").isNotNull() & F.col("station").isNotNull()
    observations = raw.filter(has_key)
    invalid_ts_rows = get_invalid_timestamp_rows(observations).withColumn(
        "reason", F.lit("unreadable_time")
    )
    missing_key_rows = raw.filter(~has_key).withColumn("reason", F.lit("missing_key"))
    coverage, _ = run_concurrently(
        spark,
        lambda: write_versioned_table(grid.coverage(observations), output / "coverage"),
        lambda: write_versioned_table(
            invalid_ts_rows.unionByName(missing_key_rows), output / "quarantine"
        ),
    )
    totals = coverage.agg(
        F.sum("n_unreadable"), F.sum("n_off_grid"), F.sum("n_missing")
    ).first()
    log.info("%s unreadable times, %s readings off the grid, %s hours missing", *totals)

    spans = coverage.select("station", "first_ts", F.col("grid_hours").alias("n_hours"))
    hourly = grid.resample_hourly(observations, within=spans)
    return write_versioned_table(hourly.select(*HOURLY_COLUMNS), output / "hourly")


def time_slice(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str | None = "2006-07-15 02:00:00",
    end: str | None = "2006-08-14 18:00:00",
) -> DataFrame:
    """Return every station's hourly series from ``start`` to ``end``, inclusive.

    An empty bound leaves that side unbounded. Grids are derived from the full series, but only the
    readings and hours inside the range are shuffled.
    """
    observations = read_table(spark, data_dir, "observations")
    bounds = [timestamp_literal(bound) if bound else None for bound in (start, end)]
    return grid.get_hourly_slice(observations, *bounds).select(*HOURLY_COLUMNS)


def dedupe_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the last loaded reading per station and timestamp, and flag conflicting duplicates."""
    readings = filter_valid_timestamps(read_table(spark, data_dir, "observations"))
    values = F.struct(*READING_VALUE_COLUMNS)
    columns = ["s_no", *READING_VALUE_COLUMNS]
    latest = keep_last(
        readings,
        ["ts", "station"],
        "s_no",
        columns,
        n_rows=F.count("*"),
        conflicting=F.min(values) < F.max(values),
    )
    return latest.select("station", "ts", *columns, "n_rows", "conflicting")


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's retained, invalid, duplicate and off-grid rows, and its missing hours."""
    return grid.coverage(read_table(spark, data_dir, "observations"))


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each station's missing hours with the start and duration of the enclosing outage."""
    readings = filter_valid_timestamps(read_table(spark, data_dir, "observations"))
    return grid.explode_spans_to_hours(grid.find_gaps(readings)).select(
        "station",
        "ts",
        F.col("first_ts").alias("outage_start"),
        F.col("n_hours").alias("outage_hours"),
    )


def reading_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap in seconds between each station's consecutive distinct timestamps."""
    readings = filter_valid_timestamps(read_table(spark, data_dir, "observations"))
    timestamps = readings.groupBy("station", "ts").agg(F.max("s_no").alias("s_no"))
    lag_columns = {
        "previous_ts": previous(F.col("ts")),
        "previous_s_no": previous(F.col("s_no")),
    }
    lagged = Ordered.by_second(timestamps, grid.STATION).scan(lag_columns)
    gap = seconds_between("previous_ts", "ts").alias("gap_seconds")
    return lagged.select("station", "ts", "s_no", *lag_columns, gap)


def arrival_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each station's readings were loaded in time order, and report late arrivals.

    Lateness is how far a reading's timestamp lags the maximum timestamp loaded before it.
    """
    observations = with_parsed_timestamp(read_table(spark, data_dir, "observations"))
    arrivals = observations.select("station", "s_no", "ts").distinct()
    in_load_order = Ordered.by_range(arrivals, grid.STATION, ["s_no"])
    lateness = seconds_between("ts", "newest_ts")
    n_invalid = F.count_if(F.col("ts").isNull())
    n_late = F.count_if(lateness > 0)
    return (
        in_load_order.scan({"newest_ts": max_before(F.col("ts"))})
        .groupBy("station")
        .agg(
            F.count("*").alias("n_rows"),
            n_invalid.alias("n_unreadable"),
            n_late.alias("n_late"),
            F.greatest(F.max(lateness), F.lit(0)).alias("max_late_seconds"),
            (n_late + n_invalid == 0).alias("is_ordered"),
        )
    )


def head_and_tail(spark: SparkSession, data_dir: str, *, n_rows: int = 5) -> DataFrame:
    """Return each station's earliest and latest ``n_rows`` raw readings, ranked from each end."""
    readings = filter_valid_timestamps(read_table(spark, data_dir, "observations"))
    with_partition_id = readings.withColumn("share", F.spark_partition_id())

    def select_series_end(name: str, ascending: bool) -> DataFrame:
        order = list(map(F.asc if ascending else F.desc, ["ts", "s_no"]))
        # Take the top N within each input partition first, so deduplication runs on few rows.
        local_rank = F.dense_rank().over(
            Window.partitionBy("station", "share").orderBy(*order)
        )
        local_top_n = with_partition_id.withColumn("place", local_rank).filter(
            F.col("place") <= n_rows
        )
        candidates = local_top_n.drop("share", "place").distinct()
        ranked = get_top_n_per_group(candidates, grid.STATION, order, n_rows, "row_no")
        end_label = F.lit(name).alias("series_end")
        return ranked.select(
            "station", end_label, "row_no", "s_no", "ts", *READING_VALUE_COLUMNS
        )

    return select_series_end("head", True).unionByName(select_series_end("tail", False))
