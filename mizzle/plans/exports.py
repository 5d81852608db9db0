"""Jobs that export the raw archive as development and production datasets or JSON requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mizzle.functions.times import timestamp_literal
from mizzle.operators.columns import normalize_nulls
from mizzle.operators.filling import forward_fill
from mizzle.operators.grid import STATION, lay_on_grid
from mizzle.operators.ordered import Ordered, with_global_row_number, sum_before
from mizzle.operators.readings import (
    filter_valid_timestamps,
    get_invalid_timestamp_rows,
)
from mizzle.operators.statistics import build_imputation_report
from mizzle.schema import MEASUREMENT_COLUMNS, READING_VALUE_COLUMNS, SOURCE_FIELDS
from mizzle.session import run_concurrently
from mizzle.sources.csv_datasets import to_source_fields, write_csv
from mizzle.sources.folders import Folder, materialize, resolve_output_folder
from mizzle.sources.stores import VersionedTable, write_versioned_table
from mizzle.sources.tables import read_table

DEVELOPMENT_START = "2006-01-01 00:00:00"
PRODUCTION_START = "2011-01-01 00:00:00"


def archive_period_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    development_start: str = DEVELOPMENT_START,
    production_start: str = PRODUCTION_START,
) -> DataFrame:
    """Sort the raw archive by UTC timestamp and split it into development and production datasets.

    Keeps every row with a valid timestamp from ``development_start`` onward, including duplicates,
    and numbers the rows within each period. Writes ``periods`` as CSV files that are chronological
    when sorted by name, and rows with invalid timestamps to ``quarantine``.
    """
    observations = read_table(spark, data_dir, "observations")
    output = resolve_output_folder(spark, output_dir)
    write_versioned_table(
        get_invalid_timestamp_rows(observations), output / "quarantine"
    )

    readings = _assign_periods(
        filter_valid_timestamps(observations), development_start, production_start
    )
    # Break ties by input position so that heavily duplicated rows do not skew one partition.
    with_position = readings.withColumn("place", F.monotonically_increasing_id())
    ordered = with_global_row_number(with_position, ["ts", "s_no", "place"], "row_no")
    is_production = F.col("period_name") == "production"
    row_offset = F.when(
        is_production, ordered.filter(~is_production).count()
    ).otherwise(0)
    numbered = ordered.withColumn("row_no", F.col("row_no") - row_offset)

    _write_periods(numbered.sortWithinPartitions("period_name", "row_no"), output)
    return numbered.select(
        "period_name", "row_no", "s_no", "ts", "station", *READING_VALUE_COLUMNS
    )


def archive_gapless_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    development_start: str = DEVELOPMENT_START,
    production_start: str = PRODUCTION_START,
) -> DataFrame:
    """Export both periods with all raw columns, resampled hourly and forward-filled.

    Intended for consumers that cannot handle nulls. Values are carried forward unchanged, including
    zeros and unexpected labels. Writes ``periods`` as CSV, plus the ``missing_hours`` and ``nulls``
    reports.
    """
    output = resolve_output_folder(spark, output_dir)
    columns = ["s_no", *READING_VALUE_COLUMNS]
    readings = filter_valid_timestamps(read_table(spark, data_dir, "observations"))
    hourly = materialize(
        lay_on_grid(readings, columns).select("station", "ts", *columns)
    )
    filled_series = forward_fill(
        Ordered.by_hour(hourly, STATION), columns, keep_zeros=True
    )
    filled = materialize(
        _assign_periods(filled_series, development_start, production_start)
    )

    unfilled = _assign_periods(hourly, development_start, production_start)
    n_missing = F.count_if(F.col("s_no").isNull()).alias("n_missing")
    missing_counts = unfilled.groupBy("station", "period_name").agg(n_missing)
    run_concurrently(
        spark,
        lambda: _write_periods(filled, output),
        lambda: write_versioned_table(missing_counts, output / "missing_hours"),
        lambda: write_versioned_table(
            build_imputation_report(unfilled, filled, columns), output / "nulls"
        ),
    )
    return filled.select("station", "ts", "period_name", *columns)


def export_request_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_rows: int | None = None,
) -> DataFrame:
    """Export each archived reading as the JSON payload its station would have posted.

    Writes ``requests`` as JSON Lines for replay or text search. For a short replay, ``first_rows``
    limits the output to that many readings per station, taken in load order.
    """
    observations = normalize_nulls(
        read_table(spark, data_dir, "observations"), MEASUREMENT_COLUMNS
    )
    if first_rows is not None:
        in_load_order = Ordered.by_serial(
            materialize(observations.distinct()), STATION, "s_no"
        )
        numbered = in_load_order.scan({"n_before": sum_before(F.lit(1))})
        observations = numbered.filter(F.col("n_before") < first_rows)
    requests = observations.fillna("").select(
        "s_no", "station", _json_payload().alias("payload")
    )
    with VersionedTable(
        resolve_output_folder(spark, output_dir) / "requests"
    ).replacing() as staging:
        requests.select("payload").write.mode("append").text(staging.path)
    return requests


def _json_payload() -> Column:
    fields = [F.col(name).alias(field) for field, name in SOURCE_FIELDS.items()]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def _assign_periods(
    readings: DataFrame, development_start: str, production_start: str
) -> DataFrame:
    ts = F.col("ts")
    period = F.when(ts < timestamp_literal(production_start), "development").otherwise(
        "production"
    )
    in_range = readings.filter(ts >= timestamp_literal(development_start))
    return in_range.withColumn("period_name", period)


def _write_periods(readings: DataFrame, output: Folder) -> None:
    with VersionedTable(output / "periods").replacing() as staging:
        write_csv(
            to_source_fields(readings, "period_name"),
            staging,
            partition_by=["period_name"],
        )
