"""Jobs that detect and impute missing values in the hourly series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizzle.functions.labels import encode_label_state, rain_code
from mizzle.operators.filling import (
    nullify_flagged_outliers,
    backfill_first_rows,
    impute_coded,
    interpolate,
)
from mizzle.operators.grid import (
    STATION,
    resample_hourly_in_blocks,
    get_hourly_rows_at,
    resample_hourly,
    with_lag_columns,
)
from mizzle.operators.ordered import Ordered
from mizzle.operators.statistics import build_imputation_report
from mizzle.schema import (
    FEATURES,
    HORIZON_HOURS,
    SERIES_VALUE_COLUMNS,
    ZERO_AS_MISSING_COLUMNS,
)
from mizzle.sources.folders import materialize, resolve_output_folder
from mizzle.sources.stores import write_versioned_table
from mizzle.sources.tables import read_table


def impute_hourly_series(
    spark: SparkSession, data_dir: str, *, head_rows: int = 1
) -> DataFrame:
    """Forward-fill each station's hourly series and encode its weather label.

    There is no look-ahead, so the series is safe for scoring. The exception is each station's
    first ``head_rows`` rows, where missing features are backfilled from the next available value.
    """
    label_state = encode_label_state(F.col("weather")).alias("is_rain")
    hourly = resample_hourly_in_blocks(
        read_table(spark, data_dir, "observations"), [*FEATURES, label_state]
    )
    if head_rows > 1:
        hourly = Ordered.by_hour(
            materialize(backfill_first_rows(hourly, FEATURES, head_rows)), STATION
        )
    return impute_coded(hourly).select("station", "ts", *FEATURES, "is_rain")


def clean_by_interpolation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the analysis dataset by nulling flagged outliers and interpolating missing values.

    Only humidity and pressure flags are considered reliable. Interpolation uses future values, so
    do not train on this dataset. ``weather_code`` is 0 for rain and 1 for dry weather, and
    ``earlier_code`` is that code lagged by four hours. Writes ``clean`` and the ``nulls`` report.
    """
    output = resolve_output_folder(spark, output_dir)
    hourly = resample_hourly(read_table(spark, data_dir, "observations"))
    flags = read_table(spark, data_dir, "outlier_flags")
    weather_code = (1 - rain_code(F.col("weather"))).alias("weather_code")
    masked = nullify_flagged_outliers(hourly, flags, ZERO_AS_MISSING_COLUMNS)
    unimputed = materialize(masked.select("station", "ts", *FEATURES, weather_code))

    interpolated = interpolate(
        Ordered.by_hour(unimputed, STATION), FEATURES, nearest=["weather_code"]
    )
    lagged = with_lag_columns(
        interpolated, "weather_code", {"earlier_code": HORIZON_HOURS}
    )
    cleaned = write_versioned_table(
        lagged.select(*unimputed.columns, "earlier_code"), output / "clean"
    )
    write_versioned_table(
        build_imputation_report(unimputed, cleaned, [*FEATURES, "weather_code"]),
        output / "nulls",
    )
    return cleaned


def flagged_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly rows that match an outlier flag, with flagged values set to null."""
    flags = read_table(spark, data_dir, "outlier_flags")
    hourly = get_hourly_rows_at(read_table(spark, data_dir, "observations"), flags)
    flagged_rows = nullify_flagged_outliers(hourly, flags, FEATURES, "inner")
    flagged_features = F.array_join("flagged", ",").alias("flagged_features")
    return flagged_rows.select(
        "station", "ts", *SERIES_VALUE_COLUMNS, flagged_features, "n_blanked"
    )


def incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly rows with at least one missing value."""
    hourly = resample_hourly(read_table(spark, data_dir, "observations"))
    null_checks = {name: F.col(name).isNull() for name in SERIES_VALUE_COLUMNS}
    null_columns = F.concat_ws(
        ",", *[F.when(is_null, name) for name, is_null in null_checks.items()]
    )
    n_null = sum(is_null.cast("int") for is_null in null_checks.values())
    return hourly.filter(n_null > 0).select(
        "station",
        "ts",
        null_columns.alias("null_columns"),
        n_null.alias("n_null"),
        (n_null == len(SERIES_VALUE_COLUMNS)).alias("all_null"),
    )
