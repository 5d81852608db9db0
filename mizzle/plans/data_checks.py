"""Jobs that run data quality checks on readings, files and training rows before model training."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizzle.functions.values import sensor_sentinel_to_null
from mizzle.operators import data_checks
from mizzle.operators.columns import normalize_nulls
from mizzle.operators.grid import STATION, resample_hourly_in_blocks, resample_hourly
from mizzle.operators.neighbours import isolation, find_nearest_neighbours
from mizzle.operators.scaling import fit_scaler, scale_per_station
from mizzle.schema import FEATURES, SCALED_FEATURES, SOURCE_FIELDS
from mizzle.sources.deliveries import BucketSource
from mizzle.sources.folders import Folder, materialize, resolve_output_folder
from mizzle.sources.stores import write_versioned_table
from mizzle.sources.tables import read_table

log = logging.getLogger(__name__)


def data_integrity_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the integrity checks on each station's hourly series and report whether it passes.

    The checks cover constant columns, duplicate rows, mixed null representations, label spelling
    variants, symbol-only labels and highly correlated features. Writes ``integrity``; failed
    checks only log a warning.
    """
    hourly = resample_hourly_in_blocks(read_table(spark, data_dir, "observations")).rows
    return write_integrity_report(hourly, resolve_output_folder(spark, output_dir))


def write_integrity_report(hourly: DataFrame, output: Folder) -> DataFrame:
    """Write the integrity report for the hourly series and log a warning if any station fails."""
    report = write_versioned_table(
        data_checks.build_integrity_report(hourly), output / "integrity"
    )
    failures = report.filter(F.col("outcome") == "failed").groupBy("check_name").count()
    for check_name, n_stations in failures.collect():
        log.warning("%s stations fail the integrity check %s", n_stations, check_name)
    return report


def check_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weather labels with multiple spellings, and the most frequent spelling of each."""
    observations = read_table(spark, data_dir, "observations")
    return data_checks.find_spelling_variants(observations, "weather_conditions")


def check_unusable_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each station's weather labels that map to neither rain nor no rain, with the reason.

    An invalid label yields a null target for its hour and for any gap immediately after it.
    """
    return data_checks.find_invalid_labels(read_table(spark, data_dir, "observations"))


def check_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's hourly rows with identical values, which can indicate a stuck logger."""
    return data_checks.find_duplicate_rows(
        resample_hourly(read_table(spark, data_dir, "observations"))
    )


def check_mixed_types(
    spark: SparkSession, data_dir: str, *, source: BucketSource = BucketSource()
) -> DataFrame:
    """Find raw CSV columns that mix numbers and text, before casting turns the text into nulls."""
    records = source.open(spark, data_dir, "dev", "prod").records()
    fields = records.select("station", "fields.*")
    return data_checks.detect_mixed_types(fields, STATION, list(SOURCE_FIELDS))


def check_string_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings whose length is an outlier for their column."""
    observations = read_table(spark, data_dir, "observations")
    return data_checks.find_length_outliers(
        observations, ["obs_time", "station", "weather_conditions"]
    )


def check_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values in each station's hourly series that fall outside the IQR fences."""
    hourly = resample_hourly_in_blocks(
        read_table(spark, data_dir, "observations"), FEATURES
    )
    return data_checks.find_iqr_outliers(hourly)


def check_outlier_samples(
    spark: SparkSession,
    data_dir: str,
    *,
    neighbours: int = 10,
    max_isolation: float = 2.0
) -> DataFrame:
    """Compute a multivariate outlier score for each hourly row within its station.

    This detects rows whose values are plausible individually but not in combination. Distances
    use the six features standardised per station, with missing values imputed to the station
    mean. ``isolation`` is the ratio of a row's mean distance to its exact nearest neighbours to
    the same measure for those neighbours. Sentinel zeros from failed sensors are treated as
    missing. Rows with all features missing are returned with a null score.
    """
    hourly = resample_hourly_in_blocks(
        read_table(spark, data_dir, "observations"), FEATURES
    ).rows
    point_id = F.unix_seconds("ts").alias("point_id")
    hourly = materialize(hourly.select("station", "ts", *FEATURES, point_id))
    masked = hourly.withColumns(
        {name: sensor_sentinel_to_null(name, F.col(name)) for name in FEATURES}
    )
    scorable = masked.dropna("all", subset=list(FEATURES))
    scaled = scale_per_station(scorable, fit_scaler(scorable, STATION), "ts")
    feature_vector = F.array(
        *[F.coalesce(name, F.lit(0.0)) for name in SCALED_FEATURES]
    ).alias("point")
    points = scaled.select("station", "point_id", feature_vector)

    scores = isolation(find_nearest_neighbours(points, len(FEATURES), neighbours))
    is_outlier = (
        (F.col("isolation") > max_isolation).eqNullSafe(True).alias("is_outlier")
    )
    scored = hourly.join(scores, ["station", "point_id"], "left")
    return scored.select(
        "station", "ts", *FEATURES, "mean_distance", "isolation", is_outlier
    )


def check_conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find training rows within a station that have identical features but different targets."""
    return data_checks.find_conflicting_labels(_read_prepared_rows(spark, data_dir))


def check_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation with the target per split to detect target leakage."""
    return data_checks.compute_label_correlation(_read_prepared_rows(spark, data_dir))


def _read_prepared_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_nulls(read_table(spark, data_dir, "prepared_rows"), FEATURES)
