"""Feature engineering jobs that build model inputs from the stored training set."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mizzle.functions.times import calendar_fields
from mizzle.learning.examples import fill_predictors
from mizzle.learning.inputs import ModelInputs, Predictors
from mizzle.operators.encoding import OneHot
from mizzle.operators.filling import forward_fill, impute, partition_by_split
from mizzle.operators.grid import STATION
from mizzle.operators.ordered import get_top_n_per_group
from mizzle.operators.scaling import Scaling, fit_scaler
from mizzle.operators.splits import filter_splits
from mizzle.schema import FEATURES, SCALED_FEATURES, SEED, SERIES_VALUE_COLUMNS
from mizzle.sources.folders import materialize, resolve_output_folder
from mizzle.sources.stores import write_versioned_table, write_versioned_json
from mizzle.sources.tables import read_table


def load_imputed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored training set and forward-fill its features within each station and split."""
    prepared = read_table(spark, data_dir, "prepared_rows").drop("weather")
    return forward_fill(partition_by_split(prepared), FEATURES)


def engineer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute nulls and failed-sensor zeros within each split, then standardise the features.

    The scaler is fitted on the training split and written to ``scaling``. Rows that still have a
    null feature are written to ``incomplete``.
    """
    output = resolve_output_folder(spark, output_dir)
    imputed = materialize(load_imputed_rows(spark, data_dir))
    scaler = Scaling.fit(filter_splits(imputed, "train"))
    write_versioned_json(asdict(scaler), output / "scaling", "scaling.json")
    scaled = imputed.withColumns(
        dict(zip(SCALED_FEATURES, map(scaler.scaled, FEATURES)))
    )
    inputs = scaled.select(
        "row_id", "station", "split_name", "ts", *SCALED_FEATURES, "target_rain"
    )
    has_null = F.greatest(*[F.col(name).isNull() for name in SCALED_FEATURES])
    write_versioned_table(inputs.filter(has_null), output / "incomplete")
    return inputs


def scaler_fit_per_station(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a scaler per station on its imputed training split. Writes ``station_scaling``."""
    scaler_params = fit_scaler(
        filter_splits(load_imputed_rows(spark, data_dir), "train"), STATION
    )
    return write_versioned_table(
        scaler_params, resolve_output_folder(spark, output_dir) / "station_scaling"
    )


def one_hot_calendar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add calendar fields, and one-hot encode the month and the current weather.

    Categories are learned from the training split and written to ``categories`` by feature name.
    """
    calendar = calendar_fields("ts")
    imputed = impute(
        partition_by_split(read_table(spark, data_dir, "prepared_rows")), features=()
    )
    df = materialize(
        imputed.select("row_id", "split_name", "ts", "is_rain")
    ).withColumns(calendar)
    encoder = OneHot.fit(filter_splits(df, "train"), ["ts_month", "is_rain"])
    folder = resolve_output_folder(spark, output_dir) / "categories"
    write_versioned_json(encoder.describe(), folder, "categories.json")
    return df.select(
        "row_id",
        *calendar,
        "is_rain",
        encoder.vector("ts_month").alias("month_vector"),
        encoder.vector("is_rain").alias("rain_vector"),
    )


def model_input_table(
    spark: SparkSession,
    data_dir: str,
    *,
    predictors: Predictors = Predictors(categorical=("is_rain", "ts_month")),
) -> DataFrame:
    """Return the exact classifier inputs for every prepared row, given the chosen predictors.

    ``cat__`` columns encode the training split's categories, and ``num__`` columns are scaled.
    """
    passthrough_columns = ["row_id", "split_name", "target_rain"]
    splits = partition_by_split(read_table(spark, data_dir, "prepared_rows"))
    imputed = fill_predictors(splits, predictors, passthrough_columns)
    preprocessor = ModelInputs.fit(filter_splits(imputed, "train"), predictors)
    return preprocessor.apply(imputed).select(*passthrough_columns, *preprocessor.names)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights for each station's training split."""
    training = filter_splits(read_table(spark, data_dir, "prepared_rows"), "train")
    labelled = training.filter(F.col("target_rain").isin(0, 1))
    counts = labelled.groupBy("station", "target_rain").agg(
        F.count("*").alias("n_rows")
    )
    mean_class_size = F.avg("n_rows").over(Window.partitionBy("station"))
    return counts.withColumn("weight", mean_class_size / F.col("n_rows"))


def sample_input_example(
    spark: SparkSession, data_dir: str, *, n_rows: int = 3, seed: int = SEED
) -> DataFrame:
    """Sample training rows from each station to store with a model as its input example.

    Sampling uses a seeded hash of ``row_id``, so the result does not depend on input partitioning.
    """
    training = filter_splits(read_table(spark, data_dir, "prepared_rows"), "train")
    row_hash = F.xxhash64("row_id", F.lit(seed))
    sampled = get_top_n_per_group(
        training, STATION, [row_hash, "row_id"], n_rows, "sample_no"
    )
    return sampled.select("station", "sample_no", "row_id", "ts", *SERIES_VALUE_COLUMNS)
