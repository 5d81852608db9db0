"""Jobs that build, append to and export the labelled training set."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mizzle.operators.columns import normalize_nulls
from mizzle.operators.grid import resample_hourly, lay_on_grid
from mizzle.operators.key_sets import KeySet
from mizzle.operators.readings import to_series_columns, filter_valid_timestamps
from mizzle.operators.splits import SplitConfig, label_and_split, label_observations
from mizzle.schema import (
    FEATURES,
    HORIZON_HOURS,
    SERIES_VALUE_COLUMNS,
    TRAIN_FRACTION,
    VAL_FRACTION,
)
from mizzle.sources.deliveries import CHUNK_STATE, BucketSource
from mizzle.sources.folders import Folder, materialize, resolve_output_folder
from mizzle.sources.split_sets import (
    read_split_set,
    read_station_split_sets,
    write_split_set,
)
from mizzle.sources.station_files import cast_record_fields
from mizzle.sources.stores import AppendOnlyTable, VersionedTable, write_versioned_table
from mizzle.sources.tables import read_table

TRAINING_SET_COLUMNS = (
    "row_id",
    "file_id",
    "station",
    "split_name",
    "ts",
    *SERIES_VALUE_COLUMNS,
    "target_rain",
)

_FILES = "files"


def prepare_split_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    horizon_hours: int = HORIZON_HOURS,
    train_share: float = TRAIN_FRACTION,
    val_share: float = VAL_FRACTION,
) -> DataFrame:
    """Label each station hour with rain at the forecast horizon, and split each series by time.

    A chronological split avoids the leakage of a random split, where test hours fall between
    training hours. Writes ``prepared``, partitioned by split.
    """
    split_config = SplitConfig(horizon_hours, train_share, val_share)
    labelled = label_and_split(
        resample_hourly(read_table(spark, data_dir, "observations")), split_config
    )
    prepared = labelled.select(
        "station", "ts", "split_name", *SERIES_VALUE_COLUMNS, "target_rain"
    )
    return write_versioned_table(
        prepared, resolve_output_folder(spark, output_dir) / "prepared", ["split_name"]
    )


def rain_rate_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of labelled hours with a positive rain target, per station and split.

    Large differences in class balance between splits mean that test scores may be misleading.
    """
    observations = read_table(spark, data_dir, "observations")
    n_labelled = F.count("target_rain")
    n_rain = F.count_if(F.col("target_rain") == 1)
    return (
        label_observations(observations, columns=[])
        .groupBy("station", "split_name")
        .agg(
            F.count("*").alias("n_rows"),
            n_labelled.alias("n_labelled"),
            n_rain.alias("n_rain"),
            F.try_divide(n_rain, n_labelled).alias("rain_rate"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def append_files_to_splits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: BucketSource = BucketSource(),
    split_sets_dir: str | None = None,
) -> DataFrame:
    """Ingest, label and split each new ``prod`` file separately, and append it to the training set.

    ``training_set`` is partitioned by split and initialised from the prepared rows, or from the
    stations' CSV split sets in ``split_sets_dir``. Already ingested files are skipped. A streamed day
    with late-arriving readings is appended again, and its superseded rows are excluded from the result.
    """
    table = AppendOnlyTable(
        resolve_output_folder(spark, output_dir) / "training_set", ["split_name"]
    )
    null_id = F.lit(None).cast("bigint")
    if not table.parts():
        if split_sets_dir:
            initial_rows = read_station_split_sets(Folder(spark, split_sets_dir))
        else:
            initial_rows = read_table(spark, data_dir, "prepared_rows")
        table.append(
            normalize_nulls(initial_rows, FEATURES)
            .withColumn("file_id", null_id)
            .select(*TRAINING_SET_COLUMNS)
        )

    ingested_files = table.read_attached(_FILES)
    delivery = source.open(spark, data_dir, "prod", known=ingested_files)
    series_keys = ["file_id", "station"]
    readings = to_series_columns(
        filter_valid_timestamps(cast_record_fields(delivery.records()))
    )
    readings = materialize(
        readings.select(*series_keys, "row_no", "ts", *SERIES_VALUE_COLUMNS)
    )
    hourly = lay_on_grid(readings, SERIES_VALUE_COLUMNS, series_keys, order="row_no")
    new_rows = label_and_split(hourly, keys=series_keys).withColumn("row_id", null_id)
    new_files = delivery.files.select("file_id", "station", *CHUNK_STATE)
    table.append(new_rows.select(*TRAINING_SET_COLUMNS), attached={_FILES: new_files})

    current_rows = table.read()
    if source.chunks_dir:
        daily_chunks = table.read_attached(_FILES).dropna(subset="chunk")
        latest_batch = F.max("last_batch").over(Window.partitionBy("station", "chunk"))
        superseded = daily_chunks.withColumn("newest", latest_batch).filter(
            F.col("last_batch") < F.col("newest")
        )
        current_rows = (
            KeySet(materialize(superseded), "file_id")
            .outside(current_rows)
            .select(*TRAINING_SET_COLUMNS)
        )
    # An empty-string partition value is read back as null, so restore it.
    return current_rows.fillna({"split_name": ""})


def split_set_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    separator: str = ",",
) -> DataFrame:
    """Export the training set as CSV for external tools, then read it back and return it.

    ``split_set`` stores each split's features and labels as separate datasets.
    """
    split_set = VersionedTable(resolve_output_folder(spark, output_dir) / "split_set")
    with split_set.replacing() as staging_folder:
        write_split_set(
            read_table(spark, data_dir, "prepared_rows"), staging_folder, separator
        )
    return read_split_set(split_set.location(), separator)
