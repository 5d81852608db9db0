"""Input tables, each stored as a ``<name>.parquet`` file or folder in a shared data directory."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mizzle.functions.forecasts import COEFFICIENTS
from mizzle.operators.columns import require_columns
from mizzle.schema import FEATURES, MEASUREMENT_COLUMNS


def _double_columns_ddl(names: Sequence[str]) -> str:
    return ", ".join(f"{name} double" for name in names)


TABLE_SCHEMAS = {
    "observations": (
        f"s_no bigint, obs_time string, station string, {_double_columns_ddl(MEASUREMENT_COLUMNS)},"
        " weather_conditions string"
    ),
    "bucket_files": (
        "file_id bigint, station string, bucket_name string, file_name string,"
        " modified_at timestamp, file_text string"
    ),
    "station_messages": "message_id bigint, received_at timestamp, payload string",
    "prepared_rows": (
        f"row_id bigint, station string, split_name string, ts timestamp, {_double_columns_ddl(FEATURES)},"
        " weather string, target_rain int"
    ),
    "run_outputs": (
        "run_id bigint, split_name string, ts timestamp, actual int, predicted int,"
        " probability double"
    ),
    "experiment_runs": (
        "run_id bigint, experiment string, station string, started_at timestamp,"
        " run_status string, model_class string,"
        " run_tags array<struct<tag_key string, tag_value string>>,"
        " run_params array<struct<param_key string, param_value string>>,"
        " run_metrics array<struct<metric_key string, metric_value double>>"
    ),
    "saved_models": f"run_id bigint, station string, {_double_columns_ddl(COEFFICIENTS)}",
    "registry_events": (
        "event_id bigint, happened_at timestamp, model_name string, event_kind string,"
        " model_version int, run_id bigint, stage string, tag_key string, note string"
    ),
    "outlier_flags": "station string, feature string, ts timestamp",
    "subscribers": "subscriber_id bigint, station string, phone string",
}


def get_table_schema(name: str) -> StructType:
    """Return the expected schema of an input table."""
    return StructType.fromDDL(TABLE_SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, raising on missing columns and dropping extra ones."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    expected_columns = get_table_schema(name).names
    require_columns(df, expected_columns, f"table {name}")
    return df.select(*expected_columns)


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from records, e.g. fitted coefficients. Missing fields are null."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema, for jobs with no input."""
    return create_literal_df(spark, [], schema)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``file_path`` of each input file of a DataFrame, including empty files."""
    paths = pa.array(df.inputFiles(), pa.string())
    files = df.sparkSession.createDataFrame(pa.table({"file_path": paths}))
    # ``inputFiles()`` returns ``file:///`` URIs, whereas ``_metadata.file_path`` uses ``file:/``.
    return files.withColumn(
        "file_path", F.regexp_replace("file_path", r"\A(\w+):///", "$1:/")
    )
