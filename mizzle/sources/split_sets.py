"""Read and write training data as six CSV datasets: features (``_x``) and labels (``_y``) per split."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mizzle.functions.text import decode_uri_segment
from mizzle.functions.times import parse_instant
from mizzle.operators.columns import union_by_name, normalize_nulls
from mizzle.operators.ordered import with_global_row_number
from mizzle.schema import FEATURES, SERIES_VALUE_COLUMNS, SPLITS
from mizzle.session import parallel_map
from mizzle.sources.csv_datasets import read_csv, write_csv
from mizzle.sources.folders import Folder, materialize
from mizzle.sources.station_files import numbered_lines
from mizzle.sources.tables import get_table_schema

# A dataset's files are unordered, so features and labels both include ``row_id`` as a join key.
_XY_COLUMNS = {
    "x": ("row_id", "station", "ts", *SERIES_VALUE_COLUMNS),
    "y": ("row_id", "target_rain"),
}


def write_split_set(
    prepared_df: DataFrame, folder: Folder, separator: str = ","
) -> None:
    """Write the feature and label datasets for each of ``SPLITS``, dropping rows in other splits."""
    normalized_df = normalize_nulls(prepared_df, SERIES_VALUE_COLUMNS)
    datasets = {
        f"{split}_{suffix}": normalized_df.filter(F.col("split_name") == split).select(
            *columns
        )
        for split in SPLITS
        for suffix, columns in _XY_COLUMNS.items()
    }
    parallel_map(
        folder.spark,
        lambda name: write_csv(datasets[name], folder / name, separator),
        datasets,
    )


def read_split_set(folder: Folder, separator: str = ",") -> DataFrame:
    """Read the six datasets as one DataFrame; fail if a split's feature and label row counts differ."""
    full_schema = get_table_schema("prepared_rows")

    def read_splits(suffix: str) -> DataFrame:
        schema = StructType([full_schema[name] for name in _XY_COLUMNS[suffix]])
        split_dfs = {
            name: read_csv(folder / f"{name}_{suffix}", schema, separator)
            for name in SPLITS
        }
        return union_by_name(
            *[
                df.withColumn("split_name", F.lit(name))
                for name, df in split_dfs.items()
            ]
        )

    features_df = read_splits("x").fillna({"station": ""})
    labels_df = read_splits("y")
    feature_counts, label_counts = (
        dict(df.groupBy("split_name").count().collect())
        for df in (features_df, labels_df)
    )
    if feature_counts != label_counts:
        raise ValueError(
            f"feature rows {feature_counts} do not match label rows {label_counts}"
        )
    return features_df.join(labels_df, ["row_id", "split_name"]).select(
        *full_schema.names
    )


def read_station_split_sets(folder: Folder, separator: str = ",") -> DataFrame:
    """Read the ``<station>/<split>_x.csv`` and ``<split>_y.csv`` files exported by a notebook.

    The files have no row IDs, so features and labels are joined by position. Each feature row holds
    the timestamp, the six features and the weather label. An unmatched row raises ``ValueError``.
    """
    pattern = rf"/([^/]+)/({'|'.join(SPLITS)})_([xy])\.csv\z"
    station, split, suffix = (
        F.regexp_extract("file_path", pattern, group) for group in (1, 2, 3)
    )
    join_keys = ["station", "split_name", "row_no"]
    path_cols = {
        "station": decode_uri_segment(station),
        "split_name": split,
        "side": suffix,
    }
    lines_df = materialize(
        numbered_lines(folder).withColumns(path_cols).select(*join_keys, "side", "line")
    )

    def parse_lines(file_suffix: str, schema: str) -> DataFrame:
        values = F.from_csv(
            "line", schema, {"sep": separator, "escape": '"', "mode": "FAILFAST"}
        )
        return lines_df.filter(F.col("side") == file_suffix).select(
            *join_keys, values.alias(file_suffix)
        )

    feature_schema = ", ".join(f"{name} double" for name in FEATURES)
    features_df = parse_lines("x", f"time string, {feature_schema}, weather string")
    joined_df = features_df.join(parse_lines("y", "target double"), join_keys, "full")
    if (
        unmatched_row := joined_df.filter("x IS NULL OR y IS NULL")
        .select(*join_keys)
        .first()
    ):
        raise ValueError(f"feature rows do not match label rows at {unmatched_row}")
    return with_global_row_number(joined_df, join_keys, "row_id").select(
        "row_id",
        "station",
        "split_name",
        parse_instant(F.col("x.time")).alias("ts"),
        *[f"x.{name}" for name in SERIES_VALUE_COLUMNS],
        F.col("y.target").try_cast("int").alias("target_rain"),
    )
