"""File routing rules for promoting new files and resetting buckets.

These operators work on file listings and never access file contents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizzle.functions.text import date_in_name, is_csv_name
from mizzle.operators.joins import salted_join
from mizzle.operators.ordered import Ordered, sum_before
from mizzle.operators.readings import keep_last

HISTORY_FILE = "weather_dataset_raw_development.csv"
PROMOTED_SUFFIX = "_data.csv"

# Target bucket for each initial file. Saved models (*.pkl) go to ``model``.
INITIAL_FILE_BUCKETS = {
    "weather_dataset_raw_production.csv": "simul",
    HISTORY_FILE: "dev",
    "phones.txt": "user",
}
DATASET_BUCKETS = ("simul", "dev", "prod")


def is_dataset_in(*buckets: str) -> Column:
    """Return whether a file is a CSV file in one of the given buckets."""
    return F.col("bucket_name").isin(*buckets) & is_csv_name(F.col("file_name"))


def data_rows(n_lines: Column) -> Column:
    """Return a CSV file's record count: its non-empty lines, excluding the header."""
    return F.greatest(n_lines - 1, F.lit(0)).cast("bigint")


def summarize_new_files(files_df: DataFrame, **aggregates: Column) -> DataFrame:
    """Return each station's new file count, latest new file date and promotion target name."""
    is_new = is_dataset_in("prod")
    last_date = F.max(F.when(is_new, date_in_name(F.col("file_name"))))
    return files_df.groupBy("station").agg(
        F.count_if(is_new).alias("n_files"),
        last_date.alias("last_date"),
        F.coalesce(F.concat(last_date, F.lit(PROMOTED_SUFFIX)), F.lit("")).alias(
            "target_name"
        ),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )


def get_stations_with_new_rows(catalog_df: DataFrame) -> DataFrame:
    """Return ``summarize_new_files`` plus ``n_rows`` for stations whose new files have records."""
    n_rows = F.sum(F.when(is_dataset_in("prod"), data_rows(F.col("n_lines"))))
    return summarize_new_files(catalog_df, n_rows=n_rows).filter(F.col("n_rows") > 0)


def with_promotion_action(
    catalog_df: DataFrame, due_stations_df: DataFrame
) -> DataFrame:
    """Add a ``fate`` column with the action taken on each file when the due stations are promoted.

    A file is ``merged`` into the history, ``replaced`` by the new rows because its name matches
    the promotion target, or ``kept``.
    """
    targets_df = due_stations_df.select("station", "target_name")
    joined_df = salted_join(catalog_df, targets_df, ["station"], "file_id", "left")
    target_name = F.col("target_name")
    action = (
        F.when(target_name.isNull() | ~is_dataset_in("dev", "prod"), "kept")
        .when(
            (F.col("bucket_name") == "dev") & (F.col("file_name") == target_name),
            "replaced",
        )
        .otherwise("merged")
    )
    return joined_df.select(*catalog_df.columns, action.alias("fate"))


def with_row_offsets(merged_files_df: DataFrame) -> DataFrame:
    """Add ``rows_before``, each file's row offset in its history (``dev`` first, then by name)."""
    ordered_files = Ordered.by_range(
        merged_files_df, ["station"], ["bucket_name", "file_name", "file_id"]
    )
    return ordered_files.scan({"rows_before": sum_before(data_rows(F.col("n_lines")))})


def get_catalog_after_reset(catalog_df: DataFrame) -> DataFrame:
    """Return the catalog after deleting old datasets and copying initial files to their buckets."""
    name_col = F.col("file_name")
    target_bucket = F.when(name_col.endswith(".pkl"), "model")
    for file_name, bucket in INITIAL_FILE_BUCKETS.items():
        target_bucket = target_bucket.when(name_col == file_name, bucket)

    retained_df = catalog_df.filter(~is_dataset_in(*DATASET_BUCKETS)).withColumn(
        "is_copy", F.lit(False)
    )
    copies_df = catalog_df.filter(
        (F.col("bucket_name") == "initial") & target_bucket.isNotNull()
    )
    copies_df = copies_df.withColumns(
        {"bucket_name": target_bucket, "is_copy": F.lit(True)}
    )
    key_cols = ["station", "bucket_name", "file_name"]
    value_cols = [column for column in catalog_df.columns if column not in key_cols]
    return keep_last(
        retained_df.unionByName(copies_df),
        key_cols,
        F.struct("is_copy", "file_id"),
        value_cols,
    )
