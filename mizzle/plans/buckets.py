"""Jobs that process the files in each station's buckets."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizzle.functions.text import date_in_name, file_suffix, is_csv_name
from mizzle.functions.times import DAY, period_index
from mizzle.operators import bucket_rules
from mizzle.operators.bucket_rules import data_rows, is_dataset_in
from mizzle.operators.columns import union_by_name
from mizzle.operators.readings import (
    keep_last,
    filter_valid_timestamps,
    with_parsed_timestamp,
)
from mizzle.schema import READING_VALUE_COLUMNS
from mizzle.sources.buckets import BucketStore
from mizzle.sources.deliveries import FILE_KEY_COLUMNS, BucketSource, write_bucket_tree
from mizzle.sources.folders import Folder, materialize, resolve_output_folder
from mizzle.sources.station_files import RECORD_COLUMNS, cast_record_fields
from mizzle.sources.stores import MergedTable, VersionedTable, write_versioned_table
from mizzle.sources.tables import read_table

log = logging.getLogger(__name__)

_SLOT = ["ts", "station"]


def bucket_inventory(
    spark: SparkSession, data_dir: str, *, source: BucketSource = BucketSource()
) -> DataFrame:
    """List every stored file with its suffix, size, file name date and data row count."""
    file_name = F.col("file_name")
    return source.open(spark, data_dir).files.select(
        "file_id",
        *FILE_KEY_COLUMNS,
        file_suffix(file_name).alias("suffix"),
        "size_bytes",
        date_in_name(file_name).alias("name_date"),
        F.when(is_csv_name(file_name), data_rows(F.col("n_lines"))).alias("data_rows"),
    )


def latest_dated_name(
    spark: SparkSession, data_dir: str, *, source: BucketSource = BucketSource()
) -> DataFrame:
    """Return the latest date in each station's new file names and the promotion target name."""
    return bucket_rules.summarize_new_files(source.open(spark, data_dir).files)


def extract_bucket_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: BucketSource = BucketSource(),
) -> DataFrame:
    """Read all CSV files in the ``dev`` and ``prod`` buckets into one raw table.

    Columns are matched by header name, regardless of order. Physical files are read in chunks,
    so they can be any size. Writes ``rows`` and the ``rows_per_file`` report.
    """
    delivery = source.open(spark, data_dir, "dev", "prod")
    output = resolve_output_folder(spark, output_dir)
    columns = ["file_id", "row_no", "station", "bucket_name", *RECORD_COLUMNS]
    rows = write_versioned_table(
        cast_record_fields(delivery.records()).select(*columns), output / "rows"
    )
    row_counts = rows.groupBy("file_id").agg(F.count("*").alias("n_rows"))
    report = delivery.files.select("file_id", *FILE_KEY_COLUMNS).join(
        row_counts, "file_id", "left"
    )
    write_versioned_table(report.fillna({"n_rows": 0}), output / "rows_per_file")
    return rows


def promote_and_compact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: BucketSource = BucketSource(),
    repack: bool = False,
) -> DataFrame:
    """Promote new ``prod`` files to ``dev`` and compact each station's history into one dataset.

    Operates on the working copy in ``buckets`` and returns the resulting records of both buckets.
    Stations with no date in any new file name are skipped and reported in ``undated``. Only
    promoted stations are rewritten. ``repack`` adds a maintenance step that copies all histories
    into one new dataset so that older datasets can be expired.
    """
    output = resolve_output_folder(spark, output_dir)
    buckets = BucketStore(output / "buckets")
    buckets.receive(source, data_dir)
    stations_to_promote = get_stations_to_promote(buckets, output)
    if not stations_to_promote.isEmpty():
        compact(buckets, stations_to_promote)
    if repack:
        consolidate_histories(buckets)
    records = buckets.records(buckets.catalog().filter(is_dataset_in("dev", "prod")))
    return records.select(*FILE_KEY_COLUMNS, *RECORD_COLUMNS)


def get_stations_to_promote(buckets: BucketStore, output: Folder) -> DataFrame:
    """Return stations with new rows, skipping and reporting those without a dated file name."""
    candidates = materialize(bucket_rules.get_stations_with_new_rows(buckets.catalog()))
    is_dated = F.col("last_date").isNotNull()
    undated = candidates.filter(~is_dated).select("station", "n_files", "n_rows")
    if n_undated := write_versioned_table(undated, output / "undated").count():
        log.warning(
            "%s stations have new rows but no dated file name to promote", n_undated
        )
    return candidates.filter(is_dated)


def compact(buckets: BucketStore, stations: DataFrame) -> None:
    """Merge the given stations' datasets into their histories in a single revision.

    The history is written and its row counts are verified before the source files are removed
    from the catalog. An interruption at any point leaves the buckets unchanged.
    """
    _merge_into_history(
        buckets,
        materialize(bucket_rules.with_promotion_action(buckets.catalog(), stations)),
        adds_rows=True,
    )


def consolidate_histories(buckets: BucketStore) -> None:
    """Copy every station's history into one revision without changing any files or rows."""
    action = F.when(F.col("revision").isNotNull(), "merged").otherwise("kept")
    _merge_into_history(
        buckets,
        materialize(buckets.catalog().withColumn("fate", action)),
        adds_rows=False,
    )


def _merge_into_history(
    buckets: BucketStore, files: DataFrame, adds_rows: bool
) -> None:
    files_to_merge = files.filter(F.col("fate") == "merged")
    records = buckets.records(
        materialize(bucket_rules.with_row_offsets(files_to_merge))
    )
    expected_counts = files_to_merge.groupBy("station").agg(
        F.sum(data_rows(F.col("n_lines"))).alias("n_rows")
    )

    with buckets.revising(adds_rows) as revision:
        revision.write_history(
            records.withColumn("row_no", F.col("rows_before") + F.col("row_no"))
        )
        written_counts = (
            revision.read_history()
            .groupBy("station")
            .agg(F.count("*").alias("n_written"))
        )
        counts = expected_counts.join(written_counts, "station", "full")
        if mismatch := counts.filter(
            ~F.col("n_rows").eqNullSafe(F.col("n_written"))
        ).first():
            raise RuntimeError(
                f"the compacted history is incomplete, so no file moved: {mismatch}"
            )
        history_files = expected_counts.select(
            "station",
            F.lit("dev").alias("bucket_name"),
            F.lit(bucket_rules.HISTORY_FILE).alias("file_name"),
            (F.col("n_rows") + 1).alias("n_lines"),
            F.lit(revision.number).alias("revision"),
        )
        retained_files = files.filter(F.col("fate") == "kept").drop("fate")
        revision.write_catalog(union_by_name(retained_files, history_files))


def reset_buckets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: BucketSource = BucketSource(),
    write_tree: bool = True,
) -> DataFrame:
    """Reset every station's buckets by removing old datasets and copying in the initial files.

    Operates on the working copy in ``buckets``. CSV files keep their header and records; other
    files are preserved byte for byte. ``write_tree`` also exports the result as physical files
    under ``tree``, which requires the executors to have PyArrow access to the output folder.
    """
    output = resolve_output_folder(spark, output_dir)
    buckets = BucketStore(output / "buckets")
    buckets.receive(source, data_dir)
    with buckets.revising() as revision:
        revision.write_catalog(bucket_rules.get_catalog_after_reset(buckets.catalog()))

    catalog = buckets.catalog()
    if write_tree:
        with VersionedTable(output / "tree").replacing() as staging_folder:
            n_files = write_bucket_tree(buckets.pieces(catalog), staging_folder)
        log.info("the buckets hold %s files after the reset", n_files)
    return catalog.select(
        *FILE_KEY_COLUMNS, F.col("file_id").alias("source_file_id"), "n_lines"
    )


def upsert_files_into_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: BucketSource = BucketSource(),
    partition_days: int = 32,
) -> DataFrame:
    """Upsert the buckets' readings into the deduplicated archive; newer data replaces older.

    The first run initialises the ``archive`` table from the raw observations. Every run then
    writes only new or changed readings and returns all readings with their ``change_kind``.
    File rows with unparseable timestamps are written to ``quarantine``.

    The archive is partitioned into periods of ``partition_days`` days, which must not change
    between runs. Only partitions affected by the incoming files are compared.
    """
    output = resolve_output_folder(spark, output_dir)
    partition_start_day = (
        period_index("ts", partition_days * DAY) * partition_days
    ).cast("int")
    archive = MergedTable(
        output / "archive",
        _get_latest_readings,
        F.date_from_unix_date(partition_start_day),
    )
    if not archive.batches():
        observations = filter_valid_timestamps(
            read_table(spark, data_dir, "observations")
        )
        initial_load = keep_last(observations, _SLOT, "s_no", READING_VALUE_COLUMNS)
        archive.merge(initial_load.withColumn("merge_no", F.lit(0)), 0)

    delivery = source.open(spark, data_dir, "dev", "prod")
    records = materialize(with_parsed_timestamp(cast_record_fields(delivery.records())))
    write_versioned_table(
        records.filter(F.col("ts").isNull()).drop("ts"), output / "quarantine"
    )
    file_order = F.struct("bucket_name", "file_name", "row_no", "file_id")
    incoming = keep_last(
        records.dropna(subset="ts"), _SLOT, file_order, READING_VALUE_COLUMNS
    )

    affected_partitions = archive.days_of(records)
    unaffected_readings = archive.read(archive.days() - affected_partitions).withColumn(
        "change_kind", F.lit("kept")
    )
    compared = materialize(
        _compare_readings(archive.read(affected_partitions), incoming)
    )

    merge_no = archive.batches()
    changes = compared.filter(F.col("change_kind").isin("inserted", "updated"))
    archive.merge(changes.withColumn("merge_no", F.lit(merge_no)), merge_no)
    return compared.unionByName(unaffected_readings.drop("merge_no"))


def _compare_readings(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    def nest_value_columns(readings: DataFrame, struct_name: str) -> DataFrame:
        return readings.select(
            *_SLOT, F.struct(*READING_VALUE_COLUMNS).alias(struct_name)
        )

    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "same")
        .otherwise("updated")
    )
    joined = nest_value_columns(stored, "old").join(
        nest_value_columns(incoming, "new"), _SLOT, "full"
    )
    merged = joined.withColumns(
        {"now": F.coalesce(new, old), "change_kind": change_kind}
    )
    return merged.select("station", "ts", "now.*", "change_kind")


def _get_latest_readings(rows: DataFrame) -> DataFrame:
    return keep_last(rows, _SLOT, "merge_no", [*READING_VALUE_COLUMNS, "merge_no"])
