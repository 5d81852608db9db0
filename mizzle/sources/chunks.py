"""Daily chunks: streamed readings stored as raw CSV, one dataset per station and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizzle.functions.text import folder_name
from mizzle.functions.times import utc_date
from mizzle.operators.messages import ARRIVAL_ORDER
from mizzle.operators.ordered import BLOCK, Ordered, sum_before, total
from mizzle.schema import SOURCE_FIELDS
from mizzle.session import get_shuffle_partitions
from mizzle.sources.csv_datasets import to_source_fields, write_small_partitions
from mizzle.sources.folders import Folder, materialize
from mizzle.sources.stores import AppendOnlyTable, MergedTable

CHUNK_SUFFIX = "_weather_dataset_raw_production.csv"

_PARTITION_COLUMNS = ["file_name", "station_folder"]
_HEADER = ",".join(SOURCE_FIELDS)


class DailyChunks:
    """Daily CSV datasets stored under ``chunks/file_name=<dated name>/station_folder=<station>``.

    Each micro-batch is written immediately as a ``batch=<number>`` partition of every day it covers.
    An open day is therefore never held only in memory, and late readings land in the correct day.
    The ``instants`` table tracks row counts per station and timestamp.
    """

    def __init__(self, folder: Folder) -> None:
        self._spark = folder.spark
        self._datasets = folder / "chunks"
        self._staged = AppendOnlyTable(folder / "_staged_chunks")
        self._instants = MergedTable(folder / "instants", _aggregate_by_timestamp)

    def append(self, readings_df: DataFrame, batch_no: int) -> None:
        """Idempotently append a batch of accepted messages."""
        batch_col = F.lit(batch_no).cast("bigint")
        partition_cols = [*_PARTITION_COLUMNS, "batch"]
        partition_values = [
            _chunk_file_name(),
            folder_name(F.col("station")),
            batch_col,
        ]
        # Range partitioning gives a typical day one file and splits only high-volume days into many.
        dated_df = readings_df.withColumn("day", utc_date("ts"))
        n_partitions = get_shuffle_partitions(self._spark)
        repartitioned_df = dated_df.repartitionByRange(
            n_partitions, "day", "station", *ARRIVAL_ORDER
        ).drop("day")
        output_df = repartitioned_df.withColumns(
            dict(zip(partition_cols, partition_values))
        )
        sort_cols = [*partition_cols, *ARRIVAL_ORDER]

        def write_batch(staging_folder: Folder) -> None:
            # Checkpointing keeps the constant batch column in the sort order, which the writer relies on.
            sorted_df = to_source_fields(
                materialize(output_df).sortWithinPartitions(*sort_cols), *partition_cols
            )
            write_small_partitions(sorted_df, staging_folder, partition_cols)

        self._staged.add(write_batch, batch_no)
        self._staged.location(batch_no).publish_partitions(self._datasets)
        self._instants.merge(
            readings_df.withColumns({"n": F.lit(1), "last_batch": batch_col}), batch_no
        )

    def has_begun(self) -> bool:
        """Return whether any batch has been written."""
        return self._instants.batches() > 0

    def summary(self) -> DataFrame:
        """Return one row per chunk. A chunk is ``closed`` once its station has data for a later day."""
        chunks_df = (
            self._instants.read()
            .groupBy(
                "station",
                utc_date("ts").alias("chunk_date"),
                _chunk_file_name().alias("file_name"),
            )
            .agg(
                F.sum("n").alias("n_rows"),
                F.count("*").alias("n_times"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                F.max("last_batch").alias("last_batch"),
            )
        )
        open_days_df = chunks_df.groupBy("station").agg(
            F.max("chunk_date").alias("open_day")
        )
        is_closed = F.col("chunk_date") < F.col("open_day")
        return (
            chunks_df.join(open_days_df, "station")
            .withColumn("closed", is_closed)
            .drop("open_day")
        )

    def numbered_lines(self, chunks_df: DataFrame) -> DataFrame:
        """Return the lines of the given chunks, numbered in arrival order as one file per chunk.

        ``chunks_df`` has a ``file_id`` for each ``station`` and ``chunk`` (the dated file name), and
        selects batches in the range ``(batch_before, last_batch]``. Only those days are scanned.
        """
        chunk_names = chunks_df.select("chunk").distinct().collect()
        day_paths = [
            (self._datasets / f"file_name={name}").path for (name,) in chunk_names
        ]
        schema = "value string, file_name string, station_folder string, batch bigint"
        reader = self._spark.read.schema(schema).option("basePath", self._datasets.path)
        block = F.struct("batch", "_metadata.file_name", "_metadata.file_block_start")
        lines_df = reader.text(day_paths).select(
            F.col("file_name").alias("chunk"),
            "station_folder",
            block.alias(BLOCK),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line"),
        )
        lookup_df = chunks_df.withColumn(
            "station_folder", folder_name(F.col("station"))
        )
        in_batch_range = F.col(BLOCK)["batch"].between(
            F.col("batch_before") + 1, F.col("last_batch")
        )
        selected_df = lines_df.join(lookup_df, ["chunk", "station_folder"]).filter(
            in_batch_range
        )
        ordered_lines = Ordered(
            selected_df.filter(F.col("line") != _HEADER), ["file_id"], ["position"]
        )
        counted_df = ordered_lines.scan(
            {"row_no": sum_before(F.lit(1)), "n_lines": total(F.lit(1))}
        )
        counts_with_header = {name: F.col(name) + 1 for name in ("row_no", "n_lines")}
        numbered_df = counted_df.withColumns(
            {**counts_with_header, "header": F.lit(_HEADER)}
        )
        return numbered_df.drop("station_folder", "position", "batch_before")


def _chunk_file_name() -> Column:
    return F.concat(utc_date("ts").cast("string"), F.lit(CHUNK_SUFFIX))


def _aggregate_by_timestamp(instants: DataFrame) -> DataFrame:
    agg_exprs = F.sum("n").alias("n"), F.max("last_batch").alias("last_batch")
    return instants.groupBy("station", "ts").agg(*agg_exprs)
