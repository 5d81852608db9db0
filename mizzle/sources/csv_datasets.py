"""Read and write CSV datasets in a dialect that round-trips losslessly."""

import os
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mizzle.functions.times import format_instant
from mizzle.schema import SOURCE_FIELDS
from mizzle.sources.folders import Folder

SEPARATORS = (",", ";")

# Values may contain line breaks, so files are not splittable across tasks. Cap their size instead.
ROWS_PER_FILE = 1_000_000

_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def write_csv(
    rows: DataFrame,
    folder: Folder,
    separator: str = ",",
    partition_by: Sequence[str] = (),
) -> None:
    """Append rows to a folder as CSV files, each with a header."""
    writer = rows.write.mode("append").partitionBy(*partition_by)
    writer.options(**_csv_options(separator), maxRecordsPerFile=ROWS_PER_FILE).csv(
        folder.path
    )


def write_small_partitions(
    rows: DataFrame, folder: Folder, partition_by: Sequence[str]
) -> None:
    """Write rows to a new folder like ``write_csv``, optimized for many small partitions.

    Each task's rows must be sorted by the partition columns, whose values must be valid folder names.

    On a mounted file system, Hadoop without its native library spawns a process to set permissions
    on every file and folder. That overhead dominates the write, so tasks write there directly.
    """
    root = folder.mounted_path
    rows_per_file = ROWS_PER_FILE
    if root is None:
        write_csv(rows, folder, partition_by=partition_by)
        return
    data_cols = [name for name in rows.columns if name not in partition_by]

    def iter_file_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple[str, int], bytes]]:
        """Yield ``((partition, file_no), content)`` for each run of consecutive lines in a file."""
        current_partition, n_rows = None, 0
        for batch in batches:
            runs, start = pc.run_end_encode(batch["place"]), 0
            lines = batch["line"].cast(pa.large_binary()).to_numpy(zero_copy_only=False)
            for partition, run_end in zip(
                runs.values.to_pylist(), runs.run_ends.to_pylist()
            ):
                if partition != current_partition:
                    current_partition, n_rows = partition, 0
                while start < run_end:
                    file_no, rows_in_file = divmod(n_rows, rows_per_file)
                    stop = min(run_end, start + rows_per_file - rows_in_file)
                    yield (partition, file_no), b"\n".join(lines[start:stop]) + b"\n"
                    start, n_rows = stop, n_rows + stop - start

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        header = f"{','.join(data_cols)}\n".encode()
        for (partition, file_no), group in groupby(
            iter_file_pieces(batches), itemgetter(0)
        ):
            partition_dir = f"{root}/{partition}"
            os.makedirs(partition_dir, exist_ok=True)
            # Every attempt renames its finished file to the same path, so retries never duplicate rows.
            temp_path = f"{partition_dir}/.attempt-{task.taskAttemptId()}"
            with open(temp_path, "wb") as file:
                file.write(header)
                file.writelines(piece for _, piece in group)
            os.replace(
                temp_path,
                f"{partition_dir}/part-{task.partitionId():05d}-c{file_no:03d}.csv",
            )
        yield from ()

    path_segments = [
        F.concat(F.lit(f"{name}="), F.col(name).cast("string")) for name in partition_by
    ]
    csv_line = F.to_csv(F.struct(*data_cols), _csv_options(","))
    lines_df = rows.select(
        F.concat_ws("/", *path_segments).alias("place"), csv_line.alias("line")
    )
    lines_df.mapInArrow(write_files, "place string").collect()


def read_csv(
    folder: Folder, schema: StructType | str, separator: str = ","
) -> DataFrame:
    """Read a dataset written by ``write_csv``, failing if a header or value violates the schema.

    CSV does not distinguish empty strings from nulls; both are read as null.
    """
    options = {
        **_csv_options(separator),
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return folder.spark.read.schema(schema).options(**options).csv(folder.path)


def to_source_fields(readings_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols``, then the reading columns renamed to their source field names.

    The ``Timestamp`` field is formatted from ``ts``.
    """
    formatted_df = readings_df.withColumn("obs_time", format_instant("ts"))
    return formatted_df.select(
        *extra_cols,
        *[F.col(name).alias(field) for field, name in SOURCE_FIELDS.items()],
    )


def _csv_options(separator: str) -> dict[str, str | bool]:
    if separator not in SEPARATORS:
        raise ValueError(f"the separator must be one of {' '.join(SEPARATORS)}")
    return {**_DIALECT, "sep": separator}
