"""Sources of station files: a table, a directory tree, or streamed chunks."""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Protocol

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mizzle.functions.csv_text import non_empty_lines
from mizzle.functions.text import (
    HASHED_NAME_MARKER,
    folder_name,
    decode_uri_segment,
    is_csv_name,
    unescape_folder_name,
)
from mizzle.operators.bucket_rules import is_dataset_in
from mizzle.operators.columns import union_by_name
from mizzle.sources import station_files
from mizzle.sources.chunks import DailyChunks
from mizzle.sources.folders import Folder, materialize
from mizzle.sources.tables import list_input_files, create_empty_df, read_table

log = logging.getLogger(__name__)

BUCKETS = ("initial", "simul", "dev", "prod", "user", "model")
FILE_KEY_COLUMNS = ("station", "bucket_name", "file_name")
# A daily chunk's dated file name and the last batch appended to it. Null for other files.
CHUNK_STATE = {"chunk": "string", "last_batch": "bigint"}

_LONG_NAMES = "_names"


class FileSource(Protocol):
    """Interface for a single source of station files."""

    files: DataFrame
    """One row per file: ``file_id``, the file key columns, ``size_bytes`` and ``n_lines``."""

    def records(self) -> DataFrame:
        """Return the files' untyped records, each with its ``file_id`` and file key."""

    def pieces(self) -> DataFrame:
        """Return the contents as one or more pieces per file, with the columns of ``files``."""


class Delivery:
    """The union of several file sources."""

    def __init__(self, sources: Sequence[FileSource]) -> None:
        self._origins = sources
        self.files = _with_chunk_state(
            union_by_name(*[source.files for source in sources])
        )

    def records(self) -> DataFrame:
        """See ``FileSource.records``."""
        columns = ["file_id", *FILE_KEY_COLUMNS, "row_no", "fields"]
        return union_by_name(
            *[source.records().select(*columns) for source in self._origins]
        )

    def pieces(self) -> DataFrame:
        """See ``FileSource.pieces``."""
        return _with_chunk_state(
            union_by_name(*[source.pieces() for source in self._origins])
        )


@dataclass(frozen=True)
class BucketSource:
    """Source configuration for station files. Defaults to the ``bucket_files`` input table.

    With ``from_folder``, the input folder is read as a ``<station>/<bucket>/<file>`` tree.
    With ``chunks_dir``, the closed daily chunks in that folder are included as ``prod`` files.
    """

    from_folder: bool = False
    chunks_dir: str | None = None

    def open(
        self,
        spark: SparkSession,
        data_dir: str,
        *buckets: str,
        known: DataFrame | None = None,
    ) -> Delivery:
        """Load all files, or only CSV files in ``buckets``, excluding already ingested ``known`` files."""
        if self.from_folder:
            sources: list[FileSource] = [
                _FolderSource(Folder(spark, data_dir), buckets, known)
            ]
        else:
            sources = [
                _TableSource(
                    read_table(spark, data_dir, "bucket_files"), buckets, known
                )
            ]
        if self.chunks_dir and (not buckets or "prod" in buckets):
            daily_chunks = DailyChunks(Folder(spark, self.chunks_dir))
            if not daily_chunks.has_begun():
                log.warning("no stream has written to %s yet", self.chunks_dir)
            elif not (
                chunk_source := _DailyChunkSource(daily_chunks, known)
            ).files.isEmpty():
                sources.append(chunk_source)
        return Delivery(sources)


class _TableSource:
    """File source backed by a table with one row per file."""

    def __init__(
        self, df: DataFrame, buckets: Sequence[str], known: DataFrame | None
    ) -> None:
        new_files_df = _exclude_known_files(
            df.filter(is_dataset_in(*buckets)) if buckets else df, known
        )
        self._texts = new_files_df.select(
            "file_id", *FILE_KEY_COLUMNS, _first_piece_no(), "file_text"
        )
        self.files = self.pieces().drop("piece_no", "file_text")

    def records(self) -> DataFrame:
        return station_files.parse_text_records(self._texts)

    def pieces(self) -> DataFrame:
        return _with_size_columns(self._texts)


class _FolderSource:
    """File source backed by a directory tree.

    CSV files are read line by line, so they can be any size; other files are read whole.
    ``file_id`` is a hash of the file key and content, so a modified file is treated as new.
    """

    def __init__(
        self, folder: Folder, buckets: Sequence[str], known: DataFrame | None
    ) -> None:
        pattern = "*/{" + ",".join(buckets) + "}" if buckets else "*/*"
        self._lines = scan_df = station_files.read_csv_lines(folder, pattern)
        self._others = create_empty_df(
            folder.spark, "file_path string, file_text string"
        )
        if not buckets and folder.find(pattern):
            path = (folder / pattern).path
            scan_df = folder.spark.read.load(
                path, "binaryFile", recursiveFileLookup=True
            )
            text = F.col("content").cast("string").alias("file_text")
            non_csv_df = scan_df.filter(~is_csv_name(F.col("_metadata.file_name")))
            self._others = non_csv_df.select("_metadata.file_path", text)

        csv_stats_df = self._lines.groupBy("file_path", "size_bytes").agg(
            F.count_if(F.col("line") != "").alias("n_lines"),
            F.xxhash64(F.sum(F.xxhash64("line").cast("decimal(20)"))).alias("content"),
        )
        non_csv_stats_df = _with_size_columns(self._others).withColumn(
            "content", F.xxhash64("file_text")
        )
        # Scans skip empty files, so recover them from the file listing.
        stats_df = csv_stats_df.unionByName(non_csv_stats_df.drop("file_text"))
        files_df = _with_address_columns(
            list_input_files(scan_df).join(stats_df, "file_path", "left"), folder
        )
        file_id = F.xxhash64(*FILE_KEY_COLUMNS, "content")
        files_with_id_df = (
            files_df.fillna(0).withColumn("file_id", file_id).drop("content")
        )
        self._found = _exclude_known_files(files_with_id_df, known)
        self.files = self._found.drop("file_path")

    def records(self) -> DataFrame:
        return station_files.parse_line_records(
            self._numbered(materialize(self._found))
        )

    def pieces(self) -> DataFrame:
        files_df = materialize(self._found)
        unsplit_df = files_df.filter(
            ~is_csv_name(F.col("file_name")) | (F.col("n_lines") == 0)
        )
        contents_df = unsplit_df.join(self._others, "file_path", "left").fillna(
            {"file_text": ""}
        )
        csv_pieces_df = station_files.group_lines_into_pieces(self._numbered(files_df))
        return union_by_name(
            csv_pieces_df, contents_df.select("*", _first_piece_no()).drop("file_path")
        )

    def _numbered(self, files_df: DataFrame) -> DataFrame:
        lines_df = self._lines.join(files_df.drop("size_bytes"), "file_path").drop(
            "file_path"
        )
        return station_files.number_lines(lines_df, "file_id")


class _DailyChunkSource:
    """File source that exposes each closed daily chunk as one file.

    A late reading gives its chunk a new ``file_id``. ``records`` then returns the full day to
    replace the previous result. ``pieces`` feeds an append-only store, so it returns only the
    late readings.
    """

    def __init__(self, chunks: DailyChunks, known: DataFrame | None) -> None:
        self._chunks, self._known = chunks, known
        closed_df = chunks.summary().filter("closed")
        files_df = closed_df.select(
            F.xxhash64("station", "file_name", "last_batch").alias("file_id"),
            "station",
            F.lit("prod").alias("bucket_name"),
            "file_name",
            (F.col("n_rows") + 1).alias("n_lines"),
            F.col("file_name").alias("chunk"),
            "last_batch",
        )
        self.files = materialize(_exclude_known_files(files_df, known))

    def records(self) -> DataFrame:
        full_days_df = self.files.withColumn("batch_before", F.lit(0))
        return station_files.parse_line_records(
            self._chunks.numbered_lines(full_days_df)
        )

    def pieces(self) -> DataFrame:
        known_df = self.files.limit(0) if self._known is None else self._known
        last_ingested_df = known_df.groupBy("station", "chunk").agg(
            F.max("last_batch").alias("batch_before")
        )
        # This name sorts after the original chunk's name, so corrections take precedence.
        incremental_name = F.format_string("%s_%012d.csv", "chunk", "last_batch")
        file_name = F.when(F.col("batch_before") > 0, incremental_name).otherwise(
            F.col("chunk")
        )
        pending_df = self.files.join(
            last_ingested_df, ["station", "chunk"], "left"
        ).fillna({"batch_before": 0})
        numbered_df = self._chunks.numbered_lines(
            pending_df.withColumn("file_name", file_name)
        )
        return station_files.group_lines_into_pieces(numbered_df)


def write_bucket_tree(pieces_df: DataFrame, folder: Folder) -> int:
    """Write files to ``<station>/<bucket>/<file>`` one piece at a time and return the file count.

    All bucket folders are created for each station, even empty ones. Names are encoded for
    portability, and ``BucketSource`` restores the originals on read. Task retries are idempotent.
    """
    root_uri = folder.uri.replace("s3a://", "s3://", 1)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (file_system, root), n_files = FileSystem.from_uri(root_uri), 0
        rows = (row for batch in batches for row in batch.to_pylist())
        for (station, bucket, file_name), file_pieces in groupby(
            rows, itemgetter(*FILE_KEY_COLUMNS)
        ):
            for required_bucket in {*BUCKETS, bucket}:
                file_system.create_dir(f"{root}/{station}/{required_bucket}")
            with file_system.open_output_stream(
                f"{root}/{station}/{bucket}/{file_name}", None
            ) as stream:
                stream.write(next(file_pieces)["content"])
                for piece in file_pieces:
                    stream.write(piece["content"].partition(b"\n")[2])
            n_files += 1
        yield pa.record_batch({"n_files": [n_files]})

    names_df = pieces_df.select(F.explode(F.array(*FILE_KEY_COLUMNS)).alias("name"))
    name_mapping_df = names_df.select(
        folder_name(F.col("name")).alias("stored"), "name"
    )
    hashed_names_df = name_mapping_df.filter(
        F.col("stored").startswith(HASHED_NAME_MARKER)
    ).distinct()
    hashed_names_df.write.parquet((folder / _LONG_NAMES).path)

    path_cols = [folder_name(F.col(name)).alias(name) for name in FILE_KEY_COLUMNS]
    content = F.col("file_text").cast("binary").alias("content")
    repartitioned_df = pieces_df.select(*path_cols, "piece_no", content).repartition(
        *FILE_KEY_COLUMNS
    )
    file_counts_df = repartitioned_df.sortWithinPartitions(
        *FILE_KEY_COLUMNS, "piece_no"
    ).mapInArrow(write_files, "n_files long")
    return file_counts_df.agg(F.sum("n_files")).first()[0] or 0


def _with_address_columns(df: DataFrame, root: Folder) -> DataFrame:
    """Add file key columns decoded from a ``file_path`` ending in ``<station>/<bucket>/<file>``."""
    path_segments = F.split("file_path", "/")
    long_names_folder = root / _LONG_NAMES
    has_long_names = long_names_folder.exists()
    for index, name in enumerate(FILE_KEY_COLUMNS, -len(FILE_KEY_COLUMNS)):
        df = df.withColumn(
            name, decode_uri_segment(F.try_element_at(path_segments, F.lit(index)))
        )
        df = df.withColumn(name, unescape_folder_name(F.col(name)))
        if has_long_names:
            name_mapping_df = root.spark.read.parquet(long_names_folder.path).toDF(
                name, "in_full"
            )
            original_name = F.coalesce("in_full", name)
            df = (
                df.join(name_mapping_df, name, "left")
                .withColumn(name, original_name)
                .drop("in_full")
            )
    return df.filter(F.try_element_at(path_segments, F.lit(-2)) != _LONG_NAMES)


def _exclude_known_files(df: DataFrame, known: DataFrame | None) -> DataFrame:
    return (
        df
        if known is None
        else df.join(known.select("file_id"), "file_id", "left_anti")
    )


def _with_size_columns(df: DataFrame) -> DataFrame:
    text = F.col("file_text")
    sizes = {
        "size_bytes": F.octet_length(text),
        "n_lines": F.size(non_empty_lines(text)),
    }
    return df.withColumns({name: size.cast("bigint") for name, size in sizes.items()})


def _first_piece_no() -> Column:
    return F.lit(0).cast("bigint").alias("piece_no")


def _with_chunk_state(df: DataFrame) -> DataFrame:
    missing_cols = {
        name: dtype for name, dtype in CHUNK_STATE.items() if name not in df.columns
    }
    return df.select(
        "*",
        *[F.lit(None).cast(dtype).alias(name) for name, dtype in missing_cols.items()],
    )
