"""A job's versioned working copy of the station buckets."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mizzle.operators.columns import union_by_name
from mizzle.operators.joins import SALT_COL
from mizzle.operators.ordered import serial_block
from mizzle.sources.csv_datasets import read_csv, write_csv
from mizzle.sources.deliveries import CHUNK_STATE, FILE_KEY_COLUMNS, BucketSource
from mizzle.sources.folders import Folder
from mizzle.sources.station_files import (
    RECORD_COLUMNS,
    RECORD_FIELDS,
    parse_text_records,
    cast_record_fields,
)
from mizzle.sources.stores import AppendOnlyTable, VersionedTable
from mizzle.sources.tables import get_table_schema

_CATALOG_COLUMNS = ("file_id", *FILE_KEY_COLUMNS, "n_lines")
_HISTORY_FIELDS = {"Station": "station", "Row_No": "row_no", **RECORD_FIELDS}
_STATE_FILE = "_state.json"


@dataclass
class Revision:
    """A staged or committed snapshot of a ``BucketStore``."""

    number: int
    folder: Folder

    def write_catalog(self, catalog_df: DataFrame) -> None:
        """Write the catalog of files that exist as of this revision."""
        catalog_df.write.parquet((self.folder / "catalog").path)

    def read_catalog(self) -> DataFrame:
        """Read the catalog of files that existed as of this revision."""
        return self.folder.spark.read.parquet((self.folder / "catalog").path)

    def write_history(self, df: DataFrame) -> None:
        """Write the compacted station files as one CSV dataset, keyed by station and row number."""
        renamed_df = df.select(
            *[F.col(name).alias(field) for field, name in _HISTORY_FIELDS.items()]
        )
        write_csv(renamed_df, self.folder / "history")

    def read_history(self) -> DataFrame:
        """Read the rows written by ``write_history``."""
        dtypes = ["string", "bigint"]
        dtypes += [
            field.dataType.simpleString() for field in get_table_schema("observations")
        ]
        schema = ", ".join(
            f"{field} {dtype}" for field, dtype in zip(_HISTORY_FIELDS, dtypes)
        )
        df = read_csv(self.folder / "history", schema).toDF(*_HISTORY_FIELDS.values())
        return df.fillna({"station": ""})

    def state(self) -> dict:
        """Return the revision's metadata: its delivery count and whether it added history rows."""
        return self.folder.read_json(_STATE_FILE)


class BucketStore:
    """A job's versioned working copy of the buckets.

    File contents are append-only, and a *catalog* tracks which files exist. Moving, copying or
    deleting files commits a revision with a new catalog, which is atomic for any number of files.

    Each catalog row holds the file key, ``n_lines`` and a reference to the content: either the
    ``file_id`` of an ingested file, or the ``revision`` whose history holds the station's rows.
    """

    def __init__(self, folder: Folder) -> None:
        self._received = AppendOnlyTable(folder / "received")
        self._revisions = VersionedTable(folder / "revisions")

    def receive(self, source: BucketSource, data_dir: str) -> None:
        """Ingest files with a new ``file_id``. Deleted files are not re-ingested."""
        delivery_no = len(self._received.parts())
        known_df = (
            self._received.read().filter(F.col("piece_no") == 0)
            if delivery_no
            else None
        )
        delivery = source.open(self._received.folder.spark, data_dir, known=known_df)
        if known_df is None or not delivery.files.isEmpty():
            pieces_df = delivery.pieces().select(
                *_CATALOG_COLUMNS, *CHUNK_STATE, "piece_no", "file_text"
            )
            self._received.append(
                pieces_df.withColumn("delivery", F.lit(delivery_no)), delivery_no
            )

    def catalog(self) -> DataFrame:
        """Return the current catalog, with newly ingested files upserted by file key."""
        version = self._revisions.version()
        latest_revision = self._revision(version)
        n_cataloged_parts = latest_revision.state()["parts_received"] if version else 0
        recency_rank = F.rank().over(
            Window.partitionBy(*FILE_KEY_COLUMNS).orderBy(F.desc("delivery"))
        )
        received_df = self._received.read(start=n_cataloged_parts).filter(
            F.col("piece_no") == 0
        )
        latest_df = received_df.withColumn("age", recency_rank).filter(
            F.col("age") == 1
        )
        new_df = latest_df.select(
            *_CATALOG_COLUMNS, F.lit(None).cast("int").alias("revision")
        )
        if not version:
            return new_df
        return new_df.unionByName(
            latest_revision.read_catalog().join(
                new_df, list(FILE_KEY_COLUMNS), "left_anti"
            )
        )

    @contextmanager
    def revising(self, adds_rows: bool = False) -> Iterator[Revision]:
        """Yield the next revision for writing and commit it only if the block succeeds."""
        version = self._revisions.version() + 1
        with self._revisions.replacing(version) as staging_folder:
            yield Revision(version, staging_folder)
            state = {
                "parts_received": len(self._received.parts()),
                "adds_rows": adds_rows,
            }
            staging_folder.write_json(_STATE_FILE, state)

    def last_compaction(self) -> int | None:
        """Return the number of the latest revision that compacted new files, or None."""
        versions_desc = range(self._revisions.version(), 0, -1)
        return next(
            (v for v in versions_desc if self._revision(v).state()["adds_rows"]), None
        )

    def pieces(self, files_df: DataFrame) -> DataFrame:
        """Return the content pieces for the given catalog rows that reference an ingested file."""
        contents_df = self._received.read().select("file_id", "piece_no", "file_text")
        return contents_df.join(files_df, "file_id")

    def records(self, files_df: DataFrame) -> DataFrame:
        """Return the typed records for the given catalog rows, including their file metadata."""
        dfs = [cast_record_fields(parse_text_records(self.pieces(files_df)))]
        # Salt the station join key to spread a long history across many tasks.
        salted_files_df = files_df.withColumn(
            SALT_COL, F.explode(F.sequence(F.lit(0), serial_block("n_lines")))
        )
        for (version,) in files_df.select("revision").dropna().distinct().collect():
            history_df = self._revision(version).read_history()
            salted_df = history_df.withColumn(SALT_COL, serial_block("row_no"))
            dfs.append(
                salted_df.join(
                    salted_files_df.filter(F.col("revision") == version),
                    ["station", SALT_COL],
                )
            )
        return union_by_name(*dfs).select(*files_df.columns, "row_no", *RECORD_COLUMNS)

    def _revision(self, version: int) -> Revision:
        return Revision(version, self._revisions.location(version))
