"""Helpers for Hadoop file system folders, the session's shared workspace and checkpointing."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

WORKSPACE_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class Folder:
    """An append-only folder accessible to all executors."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._file_system.makeQualified(self._location).toUri().toASCIIString()

    @property
    def mounted_path(self) -> str | None:
        """The absolute path if the folder is on a local or mounted file system, otherwise None."""
        uri = self._file_system.makeQualified(self._location).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._file_system.exists(self._location)

    def find(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, relative to this folder."""
        apache = self.spark._jvm.org.apache
        statuses = self._file_system.globStatus((self / pattern)._location)
        # Fetch the paths as one string, because a Py4J call per entry is slow for large listings.
        paths = apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
        root = self._file_system.makeQualified(self._location).toString()
        return f",{listing}".split(f",{root}/")[1:]

    def modified_at(self) -> int:
        """Return the modification time of the file, or of the folder's listing, in milliseconds."""
        return self._file_system.getFileStatus(self._location).getModificationTime()

    def numbers(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of subfolders named ``<prefix><number>``, in ascending order."""
        suffixes = [name.removeprefix(prefix) for name in self.find(f"{prefix}*")]
        return sorted(int(suffix) for suffix in suffixes if suffix.isdigit())

    @contextmanager
    def publishing(self, name: str) -> Iterator["Folder"]:
        """Yield a hidden staging folder and rename it to ``name`` if the block succeeds.

        The rename is an atomic commit: readers see either the complete subfolder or nothing.
        Partial output from an interrupted job keeps its hidden name, which Spark ignores.
        """
        staging_folder = self / f"_draft-{uuid.uuid4().hex}"
        target = self / name
        self._file_system.mkdirs(staging_folder._location)
        yield staging_folder
        if target.exists() or not self._file_system.rename(
            staging_folder._location, target._location
        ):
            raise FileExistsError(
                f"cannot publish {target.path}; is another job writing to it?"
            )

    def publish_partitions(self, target: "Folder") -> None:
        """Move this folder's ``key=value`` partitions into ``target``, alongside existing ones.

        Existing data is never overwritten. If interrupted, call again to move the remaining partitions.
        """
        self._file_system.mkdirs(target._location)
        existing_partitions = set(target.find("*=*"))
        for name in self.find("*=*"):
            if name in existing_partitions:
                (self / name).publish_partitions(target / name)
            elif not self._file_system.rename(
                (self / name)._location, (target / name)._location
            ):
                raise OSError(f"cannot publish {(target / name).path}")

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary payload to a new file."""
        stream = self._file_system.create((self / name)._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Write a small JSON document to a new file."""
        self.write_bytes(name, json.dumps(content, indent=1).encode())

    def read_json(self, name: str) -> Any:
        """Read a JSON document written by ``write_json``."""
        stream = self._file_system.open((self / name)._location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    @cached_property
    def _location(self) -> Any:
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


def workspace(spark: SparkSession) -> Folder:
    """Return the shared folder configured for checkpoints and intermediate results.

    The setting is optional only in local mode, where it defaults to a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(WORKSPACE_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {WORKSPACE_SETTING} to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="mizzle-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return the folder for ``output_dir``, defaulting to a new folder in the workspace."""
    if output_dir is not None:
        return Folder(spark, output_dir)
    return workspace(spark) / f"output-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the workspace so it survives executor loss."""
    workspace(rows.sparkSession)
    return rows.checkpoint()


def materialize_packed(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for repeated reads, preserving its partitions and row order.

    Reading a checkpoint has per-row overhead, so each Arrow batch is packed into a single row.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.ListArray.from_arrays([0, len(batch)], batch.to_struct_array())
            yield pa.record_batch({"rows": packed})

    schema = StructType().add("rows", ArrayType(rows.schema))
    return materialize(rows.mapInArrow(pack_batches, schema)).select(F.inline("rows"))
