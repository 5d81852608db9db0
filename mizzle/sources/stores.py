"""Job output tables, stored as plain Parquet folders with atomic commits.

A table supports one writer at a time. Earlier versions are retained, so writes never disrupt
readers and an interrupted job can safely be restarted.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from mizzle.functions.times import utc_date
from mizzle.sources.folders import Folder

COMPACTION_INTERVAL = 32

_ATTACHED = "_attached"
_DAYS_FILE = "_days.json"
_SCHEMA_FILE = "_schema.json"
_VERSION_PREFIX = "v"
_PART_COLUMN = "part"
_DAY_COLUMN = "day"


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as full snapshots ``v1``, ``v2``, ..., of which the highest is current."""

    folder: Folder
    partition_by: Sequence[str] = ()

    def versions(self) -> list[int]:
        """List the committed version numbers."""
        return self.folder.numbers(_VERSION_PREFIX)

    def version(self) -> int:
        """Return the current version number, or 0 if there is none."""
        return max(self.versions(), default=0)

    def location(self, version: int | None = None) -> Folder:
        """Return the folder of a version, defaulting to the current one."""
        return (
            self.folder
            / f"{_VERSION_PREFIX}{self.version() if version is None else version}"
        )

    @contextmanager
    def replacing(self, version: int | None = None) -> Iterator[Folder]:
        """Yield a staging folder for any file format; commit it as the next or given version."""
        target_version = self.version() + 1 if version is None else version
        with self.folder.publishing(f"{_VERSION_PREFIX}{target_version}") as staging:
            yield staging

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Write a DataFrame as the next or given version."""
        with self.replacing(version) as staging:
            _write_parquet(df, staging, self.partition_by)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version, defaulting to the current one."""
        location = self.location(version)
        if not location.exists():
            raise FileNotFoundError(
                f"no such version of the table in {self.folder.path}"
            )
        schema = _read_schema(location)
        return (
            self.folder.spark.read.schema(schema)
            .parquet(location.path)
            .select(*schema.names)
        )


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table stored as numbered parts: ``part=0``, ``part=1``, ..."""

    folder: Folder
    partition_by: Sequence[str] = ()

    def parts(self) -> list[int]:
        """List the committed part numbers."""
        return self.folder.numbers(f"{_PART_COLUMN}=")

    def location(self, part: int) -> Folder:
        """Return the folder of a part."""
        return self.folder / f"{_PART_COLUMN}={part}"

    def add(
        self, write_part: Callable[[Folder], None], part: int | None = None
    ) -> None:
        """Call ``write_part`` to write the next or given part, in any format.

        Existing parts are never overwritten. A stream that numbers its parts by micro-batch
        therefore writes each batch exactly once, however often the batch is replayed.
        """
        if part is None:
            part = max(self.parts(), default=-1) + 1
        if not self.location(part).exists():
            with self.folder.publishing(f"{_PART_COLUMN}={part}") as staging:
                write_part(staging)

    def append(
        self,
        df: DataFrame,
        part: int | None = None,
        attached: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Write a DataFrame as the next or given part, unless that part already exists.

        ``attached`` sidecar tables, such as a manifest of the processed input, are committed
        atomically with the part and are hidden from readers of the main table.
        """

        def write_part(staging: Folder) -> None:
            _write_parquet(df, staging, self.partition_by)
            for name, table in (attached or {}).items():
                table.write.parquet((staging / _ATTACHED / name).path)

        self.add(write_part, part)

    def read_attached(self, name: str) -> DataFrame | None:
        """Read the named sidecar table across all parts, or return None if no part has it."""
        folders = self.folder.find(f"{_PART_COLUMN}=*/{_ATTACHED}/{name}")
        paths = [(self.folder / folder).path for folder in folders]
        return self.folder.spark.read.parquet(*paths) if paths else None

    def append_new(self, df: DataFrame, key: str) -> None:
        """Append only the rows whose key is not in the table yet."""
        if self.parts():
            df = df.join(self.read().select(key), key, "left_anti").select(*df.columns)
            # This reads only the key column, so the check is cheap when there are no new rows.
            if df.isEmpty():
                return
        self.append(df)

    def read(self, start: int = 0) -> DataFrame:
        """Read all parts numbered ``start`` or higher."""
        parts = self.parts()
        if not parts:
            raise FileNotFoundError(f"nothing has been stored in {self.folder.path}")
        selected = [part for part in parts if part >= start]
        return (
            self.read_parts(*selected)
            if selected
            else self.read_parts(parts[-1]).limit(0)
        )

    def read_parts(self, *parts: int) -> DataFrame:
        """Read the given parts without listing the files of any others."""
        schema = _read_schema(self.location(parts[0]))
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*[self.location(part).path for part in parts]).select(
            *schema.names
        )


class MergedTable:
    """A keyed merge-on-read table, partitioned by day and fed by consecutively numbered batches.

    ``combine`` reduces rows to one per key and must accept its own output as input. ``day`` is a
    date derived from the key, by default the UTC date of ``ts``. A merge writes only its own delta,
    to ``changes``. Every ``fold_every`` merges, the changed partitions are compacted into a new
    version of ``base``, whose manifest points to earlier versions for the rest. Cost therefore
    scales with the affected partitions, not with the table's history.
    """

    def __init__(
        self,
        folder: Folder,
        combine: Callable[[DataFrame], DataFrame],
        day: Column | None = None,
        fold_every: int = COMPACTION_INTERVAL,
    ) -> None:
        self._folder = folder
        self._combine = combine
        self._fold_every = fold_every
        self._day = (utc_date("ts") if day is None else day).cast("string")
        self._base = VersionedTable(folder / "base")
        self._changes = AppendOnlyTable(folder / "changes", [_DAY_COLUMN])
        self._folded = self._base.version()
        self._version_of_day: dict[str, int] = (
            self._base.location(self._folded).read_json(_DAYS_FILE)
            if self._folded
            else {}
        )

    def batches(self) -> int:
        """Return the last applied batch ID plus one, or 0 if no batch has been applied."""
        return max(self._changes.parts(), default=-1) + 1

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Merge a batch of changes. Replaying the same batch is a no-op."""
        if batch_id - self._folded >= self._fold_every:
            self._fold(batch_id)
        self._changes.append(self._filed(self._combine(changes)), batch_id)

    def days(self) -> set[str]:
        """Return the day partitions that have base rows or uncompacted changes."""
        return {*self._version_of_day, *self._changed_days(self.batches())}

    def days_of(self, df: DataFrame) -> set[str]:
        """Return the day partitions that the given rows belong to."""
        return {day for (day,) in df.select(self._day).dropna().distinct().collect()}

    def read(
        self, days: Iterable[str] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read some or all days, either as of now or as they were ``before`` the current batch.

        Only the requested days' files are listed, and only days with uncompacted changes are
        shuffled.
        """
        before = self.batches() if before is None else before
        if not before:
            raise FileNotFoundError(f"nothing has been stored in {self._folder.path}")
        schema = _read_schema(self._changes.location(before - 1))
        changes_by_day = self._changed_days(before)
        merged = []
        unmerged = []
        for day in {*self._version_of_day, *changes_by_day} if days is None else days:
            folders = changes_by_day.get(day, [])
            if version := self._version_of_day.get(day):
                folders = [
                    self._base.location(version) / f"{_DAY_COLUMN}={day}",
                    *folders,
                ]
            (unmerged if len(folders) > 1 else merged).extend(folders)

        def read_folders(folders: list[Folder]) -> DataFrame:
            reader = self._folder.spark.read.schema(schema)
            return reader.parquet(*[folder.path for folder in folders]).drop(
                _DAY_COLUMN
            )

        df = read_folders(merged)
        return df.unionByName(self._combine(read_folders(unmerged))) if unmerged else df

    def read_earlier(
        self, batch_id: int, days: Iterable[str], like: DataFrame
    ) -> DataFrame:
        """Read the given days as of the previous batch.

        For the first batch, return an empty DataFrame with the schema of ``like``.
        """
        has_previous_batch = self._changes.location(batch_id - 1).exists()
        return self.read(days, batch_id) if has_previous_batch else like.limit(0)

    def _fold(self, before: int) -> None:
        changed_days = self._changed_days(before)
        versions = {
            day: version
            for day, version in self._version_of_day.items()
            if day not in changed_days
        }
        with self._base.replacing(before) as staging:
            _write_parquet(
                self._filed(self.read(changed_days, before)), staging, [_DAY_COLUMN]
            )
            versions |= {
                name.partition("=")[2]: before
                for name in staging.find(f"{_DAY_COLUMN}=*")
            }
            staging.write_json(_DAYS_FILE, versions)
        self._folded, self._version_of_day = before, versions

    def _changed_days(self, before: int) -> dict[str, list[Folder]]:
        """Map each day to its change folders written since the last compaction."""
        folders_by_day = defaultdict(list)
        for part in map(self._changes.location, range(self._folded, before)):
            for name in part.find(f"{_DAY_COLUMN}=*"):
                folders_by_day[name.partition("=")[2]].append(part / name)
        return folders_by_day

    def _filed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_DAY_COLUMN, self._day).hint("rebalance", _DAY_COLUMN)


def write_versioned_table(
    df: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as a new version of the table in ``folder`` and read it back."""
    table = VersionedTable(folder, partition_by)
    table.write(df)
    return table.read()


def write_versioned_json(content: Any, folder: Folder, name: str) -> None:
    """Write a small JSON document as a new version in ``folder``."""
    with VersionedTable(folder).replacing() as staging:
        staging.write_json(name, content)


def _write_parquet(df: DataFrame, staging: Folder, partition_by: Sequence[str]) -> None:
    # Save the schema alongside the data because an empty partitioned write produces no data files.
    df.write.mode("append").partitionBy(*partition_by).parquet(staging.path)
    staging.write_json(_SCHEMA_FILE, df.schema.jsonValue())


def _read_schema(location: Folder) -> StructType:
    return StructType.fromJson(location.read_json(_SCHEMA_FILE))
