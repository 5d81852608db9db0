"""Test helpers for writing input tables and running SQL against them."""

import csv
import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from mizzle.schema import SOURCE_FIELDS
from mizzle.sources.folders import Folder
from mizzle.sources.stores import VersionedTable
from mizzle.sources.tables import TABLE_SCHEMAS, get_table_schema

START = datetime(2016, 10, 1, tzinfo=UTC)
HEADER = ",".join(SOURCE_FIELDS)


def hour(number: float) -> datetime:
    """Return the timestamp `number` hours after START, the base time for most tests."""
    return START + timedelta(hours=number)


def format_station_time(number: float) -> str:
    """Format `hour(number)` as a station timestamp string."""
    return hour(number).isoformat(sep=" ")


def make_observation(
    s_no: int, hour_offset: float, station: str = "A", **values
) -> dict:
    """Build a raw observation record."""
    return {
        "s_no": s_no,
        "obs_time": format_station_time(hour_offset),
        "station": station,
        **values,
    }


def make_message(
    message_id: int, hour_offset: float, station: str = "A", **fields
) -> dict:
    """Build a station message received `message_id` hours after START."""
    body = {
        "S_No": message_id,
        "Timestamp": format_station_time(hour_offset),
        "Location": station,
        **fields,
    }
    return {
        "message_id": message_id,
        "received_at": hour(message_id),
        "payload": json.dumps(body),
    }


def write_part(data_dir: Path | str, table_name: str, records: list[dict]) -> Path:
    """Append records to an input table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(get_table_schema(table_name))),
        path,
    )
    return path


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables, leaving any unspecified tables empty."""
    for name in TABLE_SCHEMAS:
        write_part(data_dir, name, tables.get(name, []))
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection.sql(statement).to_arrow_table()


def records(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect rows as dictionaries with UTC timestamps, sorted by `sort_cols` if given."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_cols])
        if sort_cols
        else table
    ).to_pylist()


def column(df: DataFrame, col_name: str, *sort_cols: str) -> list:
    """Collect one column's values, sorted by `sort_cols` (default: the column itself)."""
    return [row[col_name] for row in records(df, *(sort_cols or [col_name]))]


def stored(folder: Folder) -> DataFrame:
    """Read the current version of a job's output table."""
    return VersionedTable(folder).read()


def read_csv_rows(folder: Path | str) -> list[dict]:
    """Read the rows of all CSV part files under `folder` in file order, without using Spark."""
    rows = []
    for path in sorted(Path(folder).rglob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


@contextmanager
def stopped_before_publishing(path_part: str) -> Iterator[None]:
    """Interrupt the enclosed job just before it commits a folder whose path contains `path_part`."""
    original_publishing = Folder.publishing

    @contextmanager
    def interrupt_publishing(folder: Folder, name: str) -> Iterator[Folder]:
        with original_publishing(folder, name) as staging_folder:
            yield staging_folder
            if path_part in (folder / name).path:
                raise InterruptedError("stopped by the test")

    with mock.patch.object(Folder, "publishing", interrupt_publishing):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
