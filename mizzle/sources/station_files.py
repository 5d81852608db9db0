"""Readers and parsers for station CSV files stored in a table or a folder.

The first non-empty line of a file is its header, and every later non-empty line is a *record*,
numbered ``row_no`` from 1. Fields are matched by header name, so files may reorder, omit or add
columns. The schema is fixed, never inferred.

A file is stored as *pieces*: CSV chunks that each begin with its header, numbered ``piece_no``
from 0. A file from a table is a single piece; a file on disk is split every few thousand records.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizzle.functions.csv_text import (
    field_positions,
    extract_fields,
    non_empty_lines,
    split_raw_fields,
)
from mizzle.functions.values import (
    blank_to_null,
    prevent_filter_pushdown,
    parse_integer,
    parse_number,
)
from mizzle.operators.ordered import BLOCK, Ordered, earliest, sum_before
from mizzle.schema import MEASUREMENT_COLUMNS, SOURCE_FIELDS
from mizzle.sources.folders import Folder
from mizzle.sources.tables import create_empty_df

# ``Location`` is only self-reported by each line; the actual station is the one that owns the file.
RECORD_FIELDS = {**SOURCE_FIELDS, "Location": "reported_location"}
RECORD_COLUMNS = tuple(RECORD_FIELDS.values())

_PIECE_BITS = 12
_HIDDEN_PATH_PATTERN = re.compile(r"/[_.]")
_UNCOMMITTED_PATH_PATTERN = re.compile(r"/(_temporary/|_draft-)")


def parse_text_records(pieces: DataFrame) -> DataFrame:
    """Parse each piece's ``file_text`` into records, keeping the file metadata columns.

    ``fields`` is a struct of the source fields as strings; missing and empty fields are null.
    """
    metadata_columns = [name for name in pieces.columns if name != "file_text"]
    lines = (
        pieces.select(
            *metadata_columns, non_empty_lines(F.col("file_text")).alias("_lines")
        )
        .withColumn("_positions", field_positions(F.get("_lines", 0), SOURCE_FIELDS))
        .select(
            *metadata_columns,
            "_positions",
            F.posexplode("_lines").alias("row_no", "line"),
        )
        .filter(F.col("row_no") > 0)
        .withColumn("row_no", F.shiftleft("piece_no", _PIECE_BITS) + F.col("row_no"))
    )
    # Parsing costs far more than splitting into lines, so repartition large files first.
    repartitioned = lines.drop("piece_no").repartition(
        "file_id", F.shiftright("row_no", _PIECE_BITS)
    )
    return _split_fields(repartitioned)


def read_csv_lines(folder: Folder, subfolder_glob: str | None = None) -> DataFrame:
    """Recursively read the lines of all ``.csv`` files in a folder or its matching subfolders.

    Each line carries its ``file_path`` and ``size_bytes``; ``BLOCK`` and ``position`` define the
    line order. Large files are read by several tasks. Raises if Spark would skip a file as hidden.
    """
    if not (folder.find(subfolder_glob) if subfolder_glob else folder.exists()):
        schema = f"file_path string, size_bytes long, {BLOCK} long, position long, line string"
        return create_empty_df(folder.spark, schema)
    _require_no_hidden_files(folder, subfolder_glob)
    reader = folder.spark.read.options(lineSep="\n", recursiveFileLookup=True)
    root = folder / subfolder_glob if subfolder_glob else folder
    return reader.text(root.path, pathGlobFilter="*.csv").select(
        F.col("_metadata.file_path"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("_metadata.file_block_start").alias(BLOCK),
        F.monotonically_increasing_id().alias("position"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )


def number_lines(lines: DataFrame, file_column: str = "file_path") -> DataFrame:
    """Drop empty lines, then add the file's ``header`` and a ``row_no`` (0 for the header line)."""
    ordered = Ordered(lines.filter(F.col("line") != ""), [file_column], ["position"])
    numbered = ordered.scan(
        {"header": earliest(F.col("line")), "row_no": sum_before(F.lit(1))}
    )
    return numbered.drop("position", "size_bytes")


def numbered_lines(folder: Folder) -> DataFrame:
    """Read the ``file_path``, ``header``, ``row_no`` and ``line`` of each record under a folder."""
    return number_lines(read_csv_lines(folder)).filter(F.col("row_no") > 0)


def parse_line_records(lines: DataFrame, require_all_fields: bool = False) -> DataFrame:
    """Parse numbered lines into records.

    With ``require_all_fields``, the job fails if a header is missing a source field.
    """
    positions = field_positions(F.col("header"), SOURCE_FIELDS)
    data_lines = (
        lines.filter(F.col("row_no") > 0)
        .withColumn("_positions", positions)
        .drop("header")
    )
    if require_all_fields:
        data_lines = data_lines.withColumn(
            "_positions", _validate_field_positions(F.col("_positions"))
        )
    return _split_fields(data_lines)


def group_lines_into_pieces(lines: DataFrame) -> DataFrame:
    """Group numbered lines into pieces of bounded length, keeping the file metadata columns."""
    metadata_columns = [
        name for name in lines.columns if name not in ("row_no", "line")
    ]
    piece_no = F.shiftright(F.greatest(F.col("row_no") - 1, F.lit(0)), _PIECE_BITS)
    records = F.sort_array(
        F.collect_list(F.when(F.col("row_no") > 0, F.struct("row_no", "line")))
    )
    text = F.concat_ws("\n", "header", records["line"], F.lit("")).alias("file_text")
    return (
        lines.groupBy(*metadata_columns, piece_no.alias("piece_no"))
        .agg(text)
        .drop("header")
    )


def cast_record_fields(records: DataFrame) -> DataFrame:
    """Replace the ``fields`` struct with typed columns. Invalid numbers become null."""

    def cast_field(name: str, text: Column) -> Column:
        if name in MEASUREMENT_COLUMNS:
            return parse_number(text)
        return parse_integer(text) if name == "s_no" else text

    fields = F.col("fields")
    columns = {
        name: cast_field(name, fields[field]) for field, name in RECORD_FIELDS.items()
    }
    return records.withColumns(columns).drop("fields")


def read_raw_observations(folder: Folder) -> DataFrame:
    """Read raw CSV files as an observations table. Every file must have all source fields."""
    if not folder.exists():
        raise FileNotFoundError(f"there is nothing at {folder.path}")
    records = cast_record_fields(
        parse_line_records(numbered_lines(folder), require_all_fields=True)
    )
    return records.select(*RECORD_COLUMNS).withColumnRenamed(
        "reported_location", "station"
    )


def _require_no_hidden_files(folder: Folder, subfolder_glob: str | None) -> None:
    """Raise if Spark would skip a CSV file because a path component starts with ``_`` or ``.``."""
    pattern = f"{subfolder_glob}/*" if subfolder_glob else "*"
    hidden_paths = []
    root_depth = pattern.count("/")
    while paths := folder.find(pattern):
        for path in paths:
            subpath = "/" + path.split("/", root_depth)[-1]
            if (
                path.endswith(".csv")
                and _HIDDEN_PATH_PATTERN.search(subpath)
                and not _UNCOMMITTED_PATH_PATTERN.search(subpath)
            ):
                hidden_paths.append(path)
        pattern += "/*"
    if hidden_paths:
        names = ", ".join(hidden_paths[:20])
        raise ValueError(
            f"rename {len(hidden_paths)} files in {folder.path} that Spark hides: {names}"
        )


def _validate_field_positions(positions: Column) -> Column:
    missing = [
        F.when(positions[index] == 0, field)
        for index, field in enumerate(SOURCE_FIELDS)
    ]
    message = F.concat(
        "file_path", F.lit(" lacks the columns: "), F.concat_ws(", ", *missing)
    )
    return F.when(F.array_contains(positions, 0), F.raise_error(message)).otherwise(
        positions
    )


def _split_fields(lines: DataFrame) -> DataFrame:
    fields = [
        blank_to_null(F.col("_picked")[index]).alias(field)
        for index, field in enumerate(SOURCE_FIELDS)
    ]
    return (
        lines.withColumn(
            "_raw", prevent_filter_pushdown(split_raw_fields(F.col("line")))
        )
        .withColumn("_picked", extract_fields(F.col("_raw"), F.col("_positions")))
        .withColumns(
            {"row_no": F.col("row_no").cast("bigint"), "fields": F.struct(*fields)}
        )
        .drop("line", "_positions", "_raw", "_picked")
    )
