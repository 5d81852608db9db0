"""Parse CSV text stored in a column into lines and fields.

Spark's CSV reader binds columns by position using a single schema. Each station file has its own
header, so these helpers split lines into arrays and select fields by name.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# An unclosed quote, e.g. in a truncated line, extends to the end of the line.
_FIELD_AFTER_COMMA = r',((?:[^,"]++|"[^"]*+"?)*+)'
_QUOTED_SEGMENT = r'"((?:[^"]++|"")*+)"?'


def non_empty_lines(text: Column) -> Column:
    """Split text on LF or CRLF and drop empty lines."""
    return F.array_remove(
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def split_raw_fields(line: Column) -> Column:
    """Split a line on unquoted commas, preserving the quotes in each field."""
    quoted = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1
    )
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip enclosing quotes from a raw field and unescape doubled quotes inside them."""
    unquoted = F.replace(
        F.regexp_replace(field, _QUOTED_SEGMENT, "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(field.contains('"'), unquoted).otherwise(field)


def field_positions(header: Column, names: Iterable[str]) -> Column:
    """Return the 1-based position of each name in a header line, or 0 if it is missing."""
    header_names = F.transform(split_raw_fields(header), unquote)
    return F.array(
        *[F.array_position(header_names, name).cast("int") for name in names]
    )


def extract_fields(fields: Column, positions: Column) -> Column:
    """Return the unquoted fields at the given 1-based positions, with null for missing fields."""
    return F.transform(positions, lambda position: unquote(F.get(fields, position - 1)))
