"""String expressions for file, folder and run names, and for label normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mizzle.functions.values import blank_to_null

# Common placeholders for missing values.
NULL_TOKENS = ("null", "none", "nan", "na", "n/a")

HASHED_NAME_MARKER = "+"

_LETTER_OR_DIGIT = r"\p{L}\p{Nd}"
_PLAIN_NUMBER = r"\A[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
_MAX_NAME_LENGTH = 100
_PORTABLE_NAME = rf"\A(?=[A-Za-z0-9])[A-Za-z0-9 ,._()-]{{1,{_MAX_NAME_LENGTH}}}\z"


def date_in_name(name: Column) -> Column:
    """Extract the first ``dddd-dd-dd`` substring from a name, or null if there is none."""
    return blank_to_null(F.regexp_extract(name, "[0-9]{4}-[0-9]{2}-[0-9]{2}", 0))


def file_suffix(name: Column) -> Column:
    """Return the extension after the last dot, or the whole name if it has no dot."""
    return F.substring_index(name, ".", -1)


def is_csv_name(name: Column) -> Column:
    """Check for the case-sensitive ``.csv`` extension that identifies a readings file."""
    return name.endswith(".csv")


def folder_name(name: Column) -> Column:
    """Return a name that is portable across file systems and not treated as hidden by readers.

    Portable names are unchanged. Others are escaped and prefixed with ``~``, which
    ``unescape_folder_name`` reverses. If the escaped name is too long, it is replaced with
    ``HASHED_NAME_MARKER`` followed by a hash. CSV files keep their extension.
    """
    url_encoded = F.replace(F.url_encode(name), F.lit("*"), F.lit("%2A"))
    escaped = F.concat(F.lit("~"), F.replace(url_encoded, F.lit("%"), F.lit("~")))
    suffix = F.when(is_csv_name(name), ".csv").otherwise("")
    hashed = F.concat(
        F.lit(HASHED_NAME_MARKER), F.substring(F.sha2(name, 256), 1, 32), suffix
    )
    safe_name = F.when(F.length(escaped) <= _MAX_NAME_LENGTH, escaped).otherwise(hashed)
    return F.when(name.rlike(_PORTABLE_NAME), name).otherwise(safe_name)


def unescape_folder_name(stored_name: Column) -> Column:
    """Reverse the escaping applied by ``folder_name``, leaving other names unchanged."""
    url_encoded = F.translate(F.substr(stored_name, F.lit(2)), "~", "%")
    unescaped = F.try_url_decode(url_encoded)
    return F.when(folder_name(unescaped) == stored_name, unescaped).otherwise(
        stored_name
    )


def decode_uri_segment(segment: Column) -> Column:
    """Decode a URI path segment into a file or folder name."""
    return F.url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))


def snake_case(name: Column) -> Column:
    """Convert camel case to snake case, adding an underscore before each non-leading capital."""
    return F.lower(F.regexp_replace(name, r"(?!\A)(\p{Lu})", "_$1"))


def base_form(label: Column) -> Column:
    """Normalize a label to lowercase letters and digits, or null if it has neither."""
    return blank_to_null(
        F.regexp_replace(F.lower(label), f"[^{_LETTER_OR_DIGIT}]+", "")
    )


def is_null_token(label: Column) -> Column:
    """Check whether a label is a placeholder for a missing value."""
    return F.lower(F.trim(label)).isin(*NULL_TOKENS)


def has_only_symbols(label: Column) -> Column:
    """Check whether a label contains no letters or digits."""
    return ~label.rlike(f"[{_LETTER_OR_DIGIT}]")


def is_numeric(text: Column) -> Column:
    """Check whether the entire string is a number in decimal or scientific notation."""
    return text.rlike(_PLAIN_NUMBER)
