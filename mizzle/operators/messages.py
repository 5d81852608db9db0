"""Validation of the JSON messages posted by stations, for both batch and streaming DataFrames."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizzle.functions.times import parse_instant
from mizzle.functions.values import (
    blank_to_null,
    prevent_filter_pushdown,
    infinity_to_null,
    parse_integer,
    parse_number,
)
from mizzle.schema import MEASUREMENT_COLUMNS, READING_VALUE_COLUMNS, SOURCE_FIELDS

ARRIVAL_ORDER = ("received_at", "message_id")
READING_COLUMNS = ("s_no", "station", "ts", *READING_VALUE_COLUMNS)

_FIELD_OF = {name: field for field, name in SOURCE_FIELDS.items()}
_NUMBER_TYPES = {"s_no": "bigint", **dict.fromkeys(MEASUREMENT_COLUMNS, "double")}
_LIKE_OTHER_JSON = r"\A(?:[\[{]|(?:true|false|-?[0-9][0-9.eE+-]*|\"-?Infinity\")\z)"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def validate_messages(messages: DataFrame) -> DataFrame:
    """Assign each message an ``outcome``, and populate its reading columns if it is ``accepted``.

    A message is ``malformed`` if it is not a single JSON object, ``invalid`` if a field has the
    wrong type or ``s_no`` or ``station`` is missing, and ``bad_time`` if it has no parseable
    timestamp. Numbers may be quoted. Only rejected messages keep their ``payload``.
    """
    reading_cols = {
        "s_no": F.coalesce(_typed("s_no"), parse_integer(_text("s_no"))),
        "station": _string_field("station"),
        "ts": parse_instant(_text("obs_time")),
        **{name: _numeric_field(name) for name in MEASUREMENT_COLUMNS},
        "weather_conditions": _string_field("weather_conditions"),
    }
    type_mismatches = [
        F.col(name).isNull() & _is_field_present(name) for name in READING_VALUE_COLUMNS
    ]
    outcome = (
        F.when(F.col("_typed").isNull() & F.col("_texts").isNull(), "malformed")
        .when(
            F.greatest(
                F.col("s_no").isNull(), F.col("station").isNull(), *type_mismatches
            ),
            "invalid",
        )
        .when(F.col("ts").isNull(), "bad_time")
        .otherwise("accepted")
    )
    is_accepted = F.col("outcome") == "accepted"
    return (
        _with_parsed_fields(messages)
        .withColumns(reading_cols)
        .withColumn("outcome", prevent_filter_pushdown(outcome))
        .withColumn("weather_conditions", blank_to_null(F.col("weather_conditions")))
        .select(
            *ARRIVAL_ORDER,
            "outcome",
            F.when(~is_accepted, F.col("payload")).alias("payload"),
            *[F.when(is_accepted, F.col(name)).alias(name) for name in READING_COLUMNS],
        )
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the readings of accepted messages, with their arrival metadata."""
    return validated.filter(F.col("outcome") == "accepted").select(
        *ARRIVAL_ORDER, *READING_COLUMNS
    )


def get_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return rejected messages with their payload and rejection reason."""
    is_rejected = F.col("outcome") != "accepted"
    return validated.filter(is_rejected).select(*ARRIVAL_ORDER, "outcome", "payload")


def _with_parsed_fields(messages: DataFrame) -> DataFrame:
    """Parse the source fields into the struct ``_typed``, falling back to strings in ``_texts``.

    Parsing via strings is several times slower, and only quoted or invalid numbers need it.
    """
    typed = _with_json_struct(messages, "_typed", F.col("payload"), _NUMBER_TYPES)
    return _with_json_struct(
        typed, "_texts", F.when(F.col("_typed").isNull(), F.col("payload")), {}
    )


def _with_json_struct(
    rows: DataFrame, output_col: str, text: Column, types: Mapping[str, str]
) -> DataFrame:
    """Add a struct of the source fields; null unless ``text`` is one JSON object matching ``types``."""
    # The parser ignores content after the first value. To detect it, wrap the text in an array with
    # its own hash as a sentinel, and check that the sentinel is parsed as the second element.
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit('{"items":['), text, F.lit(',{"seal":"'), sentinel, F.lit('"}]}')
    )
    fields = ", ".join(
        f"{field} {types.get(column, 'string')}"
        for field, column in SOURCE_FIELDS.items()
    )
    schema = f"items array<struct<{fields}, seal string>>, corrupt string"
    parsed = prevent_filter_pushdown(F.from_json(wrapped, schema, _STRICT_JSON))
    first_item, second_item = (F.get("_parsed.items", index) for index in (0, 1))
    is_valid = F.col("_parsed.corrupt").isNull() & (
        second_item["seal"] == sentinel.cast("string")
    )
    valid_struct = prevent_filter_pushdown(F.when(is_valid, first_item))
    return (
        rows.withColumn("_parsed", parsed)
        .withColumn(output_col, valid_struct)
        .drop("_parsed")
    )


def _typed(name: str) -> Column:
    return F.col("_typed")[_FIELD_OF[name]]


def _text(name: str) -> Column:
    """Return a field's string value, or the JSON text of any other value not parsed as a number."""
    text = F.col("_texts")[_FIELD_OF[name]]
    return text if name in _NUMBER_TYPES else F.coalesce(_typed(name), text)


def _is_field_present(name: str) -> Column:
    return _typed(name).isNotNull() | _text(name).isNotNull()


def _numeric_field(name: str) -> Column:
    return F.coalesce(infinity_to_null(_typed(name)), parse_number(_text(name)))


def _string_field(name: str) -> Column:
    """Return a field's value if it is a string, else null. Only ambiguous values are reparsed."""
    field = _FIELD_OF[name]
    json_type = F.schema_of_variant(F.from_json("payload", f"{field} variant")[field])
    return F.when(
        ~_text(name).rlike(_LIKE_OTHER_JSON) | (json_type == "STRING"), _text(name)
    )
