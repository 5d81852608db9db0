"""Expressions for null handling, numeric parsing and safe division."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from mizzle.schema import ZERO_AS_MISSING_COLUMNS

_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that Spark aggregates ignore it."""
    return F.nanvl(value, F.lit(None).cast("double"))


def infinity_to_null(value: Column) -> Column:
    """Replace positive or negative infinity with null. Numbers that overflow parse as infinity."""
    return F.nullif(F.nullif(value, F.lit(math.inf)), F.lit(-math.inf))


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def sensor_sentinel_to_null(feature: str, value: Column) -> Column:
    """Replace 0 with null for features where it indicates a sensor failure."""
    return F.when(value != 0, value) if feature in ZERO_AS_MISSING_COLUMNS else value


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, ignoring surrounding spaces. Invalid input becomes null."""
    return F.when(text.rlike(_INTEGER), text).try_cast("bigint")


def parse_number(text: Column) -> Column:
    """Parse a finite double, ignoring surrounding spaces. Invalid input becomes null."""
    return infinity_to_null(F.when(text.rlike(_DECIMAL), text).try_cast("double"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 and null if it is null."""
    return F.when(denominator == 0, 0.0).otherwise(F.try_divide(numerator, denominator))


def to_wide_decimal(count: Column) -> Column:
    """Cast a count to decimal so that products of counts stay exact beyond 64 bits."""
    return count.cast("decimal(18,0)")


def prevent_filter_pushdown(value: Column) -> Column:
    """Prevent filter pushdown from duplicating an expensive expression.

    The optimizer pushes a filter below a projection by inlining the projected expression into the
    predicate. It cannot do that through a generator, and this one emits exactly one row per input.
    """
    return F.explode(F.array(value))
