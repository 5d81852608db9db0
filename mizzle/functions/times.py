"""UTC date and time expressions, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400
MAX_OFFSET_HOURS = 18

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_OFFSET = r"[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00)"
_TIMESTAMP_PATTERN = rf"\A{_DATE}[ T]{_TIME_OF_DAY}(?:Z|{_OFFSET})?\z"
_LENGTH_WITHOUT_ZONE = len("YYYY-MM-DD HH:MM:SS")


def parse_instant(text: Column) -> Column:
    """Parse a station's timestamp string, returning null if it is invalid.

    Accepts ``YYYY-MM-DD HH:MM:SS`` with a space or ``T`` separator, optionally followed by ``Z`` or
    an offset of up to 18 hours. The time zone defaults to UTC, and the date must be valid.
    """
    utc_text = F.when(
        F.octet_length(text) == _LENGTH_WITHOUT_ZONE, F.concat(text, F.lit("Z"))
    )
    return F.when(text.rlike(_TIMESTAMP_PATTERN), utc_text.otherwise(text)).try_cast(
        "timestamp"
    )


def timestamp_literal(text: str) -> Column:
    """Convert an ISO 8601 job parameter to a timestamp literal, defaulting to UTC."""
    parsed = datetime.fromisoformat(text)
    return F.lit(parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC))


def period_index(ts: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``ts``, counted from the epoch."""
    return F.floor(F.unix_seconds(ts) / period_seconds)


def add_hours(ts: Column | str, hours: Column | int) -> Column:
    """Add the given number of hours to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(hours).cast("bigint") * (HOUR * 10**6)
    )


def seconds_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Return the seconds elapsed from ``start_ts`` to ``end_ts``."""
    return F.unix_seconds(end_ts) - F.unix_seconds(start_ts)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return a timestamp's hour of day in UTC."""
    return F.pmod(period_index(ts, HOUR), F.lit(24)).cast("int")


def calendar_fields(ts: Column | str) -> dict[str, Column]:
    """Return the UTC year, month, day and hour of a timestamp, keyed by column name."""
    date = utc_date(ts)
    return {
        "ts_year": F.year(date),
        "ts_month": F.month(date),
        "ts_day": F.dayofmonth(date),
        "ts_hour": utc_hour(ts),
    }


def format_instant(ts: Column | str) -> Column:
    """Format a timestamp as a UTC string that ``parse_instant`` can parse."""
    minute = F.pmod(period_index(ts, MINUTE), F.lit(60))
    second = F.pmod(F.unix_seconds(ts), F.lit(60))
    parts = [
        F.lpad(part.cast("string"), 2, "0") for part in (utc_hour(ts), minute, second)
    ]
    return F.concat(
        utc_date(ts).cast("string"),
        F.lit(" "),
        F.concat_ws(":", *parts),
        F.lit("+00:00"),
    )
