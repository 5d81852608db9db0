"""Extract tags, parameters and metrics from logged runs, using the last entry for each key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mizzle.functions.values import nan_to_null

FLOW_TAG = "flow_run_name"
SELECTION_METRIC = "val_f1_score"


def run_tag(key: str) -> Column:
    """Return a tag's value, or null if it is missing."""
    return _last_entry_value("tag", key)


def run_metric(key: str) -> Column:
    """Return a metric's value, or null if it is missing or NaN."""
    return nan_to_null(_last_entry_value("metric", key))


def run_param(key: str) -> Column:
    """Return a parameter's logged string value, or null if it is missing."""
    return _last_entry_value("param", key)


def integer_param(key: str) -> Column:
    """Parse a parameter as an unsigned integer; other values, such as ``None``, become null."""
    return F.regexp_substr(run_param(key), F.lit(r"\A[0-9]{1,9}\z")).cast("int")


def decimal_param(key: str) -> Column:
    """Parse a plain decimal parameter as a double; other values, such as ``sqrt``, become null."""
    return F.regexp_substr(run_param(key), F.lit(r"\A[0-9]+(?:\.[0-9]+)?\z")).cast(
        "double"
    )


def _last_entry_value(entry_type: str, key: str) -> Column:
    entries = F.filter(
        f"run_{entry_type}s", lambda entry: entry[f"{entry_type}_key"] == key
    )
    return F.try_element_at(entries, F.lit(-1))[f"{entry_type}_value"]
