"""Numeric encodings of weather labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mizzle.schema import DRY_LABELS, RAIN_LABEL

_UNKNOWN_LABEL = -1


def rain_code(label: Column) -> Column:
    """Encode rain as 1, dry labels as 0 and anything else as null, using exact matching."""
    return F.when(label == RAIN_LABEL, 1).when(label.isin(*DRY_LABELS), 0)


def encode_label_state(label: Column) -> Column:
    """Encode a label as an integer for gap filling.

    Unlike ``rain_code``, this maps unknown labels to a sentinel, so they are not treated as missing
    and are forward-filled into later gaps. Filling integers gives the same codes as filling the
    label strings, but is cheaper.
    """
    return F.when(
        label.isNotNull(), F.coalesce(rain_code(label), F.lit(_UNKNOWN_LABEL))
    )


def state_to_rain_code(state: Column) -> Column:
    """Convert the output of ``encode_label_state`` to a rain code."""
    return F.when(state != _UNKNOWN_LABEL, state)
