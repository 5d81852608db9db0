"""Joins that keep partitions balanced when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizzle.operators.columns import union_by_name
from mizzle.operators.hot_keys import NUM_SALTS_COL, ROWS_PER_SALT, HotKeys
from mizzle.operators.ordered import Ordered, previous

SALT_COL = "_lane"


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    rows_per_lane: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to spread their rows across partitions.

    ``salt_by`` is a column that distinguishes rows with the same key. The number of salts scales
    with a key's row count, and only the lookup rows of hot keys are replicated. Scans ``df`` twice.
    """
    hot_keys = HotKeys(df, keys, rows_per_lane)
    row_salt = F.pmod(F.xxhash64(salt_by), NUM_SALTS_COL)
    all_salts = F.explode(F.sequence(F.lit(0), F.col(NUM_SALTS_COL) - 1))
    salted = hot_keys.with_lanes(df).withColumn(SALT_COL, row_salt).drop(NUM_SALTS_COL)
    replicated_lookup = (
        hot_keys.with_lanes(lookup).withColumn(SALT_COL, all_salts).drop(NUM_SALTS_COL)
    )
    return salted.join(replicated_lookup, [*keys, SALT_COL], how).drop(SALT_COL)


def as_of_join(
    df: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    row_order: tuple[str, str],
    change_order: tuple[str, str],
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` from the key's latest change at or before each row's timestamp.

    Each order is a timestamp column and an integer tiebreaker. A change with a null timestamp
    applies from the beginning. The two tables are unioned and forward-filled, so no row ever
    matches more than one change.
    """

    def build_sort_columns(order: tuple[str, str], is_row: bool) -> dict[str, Column]:
        return {
            "_at": F.col(order[0]),
            "_is_row": F.lit(is_row),
            "_tie": F.col(order[1]),
        }

    sort_cols = list(build_sort_columns(row_order, True))
    merged = union_by_name(
        df.withColumns(build_sort_columns(row_order, True)),
        changes.withColumns(build_sort_columns(change_order, False)).select(
            *keys, *sort_cols, value_col
        ),
    )
    forward_filled = Ordered.by_range(merged, keys, sort_cols).scan(
        {value_col: previous(F.col(value_col))}
    )
    return forward_filled.filter("_is_row").select(*df.columns, value_col)
