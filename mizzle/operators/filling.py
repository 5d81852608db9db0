"""Missing value imputation for ordered series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizzle.functions.labels import encode_label_state, state_to_rain_code
from mizzle.functions.values import sensor_sentinel_to_null
from mizzle.operators.columns import normalize_nulls
from mizzle.operators.ordered import Ordered, earliest, following, previous, sum_before
from mizzle.schema import FEATURES, SERIES_VALUE_COLUMNS


def forward_fill(
    series: Ordered, columns: Sequence[str], keep_zeros: bool = False
) -> DataFrame:
    """Forward-fill nulls, and backfill leading nulls with the series' first value.

    Unless ``keep_zeros`` is set, sentinel zeros from a failed sensor are also replaced, but only
    from earlier rows: a series that starts with a failed sensor stays null until it recovers.
    """

    def mask_sentinel(name: str, value: Column) -> Column:
        return value if keep_zeros else sensor_sentinel_to_null(name, value)

    scan_aggs, fill_exprs = {}, {}
    for name in columns:
        current = mask_sentinel(name, F.col(name))
        prev_col = f"_before_{name}"
        first_col = f"_first_{name}"
        scan_aggs |= {prev_col: previous(current), first_col: earliest(F.col(name))}
        fill_exprs[name] = F.coalesce(
            current, F.col(prev_col), mask_sentinel(name, F.col(first_col))
        )
    return series.scan(scan_aggs).withColumns(fill_exprs).drop(*scan_aggs)


def backfill_first_rows(
    series: Ordered, columns: Sequence[str], n_rows: int
) -> DataFrame:
    """Backfill nulls in the first ``n_rows`` rows of each series, leaving other rows unchanged."""
    scan_aggs = {f"_next_{name}": following(F.col(name)) for name in columns}
    scan_aggs["_n_before"] = sum_before(F.lit(1))
    is_leading = F.col("_n_before") < n_rows
    fill_exprs = {
        name: F.coalesce(F.col(name), F.when(is_leading, F.col(f"_next_{name}")))
        for name in columns
    }
    return series.scan(scan_aggs).withColumns(fill_exprs).drop(*scan_aggs)


def impute(series: Ordered, features: Sequence[str] = FEATURES) -> DataFrame:
    """Forward-fill features and weather, encoding the filled weather as ``is_rain``."""
    return impute_coded(
        series.with_columns({"is_rain": encode_label_state(F.col("weather"))}), features
    )


def impute_coded(series: Ordered, features: Sequence[str] = FEATURES) -> DataFrame:
    """Impute a series whose ``is_rain`` already holds the output of ``encode_label_state``."""
    filled_df = forward_fill(series, [*features, "is_rain"])
    return filled_df.withColumn("is_rain", state_to_rain_code(F.col("is_rain")))


def partition_by_split(prepared_df: DataFrame) -> Ordered:
    """Partition a stored training set by station and split so fills cannot leak between them."""
    normalized_df = normalize_nulls(prepared_df, SERIES_VALUE_COLUMNS)
    return Ordered.by_serial(normalized_df, ["station", "split_name"], "row_id")


def interpolate(
    series: Ordered, linear: Sequence[str], nearest: Sequence[str] = ()
) -> DataFrame:
    """Fill nulls by time-based interpolation between the surrounding values.

    ``linear`` columns are linearly interpolated, and their trailing nulls are forward-filled.
    ``nearest`` columns take the nearest value, preferring the earlier one on ties, and are never
    extrapolated. Leading nulls are left unfilled.
    """
    ts_seconds = F.unix_seconds("ts")
    scan_aggs, fill_exprs = {}, {}
    for name in [*linear, *nearest]:
        value = F.col(name)
        observed_ts = F.when(value.isNotNull(), ts_seconds)
        neighbour_aggs = {
            f"_left_{name}": previous(value),
            f"_left_at_{name}": previous(observed_ts),
            f"_right_{name}": following(value),
            f"_right_at_{name}": following(observed_ts),
        }
        prev_value, prev_ts, next_value, next_ts = map(F.col, neighbour_aggs)
        weight = F.try_divide(ts_seconds - prev_ts, next_ts - prev_ts)
        if name in linear:
            fill_exprs[name] = F.coalesce(
                value, prev_value + (next_value - prev_value) * weight, prev_value
            )
        else:
            nearest_value = F.when(weight <= 0.5, prev_value).when(
                weight > 0.5, next_value
            )
            fill_exprs[name] = F.coalesce(value, nearest_value)
        scan_aggs |= neighbour_aggs
    return series.scan(scan_aggs).withColumns(fill_exprs).drop(*scan_aggs)


def nullify_flagged_outliers(
    series: DataFrame, flags_df: DataFrame, features: Sequence[str], how: str = "left"
) -> DataFrame:
    """Set values flagged as outliers to null in an hourly series.

    Adds ``flagged``, the sorted names of the row's flagged features, and ``n_blanked``, the number
    of those that were non-null. With ``how="inner"``, only flagged rows are returned.
    """
    row_flags_df = (
        flags_df.filter(F.col("feature").isin(*features))
        .groupBy("ts", "station")
        .agg(F.sort_array(F.collect_set("feature")).alias("flagged"))
    )
    is_flagged = {
        name: F.array_contains("flagged", name).eqNullSafe(True) for name in features
    }
    masked_cols = {
        name: F.when(~flag, F.col(name)) for name, flag in is_flagged.items()
    }
    n_nullified = sum(
        (flag & F.col(name).isNotNull()).cast("int")
        for name, flag in is_flagged.items()
    )
    joined_df = series.join(row_flags_df, ["ts", "station"], how)
    return joined_df.withColumns({"n_blanked": n_nullified, **masked_cols})
