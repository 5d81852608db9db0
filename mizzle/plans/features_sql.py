"""DuckDB SQL reference queries for the feature engineering jobs."""

from mizzle.plans.common_sql import (
    PREPARED_ROWS,
    expand_template,
    filled,
    unpivot,
    rain_code,
    forward_fill_sensor_zeros,
)
from mizzle.schema import FEATURES

_SPLIT_KEYS = "station, split_name"
_STANDARDISED = """(@ - avg(@) FILTER (WHERE split_name = 'train') OVER ())
    / coalesce(nullif(stddev_pop(@) FILTER (WHERE split_name = 'train') OVER (), 0), 1) AS z_@"""

IMPUTED_ROWS = forward_fill_sensor_zeros(
    filled(PREPARED_ROWS, _SPLIT_KEYS, "row_id", FEATURES), _SPLIT_KEYS, "row_id"
)

ENGINEER_FEATURES = f"""
SELECT row_id, station, split_name, ts, {expand_template(_STANDARDISED, FEATURES)}, target_rain
FROM ({IMPUTED_ROWS})"""

SCALER_FIT_PER_STATION = f"""
WITH training AS (SELECT * FROM ({IMPUTED_ROWS}) WHERE split_name = 'train')
SELECT station, feature, count(value) AS n_values, avg(value) AS mean_value,
       CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS scale_value
FROM ({unpivot("training", "station", FEATURES)}) GROUP BY station, feature"""

_LABELS = f"SELECT * REPLACE (nullif(weather, '') AS weather) FROM ({PREPARED_ROWS})"
_CATEGORIES = """coalesce((SELECT list(@ ORDER BY @ NULLS LAST)
    FROM (SELECT DISTINCT @ FROM coded WHERE split_name = 'train')), []) AS all_@"""

ONE_HOT_CALENDAR = f"""
WITH coded AS (
    SELECT row_id, split_name, year(ts)::INT AS ts_year, month(ts)::INT AS ts_month,
           day(ts)::INT AS ts_day, hour(ts)::INT AS ts_hour, {rain_code("weather")} AS is_rain
    FROM ({filled(_LABELS, _SPLIT_KEYS, "row_id", ["weather"])}))
SELECT row_id, ts_year, ts_month, ts_day, ts_hour, is_rain,
       list_transform(all_ts_month, lambda c: (c = ts_month)::INT) AS month_vector,
       list_transform(all_is_rain, lambda c: (c IS NOT DISTINCT FROM is_rain)::INT) AS rain_vector
FROM (SELECT *, {expand_template(_CATEGORIES, ["ts_month", "is_rain"])} FROM coded)"""

CLASS_WEIGHTS = """
SELECT station, target_rain, count(*) AS n_rows,
       sum(count(*)) OVER classes / (count(*) OVER classes * count(*)) AS weight
FROM prepared_rows WHERE split_name = 'train' AND target_rain IN (0, 1)
GROUP BY station, target_rain WINDOW classes AS (PARTITION BY station)"""
