"""DuckDB reference queries for the training set jobs."""

from mizzle.plans.buckets_sql import TIMESTAMPED_RECORDS
from mizzle.plans.common_sql import (
    SERIES_COLUMN_ALIASES,
    FEATURE_LIST,
    PREPARED_ROWS,
    filled,
    align_to_hourly_grid,
    rain_code,
)
from mizzle.plans.ingestion_sql import INGEST_HOURLY


def label_and_split_sql(hourly_sql: str, keys: str) -> str:
    """Build SQL that adds a four-hour-ahead target to hourly series and splits them 70/10/20 by time."""
    labels_sql = filled(
        f"SELECT *, weather AS label FROM ({hourly_sql})", keys, "ts", ["label"]
    )
    return f"""
SELECT {keys}, ts,
       CASE WHEN position <= floor(0.7::DOUBLE * n) THEN 'train'
            WHEN position <= floor(0.7::DOUBLE * n) + floor(0.1::DOUBLE * n) THEN 'val'
            ELSE 'test' END AS split_name,
       {FEATURE_LIST}, weather, target_rain
FROM (SELECT *, lead({rain_code("label")}, 4) OVER series AS target_rain,
             row_number() OVER series AS position, count(*) OVER (PARTITION BY {keys}) - 4 AS n
      FROM ({labels_sql}) WINDOW series AS (PARTITION BY {keys} ORDER BY ts))
WHERE position <= n"""


PREPARE_SPLIT_DATASET = label_and_split_sql(INGEST_HOURLY, "station")

RAIN_RATE_BY_SPLIT = f"""
SELECT station, split_name, count(*) AS n_rows, count(target_rain) AS n_labelled,
       count(*) FILTER (WHERE target_rain = 1) AS n_rain,
       n_rain / nullif(n_labelled, 0) AS rain_rate, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({PREPARE_SPLIT_DATASET}) GROUP BY station, split_name"""

_FILE_KEYS = "file_id, station"
_NEW_RECORDS = f"SELECT * FROM ({TIMESTAMPED_RECORDS}) WHERE bucket_name = 'prod'"
_FILE_SERIES = f"""
SELECT {_FILE_KEYS}, ts, {SERIES_COLUMN_ALIASES} FROM ({align_to_hourly_grid(_NEW_RECORDS, _FILE_KEYS, "row_no DESC")})"""

APPEND_FILES_TO_SPLITS = f"""
SELECT row_id, file_id, station, split_name, ts, {FEATURE_LIST}, weather, target_rain
FROM (({PREPARED_ROWS}) UNION ALL BY NAME ({label_and_split_sql(_FILE_SERIES, _FILE_KEYS)}))"""

SPLIT_SET_ROUND_TRIP = f"""
SELECT * REPLACE (nullif(weather, '') AS weather) FROM ({PREPARED_ROWS})
WHERE split_name IN ('train', 'val', 'test')"""
