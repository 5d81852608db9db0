"""DuckDB SQL reference queries for the ingestion jobs."""

from mizzle.plans.common_sql import (
    SERIES_COLUMN_ALIASES,
    VALID_TIMESTAMP_OBSERVATIONS,
    READING_LIST,
    TIMESTAMPED_OBSERVATIONS,
    align_to_hourly_grid,
)

GRID_OBSERVATIONS = align_to_hourly_grid(
    TIMESTAMPED_OBSERVATIONS, "station", "s_no DESC"
)

INGEST_HOURLY = (
    f"SELECT station, ts, {SERIES_COLUMN_ALIASES} FROM ({GRID_OBSERVATIONS})"
)

TIME_SLICE = f"""
SELECT * FROM ({INGEST_HOURLY})
WHERE ts BETWEEN TIMESTAMP '2006-07-15 02:00:00' AND TIMESTAMP '2006-08-14 18:00:00'"""

DEDUPE_KEEP_LAST = f"""
SELECT station, ts, s_no, {READING_LIST}, count(*) OVER slot AS n_rows,
       count(DISTINCT ({READING_LIST})) OVER slot > 1 AS conflicting
FROM ({VALID_TIMESTAMP_OBSERVATIONS})
WINDOW slot AS (PARTITION BY station, ts)
QUALIFY row_number() OVER (PARTITION BY station, ts ORDER BY s_no DESC) = 1"""

STATION_COVERAGE = f"""
WITH placed AS (
    SELECT *, date_diff('second', min(ts) OVER (PARTITION BY station), ts) AS seconds
    FROM ({TIMESTAMPED_OBSERVATIONS}))
SELECT station, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_rows,
       count(*) - count(ts) AS n_unreadable, count(ts) - count(DISTINCT ts) AS n_repeated,
       count(DISTINCT ts) FILTER (WHERE seconds % 3600 <> 0) AS n_off_grid,
       count(DISTINCT ts) FILTER (WHERE seconds % 3600 = 0) AS n_kept,
       coalesce(max(seconds) // 3600 + 1, 0) AS grid_hours, grid_hours - n_kept AS n_missing
FROM placed GROUP BY station"""

MISSING_HOURS = f"""
WITH counted AS (
    SELECT *, count(s_no) OVER (PARTITION BY station ORDER BY ts) AS readings_so_far
    FROM ({GRID_OBSERVATIONS}))
SELECT station, ts, min(ts) OVER outage AS outage_start, count(*) OVER outage AS outage_hours
FROM counted WHERE s_no IS NULL
WINDOW outage AS (PARTITION BY station, readings_so_far)"""

READING_INTERVALS = f"""
WITH instants AS (
    SELECT station, ts, max(s_no) AS s_no FROM ({VALID_TIMESTAMP_OBSERVATIONS}) GROUP BY station, ts)
SELECT *, lag(ts) OVER series AS previous_ts, lag(s_no) OVER series AS previous_s_no,
       date_diff('second', lag(ts) OVER series, ts) AS gap_seconds
FROM instants WINDOW series AS (PARTITION BY station ORDER BY ts)"""

ARRIVAL_ORDER_CHECK = f"""
WITH loaded AS (
    SELECT *, date_diff('second', ts, max(ts) OVER (PARTITION BY station ORDER BY s_no)) AS lateness
    FROM (SELECT DISTINCT station, s_no, ts FROM ({TIMESTAMPED_OBSERVATIONS})))
SELECT station, count(*) AS n_rows, count(*) - count(ts) AS n_unreadable,
       count(*) FILTER (WHERE lateness > 0) AS n_late,
       coalesce(max(lateness), 0) AS max_late_seconds,
       n_late = 0 AND n_unreadable = 0 AS is_ordered
FROM loaded GROUP BY station"""

HEAD_AND_TAIL = f"""
WITH readings AS (SELECT DISTINCT * FROM ({VALID_TIMESTAMP_OBSERVATIONS})),
ends AS (
    SELECT *, 'head' AS series_end,
           row_number() OVER (PARTITION BY station ORDER BY ts, s_no) AS row_no
    FROM readings
    UNION ALL
    SELECT *, 'tail', row_number() OVER (PARTITION BY station ORDER BY ts DESC, s_no DESC)
    FROM readings)
SELECT station, series_end, row_no::INT AS row_no, s_no, ts, {READING_LIST}
FROM ends WHERE row_no <= 5"""
