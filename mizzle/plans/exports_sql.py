"""DuckDB SQL reference queries for the export jobs."""

from mizzle.plans.common_sql import VALID_TIMESTAMP_OBSERVATIONS, READING_LIST, filled
from mizzle.plans.ingestion_sql import GRID_OBSERVATIONS
from mizzle.schema import READING_VALUE_COLUMNS

_PERIOD = "CASE WHEN year(ts) < 2011 THEN 'development' ELSE 'production' END"

ARCHIVE_PERIOD_SPLIT = f"""
SELECT {_PERIOD} AS period_name,
       row_number() OVER (PARTITION BY {_PERIOD} ORDER BY ts, s_no) AS row_no,
       s_no, ts, station, {READING_LIST}
FROM ({VALID_TIMESTAMP_OBSERVATIONS}) WHERE year(ts) >= 2006"""

ARCHIVE_GAPLESS_EXPORT = f"""
SELECT station, ts, {_PERIOD} AS period_name, s_no, {READING_LIST}
FROM ({filled(GRID_OBSERVATIONS, "station", "ts", ["s_no", *READING_VALUE_COLUMNS])})
WHERE year(ts) >= 2006"""
