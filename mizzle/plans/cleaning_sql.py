"""DuckDB SQL equivalents of the cleaning jobs' results."""

from mizzle.plans.common_sql import (
    FEATURE_LIST,
    expand_template,
    filled,
    rain_code,
    to_utc,
    forward_fill_sensor_zeros,
)
from mizzle.plans.ingestion_sql import INGEST_HOURLY
from mizzle.schema import FEATURES, SERIES_VALUE_COLUMNS

_FORWARD_FILLED = filled(INGEST_HOURLY, "station", "ts", SERIES_VALUE_COLUMNS)

IMPUTE_HOURLY_SERIES = f"""
SELECT station, ts, {FEATURE_LIST}, {rain_code("weather")} AS is_rain
FROM ({forward_fill_sensor_zeros(_FORWARD_FILLED, "station", "ts")})"""

_FLAGS = f"""
SELECT station, {to_utc("ts")} AS ts, list_sort(list(DISTINCT feature)) AS flagged
FROM outlier_flags WHERE feature IN ({expand_template("'@'", FEATURES)}) GROUP BY ALL"""

_NULLIFY_FLAGGED = "CASE WHEN list_contains(flagged, '@') THEN NULL ELSE @ END AS @"
_KNOWN_POINT = "CASE WHEN @ IS NOT NULL THEN {t: epoch(ts), v: @} END IGNORE NULLS"
_ADJACENT_POINTS = f"last_value({_KNOWN_POINT}) OVER up AS @_a, last_value({_KNOWN_POINT}) OVER down AS @_b"
_LINEAR_INTERPOLATION = "coalesce(@, @_a.v + (@_b.v - @_a.v) * (epoch(ts) - @_a.t) / (@_b.t - @_a.t), @_a.v) AS @"

CLEAN_BY_INTERPOLATION = f"""
WITH holed AS (
    SELECT * REPLACE ({expand_template(_NULLIFY_FLAGGED, ["humidity", "pressure"])}),
           1 - {rain_code("weather")} AS code
    FROM ({INGEST_HOURLY}) LEFT JOIN ({_FLAGS}) USING (station, ts)),
sided AS (
    SELECT *, {expand_template(_ADJACENT_POINTS, [*FEATURES, "code"])} FROM holed
    WINDOW up AS (PARTITION BY station ORDER BY ts),
           down AS (PARTITION BY station ORDER BY ts DESC)),
mended AS (
    SELECT station, ts, {expand_template(_LINEAR_INTERPOLATION, FEATURES)},
           CASE WHEN epoch(ts) - code_a.t <= code_b.t - epoch(ts) THEN code_a.v
                WHEN code_a IS NOT NULL THEN code_b.v END AS weather_code
    FROM sided)
SELECT *, lag(weather_code, 4) OVER (PARTITION BY station ORDER BY ts) AS earlier_code
FROM mended"""

FLAGGED_OUTLIER_ROWS = f"""
SELECT station, ts, {expand_template(_NULLIFY_FLAGGED, FEATURES)}, weather,
       array_to_string(flagged, ',') AS flagged_features,
       {expand_template("(list_contains(flagged, '@') AND h.@ IS NOT NULL)::INT", FEATURES, " + ")}
           AS n_blanked
FROM ({INGEST_HOURLY}) h JOIN ({_FLAGS}) USING (station, ts)"""

INCOMPLETE_ROWS = f"""
SELECT station, ts,
       concat_ws(',', {expand_template("CASE WHEN @ IS NULL THEN '@' END", SERIES_VALUE_COLUMNS)}) AS null_columns,
       {expand_template("(@ IS NULL)::INT", SERIES_VALUE_COLUMNS, " + ")} AS n_null, n_null = 7 AS all_null
FROM ({INGEST_HOURLY}) WHERE n_null > 0"""
