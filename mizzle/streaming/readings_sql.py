"""DuckDB reference queries for the streaming readings jobs' output after all messages are processed."""

from mizzle.plans.common_sql import (
    SERIES_COLUMN_ALIASES,
    READING_LIST,
    expand_template,
    parse_timestamp_sql,
    to_utc,
)
from mizzle.schema import (
    FEATURES,
    MEASUREMENT_COLUMNS,
    READING_VALUE_COLUMNS,
    SERIES_VALUE_COLUMNS,
    SOURCE_FIELDS,
)

_EXTRACT_JSON_FIELDS = ", ".join(
    f"json_extract_string(body, '$.{field}') AS {name}_text, "
    f"coalesce(json_type(body, '$.{field}'), 'NULL') AS {name}_type"
    for field, name in SOURCE_FIELDS.items()
)
_CAST_TO_DOUBLE = "try_cast(@_text AS DOUBLE) AS @"
_IF_ACCEPTED = "CASE WHEN outcome = 'accepted' THEN @ END AS @"

VALIDATED_MESSAGES = f"""
WITH sent AS (
    SELECT message_id, {to_utc("received_at")} AS received_at, json_type(body) AS body_type, {_EXTRACT_JSON_FIELDS}
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM station_messages)),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(s_no_text, '[+-]?\\d+')
                THEN try_cast(s_no_text AS BIGINT) END AS s_no,
           station_text AS station, {parse_timestamp_sql("obs_time_text")} AS ts, {expand_template(_CAST_TO_DOUBLE, MEASUREMENT_COLUMNS)},
           nullif(weather_conditions_text, '') AS weather_conditions
    FROM sent),
decided AS (
    SELECT *,
           CASE WHEN body_type IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN s_no IS NULL OR station_type <> 'VARCHAR'
                  OR weather_conditions_type NOT IN ('NULL', 'VARCHAR')
                  OR {expand_template("(@_type <> 'NULL' AND isfinite(@) IS NOT TRUE)", MEASUREMENT_COLUMNS, " OR ")}
                THEN 'invalid'
                WHEN ts IS NULL THEN 'bad_time' ELSE 'accepted' END AS outcome
    FROM typed)
SELECT received_at, message_id, outcome,
       {expand_template(_IF_ACCEPTED, ["s_no", "station", "ts", *READING_VALUE_COLUMNS])}
FROM decided"""

ACCEPTED_MESSAGES = f"SELECT * FROM ({VALIDATED_MESSAGES}) WHERE outcome = 'accepted'"

ACCEPTED_READINGS = f"""
SELECT received_at, message_id, station, ts, {SERIES_COLUMN_ALIASES} FROM ({ACCEPTED_MESSAGES})"""

NULLIFY_ZERO_READINGS = (
    "* REPLACE (nullif(humidity, 0) AS humidity, nullif(pressure, 0) AS pressure)"
)
ARRIVAL_ORDER_WINDOW = (
    "PARTITION BY station ORDER BY received_at NULLS FIRST, message_id"
)
_EARLIER_ARRIVALS_WINDOW = (
    f"{ARRIVAL_ORDER_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)
_WITH_NEWEST_TS = f"SELECT *, max(ts) OVER ({_EARLIER_ARRIVALS_WINDOW}) AS newest_ts FROM ({ACCEPTED_READINGS})"

STREAM_INTAKE = f"SELECT * EXCLUDE (received_at) FROM ({VALIDATED_MESSAGES})"

STREAM_DEDUPE = f"""
SELECT station, ts, message_id, s_no, {READING_LIST} FROM ({ACCEPTED_MESSAGES})
QUALIFY row_number() OVER (PARTITION BY station, ts ORDER BY received_at, message_id) = 1"""

STREAM_UPSERT_READINGS = f"""
SELECT station, ts, message_id, s_no, {READING_LIST},
       count(*) OVER (PARTITION BY station, ts) AS n_messages
FROM ({ACCEPTED_MESSAGES})
QUALIFY row_number() OVER (
    PARTITION BY station, ts ORDER BY received_at DESC, message_id DESC) = 1"""

STREAM_LATE_READINGS = f"""
SELECT message_id, station, ts, newest_ts, date_diff('second', ts, newest_ts) AS late_seconds,
       ts::DATE < newest_ts::DATE AS day_closed
FROM ({_WITH_NEWEST_TS}) WHERE ts < newest_ts"""

STREAM_GAP_FILL = f"""
WITH advancing AS (
    SELECT *, lead(ts) OVER (PARTITION BY station ORDER BY ts) AS next_ts
    FROM ({_WITH_NEWEST_TS}) WHERE newest_ts IS NULL OR ts > newest_ts),
hours AS (SELECT *, unnest(range(ts, next_ts, INTERVAL 1 HOUR)) AS slot FROM advancing)
SELECT station, slot AS ts, {expand_template("CASE WHEN slot = hours.ts THEN @ END AS @", SERIES_VALUE_COLUMNS)},
       slot <> hours.ts AS is_gap
FROM hours"""

_PREVIOUS_VALUES = "last_value(@ IGNORE NULLS) OVER earlier AS known_@, last_value(@) OVER earlier AS last_@"
_IS_FORWARD_FILLED = "m.@ IS NULL AND known_@ IS NOT NULL"

STREAM_CARRY_FORWARD = f"""
SELECT message_id, station, ts, {expand_template("coalesce(@, known_@) AS @", FEATURES)},
       {expand_template(f"({_IS_FORWARD_FILLED})::INT", FEATURES, " + ")} AS n_carried,
       {expand_template(f"({_IS_FORWARD_FILLED} AND last_@ IS NULL)::INT", FEATURES, " + ")} AS n_from_older
FROM (SELECT *, {expand_template(_PREVIOUS_VALUES, FEATURES)} FROM (SELECT {NULLIFY_ZERO_READINGS} FROM ({ACCEPTED_READINGS}))
      WINDOW earlier AS ({_EARLIER_ARRIVALS_WINDOW})) m"""

STREAM_DAILY_CHUNKS = f"""
SELECT station, chunk_date, chunk_date || '_weather_dataset_raw_production.csv' AS file_name,
       count(*) AS n_rows, count(DISTINCT ts) AS n_times, min(ts) AS first_ts, max(ts) AS last_ts,
       chunk_date < max(chunk_date) OVER (PARTITION BY station) AS closed
FROM (SELECT *, ts::DATE AS chunk_date FROM ({ACCEPTED_MESSAGES})) GROUP BY station, chunk_date"""
