"""DuckDB reference queries for the streaming forecast jobs' output after all messages arrive."""

from mizzle.plans.common_sql import (
    SERIES_COLUMN_ALIASES,
    FEATURE_LIST,
    VALID_TIMESTAMP_OBSERVATIONS,
    expand_template,
    rain_code,
)
from mizzle.plans.evaluation_sql import ACCURACY_AND_F1, CONFUSION_COUNTS
from mizzle.plans.registry_sql import (
    NUMBERED_EVENTS,
    RAIN_PROBABILITY,
    REGISTERED_VERSIONS,
)
from mizzle.schema import FEATURES
from mizzle.streaming.readings_sql import (
    ACCEPTED_READINGS,
    ARRIVAL_ORDER_WINDOW,
    NULLIFY_ZERO_READINGS,
)

_FILL_FROM_PREVIOUS = (
    "coalesce(@, CASE WHEN lag(ts) OVER turn <> ts THEN lag(@) OVER turn END) AS @"
)

FILLED_MESSAGES = f"""
WITH last_archived AS (
    SELECT station, ts, {SERIES_COLUMN_ALIASES} FROM ({VALID_TIMESTAMP_OBSERVATIONS})
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY ts DESC, s_no DESC) = 1)
SELECT received_at, message_id, station, ts, {expand_template(_FILL_FROM_PREVIOUS, FEATURES)}
FROM (SELECT {NULLIFY_ZERO_READINGS} FROM (({ACCEPTED_READINGS}) UNION ALL BY NAME FROM last_archived))
WINDOW turn AS ({ARRIVAL_ORDER_WINDOW}) QUALIFY message_id IS NOT NULL"""

_FIRST_RUNS = (
    "SELECT station, min(run_id) AS first_run FROM saved_models GROUP BY station"
)
_FORECAST_EXPRESSIONS = f"""{RAIN_PROBABILITY} AS probability,
    CASE WHEN probability > 0.5 THEN 'rain' WHEN probability <= 0.5 THEN 'no rain' END
        AS prediction"""

STREAM_SCORE = f"""
SELECT message_id, m.station, ts, {FEATURE_LIST}, {_FORECAST_EXPRESSIONS}
FROM ({FILLED_MESSAGES}) m LEFT JOIN ({_FIRST_RUNS}) USING (station)
LEFT JOIN saved_models ON run_id = first_run"""

STREAM_MODEL_REFRESH = f"""
WITH deployments AS (
    SELECT model_name, model_version, v.run_id AS deployed_run, happened_at, event_no
    FROM ({NUMBERED_EVENTS}) JOIN ({REGISTERED_VERSIONS}) v USING (model_name, model_version)
    WHERE event_kind = 'transition' AND stage = 'Production'
      AND v.run_id IN (SELECT run_id FROM saved_models)),
in_force AS (
    SELECT * FROM ({FILLED_MESSAGES})
    LEFT JOIN deployments ON model_name = station AND happened_at <= received_at
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY event_no DESC) = 1)
SELECT message_id, m.station, ts, model_version, run_id, {_FORECAST_EXPRESSIONS}
FROM in_force m LEFT JOIN ({_FIRST_RUNS}) USING (station)
LEFT JOIN saved_models ON run_id = coalesce(deployed_run, first_run)"""

STREAM_RAIN_ALERTS = f"""
SELECT message_id, subscriber_id, station, trim(phone, ' ') AS phone,
       ts + INTERVAL 4 HOUR AS rain_at, 'Dear docker, it will rain in 4 hours.' AS alert_text
FROM ({STREAM_SCORE}) JOIN subscribers USING (station)
WHERE prediction = 'rain' AND trim(phone, ' ') <> ''"""

STREAM_LABEL_BACKFILL = f"""
WITH truths AS (
    SELECT station, ts, message_id, {rain_code("weather")} AS actual
    FROM ({ACCEPTED_READINGS}) WHERE actual IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station, ts ORDER BY received_at, message_id) = 1)
SELECT p.message_id, p.station, p.ts, t.message_id AS truth_message_id,
       (prediction = 'rain')::INT AS predicted, actual, predicted = actual AS hit
FROM ({STREAM_SCORE}) p JOIN truths t ON t.station = p.station AND t.ts = p.ts + INTERVAL 4 HOUR
WHERE prediction IS NOT NULL"""

STREAM_DAILY_SCORES = f"""
SELECT *, {ACCURACY_AND_F1}
FROM (SELECT station, ts::DATE AS score_date, {CONFUSION_COUNTS}
      FROM ({STREAM_LABEL_BACKFILL}) GROUP BY ALL)"""
