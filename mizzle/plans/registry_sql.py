"""DuckDB reference queries for the run log and model registry jobs."""

from mizzle.plans.cleaning_sql import IMPUTE_HOURLY_SERIES
from mizzle.plans.common_sql import expand_template, to_utc
from mizzle.schema import FEATURES


def _lookup_run_value(entry_type: str, key: str) -> str:
    return f"list_filter(run_{entry_type}s, lambda e: e.{entry_type}_key = '{key}')[-1].{entry_type}_value"


def _metric(key: str) -> str:
    return f"nullif({_lookup_run_value('metric', key)}, 'NaN'::DOUBLE) AS {key}"


def _param(key: str, pattern: str, data_type: str) -> str:
    raw_expr = _lookup_run_value("param", key)
    validated_expr = (
        f"CASE WHEN regexp_full_match({raw_expr}, '{pattern}') THEN {raw_expr} END"
    )
    return f"({validated_expr})::{data_type} AS {key}"


RAIN_PROBABILITY = (
    f"1 / (1 + exp(-(intercept + {expand_template('w_@ * @', FEATURES, ' + ')})))"
)

_SCORED_RUNS = f"""
SELECT * FROM (
    SELECT *, {_lookup_run_value("tag", "flow_run_name")} AS flow_run_name, {_metric("val_f1_score")},
           {_metric("test_f1_score")}
    FROM experiment_runs)
WHERE val_f1_score IS NOT NULL"""
_BEST_RUN_ORDER = "ORDER BY val_f1_score DESC, started_at DESC, run_id"

TOP_RUNS = f"""
SELECT experiment, (row_number() OVER (PARTITION BY experiment {_BEST_RUN_ORDER}))::INT AS rank_no,
       run_id, val_f1_score
FROM ({_SCORED_RUNS}) QUALIFY rank_no <= 5"""

BEST_RUN_PER_FLOW = f"""
SELECT experiment, flow_run_name,
       count(*) OVER (PARTITION BY experiment, flow_run_name) AS n_candidates,
       run_id, station, val_f1_score, test_f1_score
FROM ({_SCORED_RUNS}) WHERE flow_run_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY experiment, flow_run_name {_BEST_RUN_ORDER}) = 1"""

RUN_LOG_TABLE = f"""
SELECT run_id, experiment,
       'run_' || lower(left(model_class, 1)
           || regexp_replace(substr(model_class, 2), '(\\p{{Lu}})', '_\\1', 'g')) AS run_name,
       {_param("max_depth", "[0-9]{1,9}", "INT")},
       {_param("max_features", "[0-9]+([.][0-9]+)?", "DOUBLE")},
       {_lookup_run_value("param", "class_weight")} AS class_weight,
       {_param("min_samples_leaf", "[0-9]{1,9}", "INT")},
       {_metric("train_f1_score")}, {_metric("val_f1_score")}, {_metric("test_f1_score")}
FROM experiment_runs"""

REGISTER_BEST_RUNS = f"""
WITH registrations AS (SELECT * FROM registry_events WHERE event_kind = 'register')
SELECT station AS model_name,
       ((SELECT coalesce(max(model_version), 0) FROM registrations r WHERE r.model_name = station)
        + row_number() OVER (PARTITION BY station ORDER BY started_at, run_id))::INT
           AS model_version,
       run_id, 'None' AS stage
FROM experiment_runs SEMI JOIN ({BEST_RUN_PER_FLOW}) USING (run_id)
ANTI JOIN registrations USING (run_id)"""

NUMBERED_EVENTS = f"""
SELECT * REPLACE ({to_utc("happened_at")} AS happened_at),
       row_number() OVER (ORDER BY happened_at, event_id) AS event_no
FROM registry_events"""

REGISTERED_VERSIONS = f"""
SELECT model_name, model_version, run_id, happened_at AS registered_at
FROM ({NUMBERED_EVENTS}) WHERE event_kind = 'register'
QUALIFY row_number() OVER (PARTITION BY model_name, model_version ORDER BY event_no) = 1"""

VERSION_STAGES = f"""
WITH versions AS ({REGISTERED_VERSIONS}),
moves AS (
    SELECT model_name, model_version, stage, happened_at, event_no
    FROM ({NUMBERED_EVENTS}) SEMI JOIN versions USING (model_name, model_version)
    WHERE event_kind = 'transition' AND stage IS NOT NULL),
last_moves AS (
    SELECT *, (SELECT min(other.happened_at) FROM moves other
               WHERE other.model_name = own.model_name AND other.model_version <> own.model_version
                 AND other.event_no > own.event_no
                 AND other.stage = 'Production' AND own.stage = 'Production') AS displaced_at
    FROM moves own
    QUALIFY row_number() OVER (PARTITION BY model_name, model_version ORDER BY event_no DESC) = 1)
SELECT model_name, model_version, run_id,
       CASE WHEN displaced_at IS NOT NULL THEN 'Archived' ELSE coalesce(stage, 'None') END AS stage,
       coalesce(displaced_at, happened_at, registered_at) AS stage_since
FROM versions LEFT JOIN last_moves USING (model_name, model_version)"""

LATEST_VERSIONS = f"""
SELECT model_name, stage, count(*) OVER (PARTITION BY model_name, stage) AS n_versions,
       model_version, run_id,
       coalesce(run_id IN (SELECT run_id FROM saved_models), false) AS loadable
FROM ({VERSION_STAGES})
QUALIFY row_number() OVER (PARTITION BY model_name, stage ORDER BY model_version DESC) = 1"""

VERSION_ANNOTATIONS = f"""
WITH events AS ({NUMBERED_EVENTS}),
tags AS (
    SELECT model_name, model_version, tag_key, arg_max_null(note, event_no) AS tag_value
    FROM events WHERE event_kind = 'tag' AND tag_key IS NOT NULL GROUP BY ALL),
descriptions AS (
    SELECT model_name, model_version, arg_max_null(note, event_no) AS description
    FROM events WHERE event_kind = 'describe' GROUP BY ALL)
SELECT model_name, model_version, tag_key, tag_value, description
FROM ({REGISTERED_VERSIONS}) LEFT JOIN tags USING (model_name, model_version)
LEFT JOIN descriptions USING (model_name, model_version)"""

BATCH_SCORE_PRODUCTION = f"""
SELECT h.station, ts, ts + INTERVAL 4 HOUR AS forecast_for, model_version,
       {RAIN_PROBABILITY} AS probability, (probability > 0.5)::INT AS predicted
FROM ({IMPUTE_HOURLY_SERIES}) h
JOIN ({VERSION_STAGES}) v ON v.model_name = h.station AND v.stage = 'Production'
JOIN saved_models USING (run_id)"""
