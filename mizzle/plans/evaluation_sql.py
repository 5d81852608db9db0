"""DuckDB SQL reference queries for the evaluation jobs."""

from mizzle.plans.cleaning_sql import IMPUTE_HOURLY_SERIES
from mizzle.plans.common_sql import expand_template, unpivot

CONFUSION_COUNTS = """count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp,
    count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS fp,
    count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS fn,
    count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS tn"""
ACCURACY_AND_F1 = """(tp + tn) / (tp + fp + fn + tn) AS accuracy,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1"""

_METRIC_FRACTIONS = {
    "accuracy_score": ("tp + tn", "tp + fp + fn + tn"),
    "precision_score": ("tp", "tp + fp"),
    "recall_score": ("tp", "tp + fn"),
    "f1_score": ("2 * tp", "2 * tp + fp + fn"),
}
_SCORES = ", ".join(
    f"round_even(1000 * ({numerator}) / greatest({denominator}, 1), 0) / 1000 AS {name}"
    for name, (numerator, denominator) in _METRIC_FRACTIONS.items()
)
_VALID_OUTPUTS = (
    "SELECT * FROM run_outputs WHERE actual IN (0, 1) AND predicted IN (0, 1)"
)
_COUNTS = f"SELECT run_id, split_name, {CONFUSION_COUNTS} FROM ({_VALID_OUTPUTS}) GROUP BY ALL"
_RUNS = "SELECT DISTINCT run_id FROM run_outputs"
_OUTPUTS_WITH_PROBABILITY = """
SELECT * FROM run_outputs WHERE actual IN (0, 1) AND probability BETWEEN 0 AND 1
    AND NOT isnan(probability)"""


def _outcome(metric: str, pass_condition: str) -> str:
    return f"""CASE WHEN {metric} IS NULL THEN 'not_run' WHEN {pass_condition} THEN 'passed'
        ELSE 'failed' END AS outcome"""


CLASSIFICATION_SCORES = f"SELECT *, {_SCORES} FROM ({_COUNTS})"

_SPLIT_SCORE = "max(value) FILTER (WHERE split_name = '@') AS @_score"

SCORE_TABLE = f"""
WITH parts AS (
    SELECT run_id, nullif(split_name, 'train_val') AS split_name, actual, predicted FROM ({_VALID_OUTPUTS})
    UNION ALL
    SELECT run_id, 'train_val', actual, predicted FROM ({_VALID_OUTPUTS})
    WHERE split_name IN ('train', 'val')),
scores AS (
    SELECT *, {_SCORES} FROM (SELECT run_id, split_name, {CONFUSION_COUNTS} FROM parts GROUP BY ALL))
SELECT run_id, score_name, model_class, {expand_template(_SPLIT_SCORE, ["train", "val", "train_val", "test"])}
FROM ({unpivot("scores", "run_id, split_name", _METRIC_FRACTIONS, "score_name")})
LEFT JOIN experiment_runs USING (run_id) GROUP BY ALL"""

CONFUSION_MATRIX = f"""
WITH cells AS (
    SELECT run_id, split_name, unnest([1, 0, 1, 0]) AS actual, unnest([1, 1, 0, 0]) AS predicted,
           unnest([tp, fp, fn, tn]) AS n_rows
    FROM ({_COUNTS}))
SELECT *,
       n_rows / greatest(sum(n_rows) OVER (PARTITION BY run_id, split_name, actual), 1)
           AS share_of_actual,
       n_rows / greatest(sum(n_rows) OVER (PARTITION BY run_id, split_name, predicted), 1)
           AS share_of_predicted,
       n_rows / sum(n_rows) OVER (PARTITION BY run_id, split_name) AS share_of_all
FROM cells"""

PERSISTENCE_BY_HORIZON = f"""
WITH coded AS (SELECT * FROM ({IMPUTE_HOURLY_SERIES}) WHERE is_rain IS NOT NULL),
pairs AS (
    SELECT now.station, horizon_hours, now.is_rain AS predicted, later.is_rain AS actual
    FROM (SELECT *, unnest([1, 2, 4, 8, 24]) AS horizon_hours FROM coded) now
    JOIN coded later ON later.station = now.station AND later.ts = now.ts + to_hours(horizon_hours))
SELECT station, horizon_hours, tp + fp + fn + tn AS n_pairs, {ACCURACY_AND_F1}
FROM (SELECT station, horizon_hours, {CONFUSION_COUNTS} FROM pairs GROUP BY ALL)"""

CHECK_TRAIN_TEST_GAP = f"""
WITH f1 AS (
    SELECT run_id, split_name, 2 * tp::HUGEINT AS top, greatest(2 * tp + fp + fn, 1) AS bottom
    FROM ({_COUNTS}))
SELECT r.run_id, a.top / a.bottom AS train_f1, b.top / b.bottom AS test_f1,
       (train_f1 - test_f1) / nullif(train_f1, 0) AS relative_drop,
       {_outcome("relative_drop", "10 * b.top * a.bottom > 9 * a.top * b.bottom")}
FROM ({_RUNS}) r
LEFT JOIN f1 a ON a.run_id = r.run_id AND a.split_name = 'train'
LEFT JOIN f1 b ON b.run_id = r.run_id AND b.split_name = 'test'"""

CHECK_ROC_AUC = f"""
WITH ranked AS (
    SELECT *, rank() OVER ascending + count(*) OVER ascending AS twice_mid_rank
    FROM ({_OUTPUTS_WITH_PROBABILITY})
    WINDOW ascending AS (PARTITION BY run_id, split_name ORDER BY probability))
SELECT run_id, split_name, count(*) FILTER (WHERE actual = 1) AS n_rain,
       count(*) FILTER (WHERE actual = 0) AS n_dry,
       (sum(actual * twice_mid_rank) - n_rain * (n_rain + 1))
           / nullif(2 * n_rain * n_dry, 0) AS auc,
       {_outcome("auc", "auc > 0.7")}
FROM (SELECT DISTINCT run_id, split_name FROM run_outputs)
LEFT JOIN ranked USING (run_id, split_name) GROUP BY run_id, split_name"""

ROC_CURVE = f"""
SELECT DISTINCT run_id, split_name, probability AS threshold,
       (sum(actual) OVER from_top)::BIGINT AS tp, (sum(1 - actual) OVER from_top)::BIGINT AS fp,
       tp / nullif(sum(actual) OVER whole, 0) AS true_positive_rate,
       fp / nullif(sum(1 - actual) OVER whole, 0) AS false_positive_rate
FROM ({_OUTPUTS_WITH_PROBABILITY})
WINDOW whole AS (PARTITION BY run_id, split_name),
       from_top AS (PARTITION BY run_id, split_name ORDER BY probability DESC)"""

CHECK_CALIBRATION = f"""
SELECT run_id, split_name, least(floor(10 * probability), 9)::INT AS bin_no, count(*) AS n_rows,
       avg(probability) AS mean_probability, avg(actual) AS rain_rate, max(brier) AS brier_score
FROM (SELECT *, avg((probability - actual) ^ 2) OVER (PARTITION BY run_id, split_name) AS brier
      FROM ({_OUTPUTS_WITH_PROBABILITY}))
GROUP BY ALL"""

_SPLIT_SCORE_COUNT = "count(score) FILTER (WHERE split_name = '@')"

CHECK_PREDICTION_DRIFT = f"""
WITH scores AS (
    SELECT *, CASE WHEN probability BETWEEN 0 AND 1 AND NOT isnan(probability) THEN probability
                   WHEN predicted IN (0, 1) THEN predicted END AS score
    FROM run_outputs),
shares AS (
    SELECT run_id,
           {expand_template(_SPLIT_SCORE_COUNT + " OVER so_far AS @", ["train", "test"])},
           {expand_template(_SPLIT_SCORE_COUNT + " OVER run AS n_@", ["train", "test"])}
    FROM scores WINDOW so_far AS (PARTITION BY run_id ORDER BY score), run AS (PARTITION BY run_id))
SELECT run_id, n_train, n_test,
       max(abs(train * n_test - test * n_train)) / nullif(n_train * n_test, 0) AS drift,
       {_outcome("drift", "drift < 0.15")}
FROM shares GROUP BY run_id, n_train, n_test"""

CHECK_SIMPLE_MODEL = f"""
WITH usual AS (
    SELECT run_id, (2 * sum(actual) > count(*))::INT AS baseline_class
    FROM ({_VALID_OUTPUTS}) WHERE split_name = 'train' GROUP BY run_id)
SELECT run_id, baseline_class, count(actual) AS n_test,
       count(*) FILTER (WHERE actual = predicted) AS model_hits,
       CASE WHEN baseline_class IS NOT NULL
            THEN count(*) FILTER (WHERE actual = baseline_class) END AS baseline_hits,
       (model_hits - baseline_hits) / nullif(n_test - baseline_hits, 0) AS gain,
       {_outcome("gain", "gain > 0.1")}
FROM ({_RUNS}) LEFT JOIN usual USING (run_id)
LEFT JOIN ({_VALID_OUTPUTS} AND split_name = 'test') USING (run_id)
GROUP BY run_id, baseline_class"""

_OUTCOME_COUNT = "(count(*) FILTER (WHERE outcome = '@'))::INT AS n_@"

MODEL_VALIDATION_REPORT = f"""
WITH outcomes AS (
    SELECT run_id, 'check_prediction_drift' AS name, outcome FROM ({CHECK_PREDICTION_DRIFT})
    UNION ALL
    SELECT run_id, 'check_roc_auc',
           coalesce(max(outcome) FILTER (WHERE split_name = 'test'), 'not_run')
    FROM ({CHECK_ROC_AUC}) GROUP BY run_id
    UNION ALL SELECT run_id, 'check_simple_model', outcome FROM ({CHECK_SIMPLE_MODEL})
    UNION ALL SELECT run_id, 'check_train_test_gap', outcome FROM ({CHECK_TRAIN_TEST_GAP}))
SELECT run_id, {expand_template(_OUTCOME_COUNT, ["passed", "failed", "not_run"])},
       coalesce(string_agg(name, ',' ORDER BY name) FILTER (WHERE outcome = 'failed'), '')
           AS failed_checks,
       CASE WHEN n_passed = 4 THEN 'PASSED' ELSE 'FAILED' END AS verdict
FROM outcomes GROUP BY run_id"""
