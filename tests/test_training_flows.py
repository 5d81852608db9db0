"""Tests for the jobs that compare, tune, deploy and serve models."""

from collections import Counter
from pathlib import Path

from mizzle.functions.scores import CONFUSION_CELLS
from mizzle.learning import tuning
from mizzle.learning.candidates import CANDIDATES, fit_linear_svc
from mizzle.learning.examples import Examples
from mizzle.learning.inputs import Predictors
from mizzle.learning.models import evaluate_models
from mizzle.learning.registry import REGISTERED_NAME, ModelRegistry
from mizzle.learning.tracking import RunLog, Trial
from mizzle.operators import versions
from mizzle.operators.splits import SplitConfig
from mizzle.plans import training
from mizzle.plans.buckets_sql import PROMOTED_RECORDS
from mizzle.plans.common_sql import (
    SERIES_COLUMN_ALIASES,
    expand_template,
    filled,
    align_to_hourly_grid,
    forward_fill_sensor_zeros,
)
from mizzle.plans.retraining import retrain_and_deploy
from mizzle.plans.training_sets_sql import PREPARE_SPLIT_DATASET, label_and_split_sql
from mizzle.schema import FEATURES
from mizzle.sources.stores import AppendOnlyTable
from mizzle.sources.tables import read_table
from mizzle.streaming.forecasts_sql import FILLED_MESSAGES
from mizzle.streaming.serving import stream_production_model
from tests.comparison import assert_same_rows
from tests.odd_tables import generate_edge_case_tables
from tests.tables import (
    column,
    hour,
    records,
    run_sql,
    stopped_before_publishing,
    stored,
    write_part,
    write_tables,
)

HAS_ALL_FEATURES = expand_template("@ IS NOT NULL", FEATURES, " AND ")


def examples_sql(labelled_sql: str) -> str:
    keys = "station, split_name"
    filled_sql = forward_fill_sensor_zeros(
        filled(labelled_sql, keys, "ts", FEATURES), keys, "ts"
    )
    return f"SELECT * FROM ({filled_sql}) WHERE target_rain IS NOT NULL AND {HAS_ALL_FEATURES}"


def split_sizes(labelled_sql: str, data_dir: str) -> dict[str, tuple[int, int]]:
    query = f"SELECT split_name, count(*), sum(target_rain) FROM ({examples_sql(labelled_sql)})"
    columns = run_sql(f"{query} GROUP BY ALL", data_dir).to_pydict().values()
    return {split: (n_examples, n_rain) for split, n_examples, n_rain in zip(*columns)}


def test_all_four_models_outperform_majority_class_baseline(spark, small_dir, output):
    results = records(training.train_and_compare(spark, small_dir, output.path))
    sizes = split_sizes(PREPARE_SPLIT_DATASET, small_dir)

    assert len(results) == 12
    for row in results:
        assert (row["n_examples"], row["n_rain"]) == sizes[row["split_name"]]
        rain_rate = row["n_rain"] / row["n_examples"]
        assert row["accuracy_score"] > max(rain_rate, 1 - rain_rate) + 0.05
    assert {path.name for path in Path(output.path, "models").iterdir()} == set(
        CANDIDATES
    )


def test_second_stage_fits_on_combined_train_and_validation_splits(
    spark, odd_dir, output
):
    results = records(training.two_stage_training(spark, odd_dir, output.path))
    split_expr = "if(split_name = 'test', 'test', 'train_val') AS split_name"
    sizes = split_sizes(PREPARE_SPLIT_DATASET, odd_dir)
    sizes |= split_sizes(
        f"SELECT * REPLACE ({split_expr}) FROM ({PREPARE_SPLIT_DATASET})", odd_dir
    )

    evaluated_splits = {(row["stage_no"], row["split_name"]) for row in results}
    assert evaluated_splits == {(1, "train"), (1, "val"), (2, "train_val"), (2, "test")}
    assert all(
        (row["n_examples"], row["n_rain"]) == sizes[row["split_name"]]
        for row in results
    )
    stage1, stage2 = (
        (output / f"stage_{n}/linear_svc/v1").read_json("model.json") for n in (1, 2)
    )
    assert len(results) == 16 and stage1["inputs"] != stage2["inputs"]


def test_current_weather_feature_improves_accuracy(spark, small_dir):
    results = training.compare_predictor_sets(spark, small_dir).filter(
        "split_name = 'test'"
    )
    by_set = {row["predictor_set"]: row for row in records(results)}
    assert by_set["features"]["n_inputs"] == 6 < by_set["with_month"]["n_inputs"]
    assert (
        by_set["with_weather"]["accuracy_score"] > by_set["features"]["accuracy_score"]
    )


def test_best_run_is_promoted_to_next_production_version(spark, tmp_path, output):
    base_event = {
        "happened_at": hour(0),
        "model_name": REGISTERED_NAME,
        "model_version": 4,
    }
    events = [
        {**base_event, "event_id": 1, "event_kind": "register", "run_id": 1},
        {
            **base_event,
            "event_id": 2,
            "event_kind": "transition",
            "stage": "Production",
        },
        {**base_event, "event_id": 3, "event_kind": "tag", "model_version": 9},
    ]
    data_dir = write_tables(
        tmp_path, **{**generate_edge_case_tables(), "registry_events": events}
    )
    result = training.tracked_training_to_production(spark, data_dir, output.path)
    runs = records(result, "run_name")

    (best,) = [run for run in runs if run["is_best"]]
    assert best is max(runs, key=lambda run: run["val_f1_score"]) and len(runs) == 4
    assert (best["model_version"], best["stage"]) == (5, "Production")
    assert best["reloaded_f1_score"] == best["test_f1_score"]

    registry = ModelRegistry(output / "registry")
    run_log = RunLog(output / "runs")
    assert registry.stage_of(REGISTERED_NAME, 4) == "Archived"
    _, run_id = registry.find(REGISTERED_NAME)
    registered_model = run_log.load_registered(registry, REGISTERED_NAME, version=5)
    assert registered_model.inputs == run_log.load(run_id).inputs
    assert len(run_log.artifacts(run_id).read_json("input.json")["examples"]) == 3


def test_models_are_evaluated_in_single_pass(spark, tiny_dir):
    examples = Examples.of_stored_set(read_table(spark, tiny_dir, "prepared_rows"))
    models = [CANDIDATES[name](examples) for name in ("decision_tree", "linear_svc")]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    results = evaluate_models(
        models, examples.rows.mapInArrow(count_rows, examples.rows.schema)
    )
    assert rows_read.value == examples.rows.count()
    for model, by_split in zip(models, results):
        predictions = (
            model.predict(examples.rows).filter("split_name = 'val'").collect()
        )
        counts = Counter((row.target_rain, row.predicted) for row in predictions)
        assert all(
            by_split["val"][cell] == counts[pair]
            for cell, pair in CONFUSION_CELLS.items()
        )


def test_sampled_hyperparameters_cover_search_space():
    param_sets = tuning.propose_settings(200)
    assert {p.min_samples_leaf for p in param_sets} == set(range(5, 101, 5))
    assert {p.class_weight for p in param_sets} == {"balanced", "none"}
    assert {p.max_depth for p in param_sets} == set(range(1, 31))
    assert all(0.05 <= p.max_features <= 0.8 for p in param_sets)


def test_training_rows_are_downsampled_only_when_limit_is_set(spark, tiny_dir):
    prepared = read_table(spark, tiny_dir, "prepared_rows")
    full, sampled = (
        Examples.of_stored_set(prepared, max_train_rows=n) for n in (None, 200)
    )
    assert full.n_train == full.rows.filter("split_name = 'train'").count() > 400
    assert 150 < sampled.n_train == sampled.training.count() < 250
    assert sampled.rows.count() == full.rows.count()


def test_tuning_logs_every_trial_and_marks_the_best(spark, tiny_dir, output):
    trials = records(
        training.tune_forest(spark, tiny_dir, output.path, n_trials=3), "trial_no"
    )
    assert [trial["trial_no"] for trial in trials] == [1, 2, 3]
    (best,) = [trial for trial in trials if trial["is_best"]]
    assert best is max(trials, key=lambda trial: trial["val_f1_score"])
    assert best["test_accuracy"] > 0.6
    assert len(list(Path(output.path).glob("runs/artifacts/*/model.json"))) == 3


def test_interrupted_retraining_resumes_idempotently(spark, odd_dir, output):
    for failure_point in ("runs/log", "finished_flows"):
        with stopped_before_publishing(failure_point):
            retrain_and_deploy(spark, odd_dir, output.path, n_trials=2)
    predictions = retrain_and_deploy(spark, odd_dir, output.path, n_trials=2)

    history_sql = (
        f"SELECT * FROM ({PROMOTED_RECORDS}) WHERE is_due OR bucket_name = 'dev'"
    )
    grid_sql = align_to_hourly_grid(
        history_sql, "station", "bucket_name DESC, file_name DESC, row_no DESC"
    )
    hourly_sql = f"SELECT station, ts, {SERIES_COLUMN_ALIASES} FROM ({grid_sql})"
    labelled_sql = label_and_split_sql(hourly_sql, "station")
    key_cols = ["station", "ts", "split_name", "target_rain"]
    assert_same_rows(
        predictions.select(key_cols),
        run_sql(examples_sql(labelled_sql), odd_dir).select(key_cols),
    )

    events = ModelRegistry(output / "registry").events()
    assert column(events.dropna(subset="stage"), "stage", "event_id") == [
        "Staging",
        "Production",
    ]
    (tag,) = records(versions.get_version_annotations(events))
    assert (tag["model_version"], tag["tag_key"]) == (1, "Model Tests")
    assert set(column(predictions, "model_tests")) == {tag["tag_value"]}
    assert AppendOnlyTable(output / "runs/log").read().count() == 2
    assert not stored(output / "integrity").isEmpty()
    assert retrain_and_deploy(spark, odd_dir, output.path, n_trials=2).isEmpty()


def test_require_passed_keeps_failing_model_in_staging(spark, odd_dir, output):
    predictors = Predictors(("humidity", "pressure"), ("ts_hour",))
    options = {
        "metric": "recall_score",
        "predictors": predictors,
        "rule": SplitConfig(2),
    }
    predictions = retrain_and_deploy(
        spark, odd_dir, output.path, n_trials=1, require_passed=True, **options
    )
    assert set(column(predictions, "model_tests")) == {"FAILED"}
    registry = ModelRegistry(output / "registry")
    assert registry.stage_of(REGISTERED_NAME, 1) == "Staging"
    model = RunLog(output / "runs").load_registered(
        registry, REGISTERED_NAME, version=1
    )
    assert (model.metric, model.predictors, model.horizon_hours) == (
        "recall_score",
        predictors,
        2,
    )


def test_serving_uses_latest_loadable_production_model(spark, tmp_path, output):
    tables = generate_edge_case_tables()
    messages = tables["station_messages"]
    data_dir = write_tables(tmp_path, **{**tables, "station_messages": messages[:160]})
    stream_production_model(spark, data_dir, output.path)

    registry = ModelRegistry(output / "registry")
    run_log = RunLog(output / "runs")
    predictors = Predictors(categorical=["is_rain", "ts_month"])
    examples = Examples.of_stored_set(
        read_table(spark, data_dir, "prepared_rows"), predictors
    )
    run_log.run_trials("second", [Trial(fit_linear_svc, "linear_svc")], examples)
    for run_id, batch in [
        (run_log.best_run("second"), messages[160:320]),
        (404, messages[320:]),
    ]:
        version = registry.register(REGISTERED_NAME, run_id)
        registry.transition(REGISTERED_NAME, version, "Production")
        write_part(data_dir, "station_messages", batch)
        result = stream_production_model(spark, data_dir, output.path)

    expected_sql = f"""SELECT message_id,
        if(received_at < '2016-10-01 20:00:00', 1, 2) AS model_version,
        {HAS_ALL_FEATURES} AS answered FROM ({FILLED_MESSAGES})"""
    actual = result.selectExpr(
        "message_id", "model_version", "prediction IS NOT NULL AS answered"
    )
    assert_same_rows(actual, run_sql(expected_sql, data_dir))
