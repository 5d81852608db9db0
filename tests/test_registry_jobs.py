"""Tests for run logs, the model registry and run evaluation reports."""

import json
import random
from collections import defaultdict
from operator import itemgetter
from pathlib import Path

import pytest

from mizzle.functions.forecasts import COEFFICIENTS
from mizzle.learning.registry import ModelRegistry
from mizzle.operators import versions
from mizzle.plans import evaluation, registry
from mizzle.schema import MEASUREMENT_COLUMNS
from tests.tables import (
    START,
    column,
    hour,
    make_observation,
    records,
    run_sql,
    stopped_before_publishing,
    stored,
    write_part,
    write_tables,
)


def test_registry_keeps_one_production_version_and_supports_rollback(output):
    models = ModelRegistry(output)
    assert [models.register("m", run_id) for run_id in (70, 80, 70)] == [1, 2, 1]
    with pytest.raises(LookupError):
        models.find("m")

    models.transition("m", 1, "Production")
    models.transition("m", 2, "Production")
    assert (models.find("m"), models.stage_of("m", 1)) == ((2, 80), "Archived")
    models.transition("m", 1, "Production")
    assert models.find("m") == (1, 70)
    assert models.find("m", "Archived") == models.find("m", version=2) == (2, 80)
    with pytest.raises(ValueError, match="unknown stage"):
        models.transition("m", 1, "production")
    for method, arg in [
        ("transition", "Production"),
        ("tag", {"k": "v"}),
        ("describe", "x"),
    ]:
        with pytest.raises(LookupError, match="no version 3"):
            getattr(models, method)("m", 3, arg)


def replay_requests(requests):
    """Apply requests sequentially, yielding the outcome and state changes of each."""
    stages_by_model = defaultdict(dict)
    annotations = {}
    for request in sorted(
        requests, key=lambda row: (row["happened_at"], row["event_id"])
    ):
        name, version, kind = itemgetter("model_name", "model_version", "event_kind")(
            request
        )
        stages, archived_version, old_value = stages_by_model[name], None, None
        old_stage = stages.get(version)
        valid_by_kind = {
            "transition": request["stage"] in versions.STAGES,
            "tag": request["tag_key"],
        }
        if not valid_by_kind.get(kind, kind in ("register", "describe")):
            outcome = "invalid"
        elif (kind == "register") == (version in stages):
            outcome = "duplicate" if kind == "register" else "unknown_version"
        elif kind in ("tag", "describe"):
            key = name, version, request["tag_key"] if kind == "tag" else None
            outcome, old_value, annotations[key] = (
                "applied",
                annotations.get(key),
                request["note"],
            )
        else:
            outcome, stages[version] = "applied", (
                "None" if kind == "register" else request["stage"]
            )
            for other in stages:
                if (
                    other != version
                    and stages[other] == stages[version] == "Production"
                ):
                    archived_version, stages[other] = other, "Archived"
        production_version = next(
            (other for other in stages if stages[other] == "Production"), None
        )
        effects = (
            old_stage,
            stages.get(version),
            archived_version,
            production_version,
            old_value,
        )
        yield request["event_id"], name, version, outcome, *effects


def test_request_processing_matches_sequential_replay_and_is_idempotent(
    spark, tmp_path, output
):
    choose = random.Random(8).choice
    requests = [
        {
            "event_id": event_id,
            "happened_at": hour(event_id // 300 * 100 + choose(range(100))),
            "model_name": choose("aab"),
            "model_version": choose(range(1, 4 + event_id // 300)),
            "event_kind": choose(
                ["register", "tag", "describe", "Tag", None, *["transition"] * 5]
            ),
            "stage": choose(
                [*versions.STAGES, "Production", "Production", "production", None]
            ),
            "tag_key": choose(["description", "k", None]),
            "note": choose(["x", "y", None]),
        }
        for event_id in range(500)
    ]
    data_dir = write_tables(tmp_path, registry_events=requests[:300])
    with stopped_before_publishing("refused"):
        registry.apply_registry_requests(spark, data_dir, output.path)
    write_part(data_dir, "registry_events", requests[300:])
    expected = sorted(replay_requests(requests))
    for _ in range(2):
        outcomes_df = registry.apply_registry_requests(spark, data_dir, output.path)
        assert sorted(map(tuple, outcomes_df.collect())) == expected

    rejected_ids = [row[0] for row in expected if row[3] != "applied"]
    assert column(stored(output / "refused"), "event_id") == rejected_ids
    assert ModelRegistry(output / "registry").events().count() == len(requests) - len(
        rejected_ids
    )


def test_new_events_are_ordered_after_future_dated_events(spark, tmp_path, output):
    future_event = {"happened_at": hour(10**6), "model_name": "m", "model_version": 1}
    events = [
        {**future_event, "event_id": 8, "event_kind": "register"},
        {
            **future_event,
            "event_id": 9,
            "event_kind": "tag",
            "tag_key": "k",
            "note": "old",
        },
    ]
    data_dir = write_tables(tmp_path, registry_events=events)
    models = ModelRegistry(
        output, spark.read.parquet(f"{data_dir}/registry_events.parquet")
    )
    models.tag("m", 1, {"k": "new"})
    models.describe("m", 1, "first try")

    (actual,) = records(versions.get_version_annotations(models.events()))
    assert (actual["tag_value"], actual["description"]) == ("new", "first try")
    assert column(models.events(), "event_id") == [8, 9, 10, 11]


def test_register_best_runs_is_idempotent(spark, odd_dir, output):
    n_new = registry.register_best_runs(spark, odd_dir, output.path).count()
    assert (
        n_new > 0 and registry.register_best_runs(spark, odd_dir, output.path).isEmpty()
    )
    event_ids = column(ModelRegistry(output / "registry").events(), "event_id")
    n_before = run_sql("FROM registry_events", odd_dir).num_rows
    assert len(event_ids) == len(set(event_ids)) == n_before + n_new


def test_run_log_append_is_idempotent(spark, odd_dir, output):
    run_ids = column(registry.run_log_table(spark, odd_dir, output.path), "run_id")
    assert (
        column(registry.run_log_table(spark, odd_dir, output.path), "run_id") == run_ids
    )


def test_top_runs_supports_custom_metric_sort_order_and_tag_filter(spark, tmp_path):
    runs = [
        {
            "run_id": run_id,
            "experiment": "e",
            "started_at": START,
            "run_tags": [{"tag_key": "kind", "tag_value": f"a={run_id % 2}"}],
            "run_metrics": [{"metric_key": "log.loss", "metric_value": 10.0 - run_id}],
        }
        for run_id in range(7)
    ]
    data_dir = write_tables(tmp_path, experiment_runs=runs)
    ranked_df = registry.top_runs(
        spark, data_dir, metric="log.loss", ascending=True, n_runs=2, tag="kind=a=1"
    )
    assert column(ranked_df, "run_id", "rank_no") == [5, 3]


@pytest.mark.parametrize(
    "choice, version", [({"stage": "None"}, 2), ({"version": 1}, 1)]
)
def test_batch_scoring_selects_model_by_stage_or_version(
    spark, tmp_path, choice, version
):
    register_event = {"happened_at": START, "model_name": "A", "event_kind": "register"}
    weights = dict.fromkeys(COEFFICIENTS, 0.0)
    data_dir = write_tables(
        tmp_path,
        observations=[
            make_observation(1, 0, **dict.fromkeys(MEASUREMENT_COLUMNS, 1.0))
        ],
        registry_events=[
            dict(register_event, event_id=n, model_version=n, run_id=n) for n in (1, 2)
        ],
        saved_models=[
            dict(weights, run_id=n, station="A", intercept=n - 1.5) for n in (1, 2)
        ],
    )
    (scored,) = records(registry.batch_score_production(spark, data_dir, **choice))
    assert (scored["model_version"], scored["predicted"]) == (version, version - 1)


def test_train_test_gap_check_fails_at_exactly_ten_percent(spark, tmp_path):
    predictions = [("train", 1, 1)] + [("test", 1, 1)] * 9 + [("test", 0, 1)] * 2
    outputs = [
        {
            "run_id": 1,
            "split_name": split,
            "ts": START,
            "actual": actual,
            "predicted": predicted,
        }
        for split, actual, predicted in predictions
    ]
    gap_df = evaluation.check_train_test_gap(
        spark, write_tables(tmp_path, run_outputs=outputs)
    )
    assert column(gap_df, "outcome") == ["failed"]


def test_validation_report_includes_measured_values_and_thresholds(
    spark, odd_dir, output
):
    report_df = evaluation.model_validation_report(spark, odd_dir, output.path)
    files = Path(output.path, "validation", "v1").glob("part-*")
    runs = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert len(runs) == report_df.count()
    assert [check["threshold"] for check in runs[0]["checks"]] == [0.15, 0.7, 0.1, 0.1]
    assert all("measured" in check for run in runs for check in run["checks"])


def test_score_table_rejects_unknown_scores(spark, odd_dir):
    with pytest.raises(ValueError, match="unknown score"):
        evaluation.score_table(spark, odd_dir, score_names=["roc_auc_score"])
