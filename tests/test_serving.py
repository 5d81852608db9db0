"""Tests for serving and batch scoring with registered models across deployments and rollbacks."""

import math

import pytest
from pyspark.sql import functions as F

from mizzle.learning.inputs import ModelInputs
from mizzle.learning.models import LinearClassifier, RainModel
from mizzle.learning.production import ModelStore
from mizzle.learning.registry import REGISTERED_NAME
from mizzle.operators.encoding import OneHot
from mizzle.operators.scaling import Scaling
from mizzle.plans.registry import apply_registry_requests, batch_score_registered
from mizzle.sources.folders import Folder
from mizzle.sources.stores import AppendOnlyTable
from mizzle.streaming.monitoring import DailyScores, GroundTruthMatcher
from mizzle.streaming.serving import stream_forecast_service, stream_production_model
from tests.tables import (
    HEADER,
    START,
    column,
    read_csv_rows,
    hour,
    make_message,
    records,
    stopped_before_publishing,
    format_station_time,
    write_part,
    write_tables,
)

# Rain probability that run 1 predicts at a humidity of 0.7. Run 2 predicts the complement.
HUMID_RAIN_PROBABILITY = 1 / (1 + math.exp(-2))


@pytest.fixture
def models(spark, tmp_path) -> Folder:
    folder = Folder(spark, str(tmp_path / "models"))
    store = ModelStore(folder)
    inputs = ModelInputs(OneHot({}), Scaling({"humidity": 0.5}, {"humidity": 0.1}))
    for run_id, weight, horizon in [(1, 1.0, 4), (2, -1.0, 2)]:
        model = RainModel(inputs, LinearClassifier([0.0, weight], True), horizon)
        model.save(store.runs.artifacts(run_id))
    store.deploy(1, START)
    return folder


def make_humid_message(message_id: int, **fields) -> dict:
    return make_message(message_id, message_id, Humidity=0.7, **fields)


def test_alerts_reflect_deployment_and_rollback(spark, tmp_path, output, models):
    data_dir = write_tables(
        tmp_path,
        station_messages=[
            make_message(0, 0),
            make_humid_message(1),
            {**make_humid_message(2), "payload": "cut on purpose"},
        ],
        # Dummy phone numbers.
        subscribers=[
            {"subscriber_id": n, "station": "A", "phone": "+0 555 01"} for n in (1, 2)
        ],
    )
    with stopped_before_publishing("daily_scores/changes/part=1"):
        stream_forecast_service(spark, data_dir, output.path, models_dir=models.path)
    for run_id, deployed_at in [(2, hour(3)), (1, hour(6))]:
        ModelStore(models).deploy(run_id, deployed_at)
    new_messages = [
        make_humid_message(3),
        make_humid_message(5, Weather_conditions="rain"),
        make_humid_message(6),
    ]
    write_part(data_dir, "station_messages", new_messages)
    forecasts_df = stream_forecast_service(
        spark, data_dir, output.path, models_dir=models.path
    )

    assert [tuple(row.values())[3:] for row in records(forecasts_df, "message_id")] == [
        (1, None, None, 0, None),
        (1, pytest.approx(HUMID_RAIN_PROBABILITY), "rain", 2, 1),
        (2, pytest.approx(1 - HUMID_RAIN_PROBABILITY), "no rain", 0, 1),
        (2, pytest.approx(1 - HUMID_RAIN_PROBABILITY), "no rain", 0, None),
        (1, pytest.approx(HUMID_RAIN_PROBABILITY), "rain", 2, None),
    ]
    assert column(AppendOnlyTable(output / "outbox").read(), "message_id") == [
        1,
        1,
        6,
        6,
    ]
    assert column(AppendOnlyTable(output / "quarantine").read(), "payload") == [
        "cut on purpose"
    ]
    assert [row["S_No"] for row in read_csv_rows((output / "chunks").path)] == list(
        "01356"
    )
    assert column(DailyScores(output / "daily_scores").read(), "accuracy") == [0.5]


def test_stream_production_model_uses_latest_deployment(spark, tmp_path, models):
    ModelStore(models).deploy(2)
    data_dir = write_tables(tmp_path, station_messages=[make_humid_message(1)])
    (row,) = records(stream_production_model(spark, data_dir, models_dir=models.path))
    assert tuple(row.values())[3:] == (
        2,
        pytest.approx(1 - HUMID_RAIN_PROBABILITY),
        "no rain",
    )


def test_batch_scores_reflect_rollback_request(spark, tmp_path, models):
    ModelStore(models).deploy(2)
    labels = {0: "clear", 2: "rain", 4: "snow"}
    lines = [
        f"{n},{format_station_time(n)},A,,,0.7,,,,,{label}"
        for n, label in labels.items()
    ]
    file = {"file_id": 1, "station": "A", "bucket_name": "prod", "file_name": "new.csv"}
    rollback = {"event_id": 1, "happened_at": START, "model_name": REGISTERED_NAME}
    rollback |= {"model_version": 1, "event_kind": "transition", "stage": "Production"}
    files = [{**file, "file_text": "\n".join([HEADER, *lines])}]
    data_dir = write_tables(tmp_path, bucket_files=files, registry_events=[rollback])

    def score_batch(**model_filter) -> tuple:
        scored_df = batch_score_registered(
            spark, data_dir, models_dir=models.path, **model_filter
        )
        return *tuple(records(scored_df, "ts")[0].values())[2:7], column(
            scored_df, "actual", "ts"
        )

    v2_prob = pytest.approx(1 - HUMID_RAIN_PROBABILITY)
    v1_prob = pytest.approx(HUMID_RAIN_PROBABILITY)
    assert score_batch() == (
        2,
        "Production",
        hour(2),
        v2_prob,
        0,
        [1, 1, 0, None, None],
    )
    assert column(
        apply_registry_requests(spark, data_dir, models.path), "archived_version"
    ) == [2]
    assert score_batch() == (1, "Production", hour(4), v1_prob, 1, [0, *[None] * 4])
    for model_filter in ({"model_versions": [3]}, {"stages": ["Staging"]}):
        with pytest.raises(LookupError):
            score_batch(**model_filter)


def test_matched_forecast_is_removed_from_pending_state(spark, output):
    matcher = GroundTruthMatcher(output, fold_every=3)
    event_time = F.timestamp_seconds(F.col("id") * 86400)
    df = spark.range(2).withColumns(
        {
            "message_id": F.col("id"),
            **dict.fromkeys(["ts", "received_at", "forecast_for"], event_time),
        }
        | {
            "station": F.lit("A"),
            "predicted": F.lit(1),
            "weather_conditions": F.lit("rain"),
        }
    )
    batches = [(df.limit(0), df), (df.filter("id = 0"), df.limit(0)), (df, df.limit(0))]
    matched_dfs = [
        matcher.match(*batch, batch_id) for batch_id, batch in enumerate(batches, 1)
    ]
    assert [column(matched_df, "message_id") for matched_df in matched_dfs] == [
        [],
        [0],
        [1],
    ]
    assert (output / "waiting/base/v3").find("day=*") == ["day=1970-01-02"]
