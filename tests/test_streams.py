"""Streaming results are independent of micro-batch boundaries and restarts."""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from mizzle.functions.forecasts import COEFFICIENTS
from mizzle.jobs import JOBS
from mizzle.schema import MEASUREMENT_COLUMNS, SOURCE_FIELDS
from mizzle.sources.stores import AppendOnlyTable
from mizzle.streaming import forecasts, readings
from mizzle.streaming.source import TriggerConfig
from tests.comparison import assert_same_rows
from tests.odd_tables import generate_edge_case_tables
from tests.statements import STATEMENTS, STREAMS
from tests.tables import (
    column,
    read_csv_rows,
    hour,
    make_message,
    make_observation,
    records,
    run_sql,
    stopped_before_publishing,
    write_part,
    write_tables,
)

ALL_MEASURES = {
    field: 1.0 for field, name in SOURCE_FIELDS.items() if name in MEASUREMENT_COLUMNS
}

# The last table each stream commits per batch. Failing there leaves the most partial output.
LAST_OUTPUT = {
    "stream_intake": "quarantine",
    "stream_dedupe": "first_arrivals",
    "stream_upsert_readings": "current_readings/changes",
    "stream_late_readings": "late_readings",
    "stream_gap_fill": "series",
    "stream_carry_forward": "filled",
    "stream_daily_chunks": "instants/changes",
    "stream_score": "predictions",
    "stream_model_refresh": "predictions",
    "stream_rain_alerts": "outbox",
    "stream_label_backfill": "matches",
    "stream_daily_scores": "daily_scores/changes",
}


def model(run_id: int, intercept: float) -> dict:
    weights = dict.fromkeys(COEFFICIENTS, 0.0)
    return {"run_id": run_id, "station": "A", **weights, "intercept": intercept}


@pytest.mark.parametrize("name", STREAMS)
def test_results_are_independent_of_batch_boundaries_and_restarts(
    spark, tmp_path, output, name
):
    tables = generate_edge_case_tables()
    messages = sorted(
        tables["station_messages"], key=lambda m: (m["received_at"], m["message_id"])
    )
    data_dir = write_tables(
        tmp_path, **{**tables, "station_messages": messages[:150][::-1]}
    )
    second_file = write_part(data_dir, "station_messages", messages[150:275])
    os.utime(second_file, (time.time() + 1,) * 2)
    with stopped_before_publishing(f"{LAST_OUTPUT[name]}/part=2"):
        JOBS[name](spark, data_dir, output.path, pace=TriggerConfig(files_per_batch=1))

    write_part(data_dir, "station_messages", messages[275:])
    expected = run_sql(STATEMENTS[name], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(JOBS[name](spark, data_dir, output.path), expected)


def test_rejected_messages_are_quarantined_with_payload_and_reason(
    spark, tmp_path, output
):
    valid_json = make_message(0, 0)["payload"]
    # Deliberately corrupted payloads and their expected outcomes.
    outcomes = {
        valid_json: "accepted",
        valid_json[:-1] + ', "S_No": "8"}': "accepted",
        valid_json + " trailing": "malformed",
        valid_json + ',{"seal":0}]}': "malformed",
        valid_json.replace('"', "'"): "malformed",
        valid_json[:-1] + ', "Remark": "\\q"}': "malformed",
        valid_json[:-1] + ",}": "malformed",
        "null": "malformed",
        '""': "malformed",
        valid_json[:-1] + ', "Humidity": NaN}': "malformed",
        valid_json[:-1] + ', "Humidity": 1e999}': "invalid",
        valid_json[:-1] + ', "Location": 1e999}': "invalid",
        valid_json[:-1] + ', "Location": {"name": "A"}}': "invalid",
        valid_json[:-1] + ', "Weather_conditions": false}': "invalid",
        valid_json[:-1]
        + ', "Location": "[7]", "Weather_conditions": "61"}': "accepted",
        json.dumps({"S_No": 1.0, "Location": "A"}): "invalid",
        json.dumps({"S_No": 1, "Location": "A"}): "bad_time",
    }
    messages = [
        {**make_message(n, 0), "payload": payload} for n, payload in enumerate(outcomes)
    ]
    data_dir = write_tables(tmp_path, station_messages=messages)
    result = readings.stream_intake(spark, data_dir, output.path)

    assert column(result, "outcome", "message_id") == list(outcomes.values())
    assert column(result, "s_no", "message_id")[:2] == [0, 8]
    quarantine = AppendOnlyTable(output / "quarantine").read()
    actual = {row["payload"]: row["outcome"] for row in records(quarantine)}
    assert actual == {
        text: outcome for text, outcome in outcomes.items() if outcome != "accepted"
    }


def test_scoring_seeds_state_from_archive_and_looks_back_one_reading(
    spark, tmp_path, output
):
    data_dir = write_tables(
        tmp_path,
        observations=[
            make_observation(1, -1, humidity=0.4),
            make_observation(2, -9, humidity=0.9),
        ],
        station_messages=[
            make_message(1, 0, Humidity=0),
            make_message(2, 1),
            make_message(3, 24, Humidity=0.7),
            make_message(4, 24),
        ],
    )
    result = forecasts.stream_score(spark, data_dir, output.path)

    assert column(result, "humidity", "message_id") == [0.4, None, 0.7, None]
    for name in ("readings", "filled", "predictions"):
        partitions = sorted(
            path.name for path in Path(output.path, name).glob("part=1/day=*")
        )
        assert partitions == ["day=2016-10-01", "day=2016-10-02"]


def test_running_stream_loads_newly_deployed_models(spark, tmp_path, output):
    def make_deployment_events(version: int, run_id: int) -> list[dict]:
        event = {
            "happened_at": hour(version + 1),
            "model_name": "A",
            "model_version": version,
        }
        return [
            dict(event, event_id=2 * version, event_kind="register", run_id=run_id),
            dict(
                event,
                event_id=2 * version + 1,
                event_kind="transition",
                stage="Production",
            ),
        ]

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not (output / f"checkpoint/commits/{batch_id}").exists():
            assert time.monotonic() < deadline and not job.done()
            time.sleep(0.1)

    messages = [make_message(n, n, **ALL_MEASURES) for n in (1, 2, 3)]
    models = [model(1, -2.0), model(2, 2.0)]
    data_dir = write_tables(
        tmp_path, station_messages=messages[:1], saved_models=models
    )
    with ThreadPoolExecutor(1) as pool:
        trigger = TriggerConfig(interval="200 milliseconds")
        job = pool.submit(
            forecasts.stream_model_refresh, spark, data_dir, output.path, pace=trigger
        )
        try:
            wait_for_batch(0)
            write_part(
                data_dir,
                "registry_events",
                make_deployment_events(1, 2) + make_deployment_events(2, 404),
            )
            staged_file = write_part(
                tmp_path / "upload", "station_messages", messages[1:]
            )
            staged_file.rename(
                Path(data_dir, "station_messages.parquet", "part-001.parquet")
            )
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()

    assert column(job.result(), "model_version", "message_id") == [None, 1, 1]
    assert column(job.result(), "prediction", "message_id") == [
        "no rain",
        "rain",
        "rain",
    ]


def test_messages_processed_with_alerts_disabled_never_alert(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path,
        station_messages=[make_message(1, 0, **ALL_MEASURES)],
        saved_models=[model(1, 2.0)],
        # Fictitious phone number.
        subscribers=[{"subscriber_id": 1, "station": "A", "phone": "+0 555 0100"}],
    )
    assert forecasts.stream_rain_alerts(
        spark, data_dir, output.path, alerts_on=False
    ).isEmpty()
    write_part(data_dir, "station_messages", [make_message(2, 1)])
    alerts = records(forecasts.stream_rain_alerts(spark, data_dir, output.path))
    assert [(alert["message_id"], alert["rain_at"]) for alert in alerts] == [
        (2, hour(5))
    ]


def test_daily_chunks_writes_one_dataset_per_station_and_day(spark, odd_dir, output):
    summary = records(readings.stream_daily_chunks(spark, odd_dir, output.path))

    counts = {}
    for dataset in Path(output.path).glob("chunks/file_name=*/station_folder=*"):
        rows = read_csv_rows(dataset)
        assert list(rows[0]) == list(SOURCE_FIELDS)
        ((station, day),) = {(row["Location"], row["Timestamp"][:10]) for row in rows}
        assert dataset.parent.name.startswith(f"file_name={day}_")
        assert (station, day) not in counts
        counts[station, day] = len(rows)
    assert counts == {
        (row["station"], str(row["chunk_date"])): row["n_rows"] for row in summary
    }


@pytest.mark.parametrize("name", ["stream_dedupe", "stream_daily_scores"])
def test_stream_starts_with_empty_source_directory(spark, tmp_path, output, name):
    tables = generate_edge_case_tables()
    for table, rows in tables.items():
        if table != "station_messages":
            write_part(tmp_path, table, rows)
    (tmp_path / "station_messages.parquet").mkdir()
    assert JOBS[name](spark, str(tmp_path), output.path).isEmpty()

    write_part(tmp_path, "station_messages", tables["station_messages"])
    result = JOBS[name](spark, str(tmp_path), output.path)
    assert_same_rows(result, run_sql(STATEMENTS[name], str(tmp_path)))


def test_out_of_order_files_are_reported(spark, tmp_path, output, caplog):
    data_dir = write_tables(
        tmp_path, station_messages=[make_message(2, 1), make_message(3, 1, "B")]
    )
    readings.stream_late_readings(spark, data_dir, output.path)
    write_part(
        data_dir, "station_messages", [make_message(1, 0), make_message(4, 2, "B")]
    )
    readings.stream_late_readings(spark, data_dir, output.path)
    assert column(
        AppendOnlyTable(output / "memory/out_of_order").read(), "station"
    ) == ["A"]
    assert "out of arrival order for 1 stations" in caplog.text
