"""The forecast service runs expensive per-row operations only on the rows that need them."""

from unittest import mock

from pyspark.sql import functions as F

from mizzle.operators import messages
from mizzle.operators.readings import (
    keep_last,
    filter_valid_timestamps,
    prune_stale_rows,
)
from mizzle.session import session_settings
from mizzle.sources import csv_datasets
from mizzle.sources.tables import read_table
from mizzle.streaming import forecaster
from mizzle.streaming.monitoring import build_rain_alerts
from tests.tables import (
    column,
    read_csv_rows,
    make_message,
    make_observation,
    records,
    write_tables,
)


def read_validated_messages(spark, data_dir: str):
    return messages.validate_messages(read_table(spark, data_dir, "station_messages"))


def test_initial_fill_sorts_only_recent_archive_rows(spark, tmp_path, output):
    archive = [make_observation(n, -n, humidity=1 / n) for n in range(2, 5000)]
    data_dir = write_tables(
        tmp_path, observations=archive, station_messages=[make_message(1, 1)]
    )
    readings_df = messages.accepted(read_validated_messages(spark, data_dir))
    with mock.patch.object(forecaster, "keep_last", wraps=keep_last) as spy:
        filled_df = forecaster.Forecaster(spark, data_dir, output).fill(readings_df, 1)
    assert column(filled_df, "humidity") == [0.5]
    assert spy.call_args.args[0].count() < 500


def test_pruning_keeps_latest_reading_with_extreme_offsets_and_invalid_timestamps(
    spark, tmp_path
):
    times = [
        "2016-03-01 00:00:00",
        "2016-03-11 11:30:00+18:00",
        "2099-02-30 00:00:00",
        None,
    ]
    rows = [
        {"s_no": n, "station": "A", "obs_time": times[n % 4]} for n in range(2, 4000)
    ]
    rows += [
        {"s_no": 0, "station": "A", "obs_time": "2016-03-09T23:45:00-18:00"},
        {"s_no": 1, "station": "B", "obs_time": "0001-01-01 00:00:00+18:00"},
    ]
    archive_df = read_table(
        spark, write_tables(tmp_path, observations=rows), "observations"
    )
    recent_df = prune_stale_rows(archive_df)
    latest_df = keep_last(
        filter_valid_timestamps(recent_df),
        ["station"],
        F.struct("ts", "s_no"),
        ["s_no"],
    )
    assert column(latest_df, "s_no") == [0, 1]
    assert times[0] not in column(recent_df, "obs_time")


def test_only_quoted_and_invalid_numbers_fall_back_to_string_parsing(spark, tmp_path):
    # Synthetic payloads covering numeric edge cases.
    literals = [
        "0.25",
        "3",
        "2E-2",
        "null",
        "1e999",
        '" 0.5"',
        '"NaN"',
        '""',
        "true",
        "[1]",
    ]
    rows = [make_message(n, n, Humidity="?") for n in range(len(literals))]
    rows = [
        {**row, "payload": row["payload"].replace('"?"', x)}
        for row, x in zip(rows, literals)
    ]
    data_dir = write_tables(tmp_path, station_messages=rows)

    def parse_humidities() -> dict:
        readings = records(messages.accepted(read_validated_messages(spark, data_dir)))
        return {literals[row["message_id"]]: row["humidity"] for row in readings}

    expected_unquoted = {"0.25": 0.25, "3": 3.0, "2E-2": 0.02, "null": None}
    assert parse_humidities() == {**expected_unquoted, '" 0.5"': 0.5}
    with mock.patch.object(
        messages, "parse_number", lambda _: F.lit(None).cast("double")
    ):
        assert parse_humidities() == expected_unquoted


def test_alert_text_is_formatted_before_subscriber_fan_out(spark, capsys):
    time_cols = {
        "ts": F.timestamp_seconds(F.lit(0)),
        "forecast_for": F.timestamp_seconds(F.lit(7200)),
    }
    forecasts_df = spark.range(1).selectExpr(
        "id AS message_id", "'A' AS station", "1 AS predicted"
    )
    # Dummy phone number.
    subscribers_df = spark.range(3).selectExpr(
        "id AS subscriber_id", "'A' AS station", "'+0' AS phone"
    )
    alerts_df = build_rain_alerts(forecasts_df.withColumns(time_cols), subscribers_df)
    alerts_df.explain()
    assert "format_string" not in capsys.readouterr().out
    assert (
        column(alerts_df, "alert_text") == ["Dear docker, it will rain in 2 hours."] * 3
    )


def test_small_partition_can_span_arrow_batches(spark, output, monkeypatch):
    monkeypatch.setattr(csv_datasets, "ROWS_PER_FILE", 4)
    df = spark.range(0, 20, numPartitions=1).selectExpr("id DIV 10 AS place", "id")
    with session_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "50"}):
        csv_datasets.write_small_partitions(df, output, ["place"])
    assert [int(row["id"]) for row in read_csv_rows(output.path)] == list(range(20))
    assert len(output.find("place=*/part-*.csv")) == 6
