"""Tests for the outputs, reports and parameters of the raw archive jobs."""

import json
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from mizzle.plans import (
    cleaning,
    data_checks,
    exports,
    ingestion,
    profiling,
    training_sets,
)
from mizzle.schema import FEATURES, MEASUREMENT_COLUMNS, SOURCE_FIELDS
from mizzle.session import session_settings
from tests.comparison import assert_same_rows
from tests.tables import (
    HEADER,
    column,
    read_csv_rows,
    hour,
    make_observation,
    records,
    run_sql,
    stored,
    format_station_time,
    write_part,
    write_tables,
)


def test_ingestion_keeps_latest_reading_and_reports_dropped_rows(
    spark, tmp_path, output
):
    rows = [
        make_observation(1, 0, temperature_c=1.0),
        make_observation(3, 2, humidity=0.5),
        make_observation(2, 2, temperature_c=9.0),
        make_observation(4, 3.5, temperature_c=7.0),
        {**make_observation(5, 0), "obs_time": "clock not set"},
    ]
    hourly_df = ingestion.ingest_hourly(
        spark, write_tables(tmp_path, observations=rows), output.path
    )

    assert column(hourly_df, "ts") == [hour(n) for n in range(4)]
    assert column(hourly_df, "temperature", "ts") == [1.0, None, None, None]
    assert column(stored(output / "quarantine"), "s_no") == [5]
    (coverage,) = records(stored(output / "coverage"))
    assert (coverage["n_off_grid"], coverage["n_repeated"], coverage["n_missing"]) == (
        1,
        1,
        2,
    )
    assert_same_rows(stored(output / "hourly"), hourly_df)


def test_exported_periods_are_sorted_by_time_and_can_be_reingested(
    spark, tiny_dir, output
):
    exports.archive_period_split(spark, tiny_dir, output.path)
    exported_df = exports.archive_period_split(
        spark, tiny_dir, output.path, development_start="1900-01-01"
    )
    periods_dir = Path(output.path, "periods", "v2")
    timestamps = [row["Timestamp"] for row in read_csv_rows(periods_dir)]
    assert timestamps == sorted(timestamps) and len(timestamps) == exported_df.count()
    assert (
        read_csv_rows(periods_dir / "period_name=production")[0]["Timestamp"] >= "2011"
    )

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        reingested_df = ingestion.ingest_hourly(spark, str(periods_dir), from_csv=True)
    assert_same_rows(reingested_df, ingestion.ingest_hourly(spark, tiny_dir))


def test_ingestion_error_names_missing_column(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(HEADER.replace(",Humidity", "") + "\n1,,A\n")
    with pytest.raises(Exception, match="raw.csv lacks the columns: Humidity"):
        ingestion.ingest_hourly(spark, str(tmp_path), from_csv=True)

    spark.range(1).write.parquet(str(tmp_path / "observations.parquet"))
    with pytest.raises(ValueError, match="observations lacks the columns: s_no"):
        ingestion.ingest_hourly(spark, str(tmp_path))


@pytest.mark.parametrize(
    "start, end, hours",
    [
        (2, 4, [2, 3, 4]),
        (1.5, 3.5, [2, 3]),
        (None, 1, [0, 1]),
        (5, None, [5, 6]),
        (9, 12, []),
    ],
)
def test_slice_bounds_are_inclusive_and_optional(spark, tmp_path, start, end, hours):
    data_dir = write_tables(
        tmp_path, observations=[make_observation(1, 0), make_observation(2, 6)]
    )
    bounds = {
        "start": start and format_station_time(start),
        "end": end and format_station_time(end),
    }
    assert column(ingestion.time_slice(spark, data_dir, **bounds), "ts") == list(
        map(hour, hours)
    )


def test_five_year_split_sizes_use_double_precision(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, observations=[make_observation(1, 0), make_observation(2, 43823)]
    )
    rates_df = training_sets.rain_rate_by_split(spark, data_dir)
    assert column(rates_df, "n_rows", "first_ts") == [30673, 4382, 8765]


@pytest.mark.parametrize("horizon", [1, 3000])
def test_horizon_and_split_fractions_are_configurable(spark, tmp_path, output, horizon):
    labels = ["rain" if n % 7 < 3 else "clear" for n in range(horizon + 4000)]
    rows = [
        make_observation(n, n, weather_conditions=label)
        for n, label in enumerate(labels)
    ]
    prepared_df = training_sets.prepare_split_dataset(
        spark,
        write_tables(tmp_path, observations=rows),
        output.path,
        horizon_hours=horizon,
        train_share=0.5,
        val_share=0.25,
    )
    assert column(prepared_df, "target_rain", "ts") == [
        label == "rain" for label in labels[horizon:]
    ]
    assert (
        spark.read.parquet(f"{output.path}/prepared/v1/split_name=val").count() == 1000
    )


@pytest.mark.parametrize(
    "wrong", [{"horizon_hours": 0}, {"train_share": 0.95}, {"val_share": -1}]
)
def test_rejects_invalid_split_parameters(spark, tiny_dir, wrong):
    with pytest.raises(ValueError):
        training_sets.prepare_split_dataset(spark, tiny_dir, **wrong)


def test_imputation_jobs_report_null_counts_before_and_after(spark, tmp_path, output):
    rows = [
        make_observation(1, 0),
        make_observation(2, 1, humidity=0.2),
        make_observation(3, 4, humidity=0.8),
    ]
    data_dir = write_tables(tmp_path, observations=rows)

    def read_humidity_null_counts() -> tuple[int, int]:
        (row,) = records(stored(output / "nulls").where("column_name = 'humidity'"))
        return row["nulls_before"], row["nulls_after"]

    exports.archive_gapless_export(spark, data_dir, output.path)
    assert read_humidity_null_counts() == (3, 0)
    assert column(stored(output / "missing_hours"), "n_missing") == [2]
    assert sorted(row["Humidity"] for row in read_csv_rows(output.path)) == [
        "0.2"
    ] * 4 + ["0.8"]

    cleaning.clean_by_interpolation(spark, data_dir, output.path)
    assert read_humidity_null_counts() == (3, 1)
    imputed_df = cleaning.impute_hourly_series(spark, data_dir, head_rows=3)
    assert column(imputed_df, "humidity", "ts") == [0.2, 0.2, 0.8, 0.8, 0.8]


def test_exported_request_payloads_match_archived_rows(spark, odd_dir, output):
    def to_payload_value(name: str, value):
        if name in MEASUREMENT_COLUMNS:
            return None if value is None or np.isnan(value) else value
        return "" if value is None else value

    requests = records(exports.export_request_json(spark, odd_dir, output.path), "s_no")
    archived_rows = run_sql("FROM observations ORDER BY s_no", odd_dir).to_pylist()
    assert [json.loads(request["payload"]) for request in requests] == [
        {
            field: to_payload_value(name, row[name])
            for field, name in SOURCE_FIELDS.items()
        }
        for row in archived_rows
    ]
    lines = column(spark.read.text(f"{output.path}/requests/v1"), "value")
    assert Counter(lines) == Counter(request["payload"] for request in requests)


def test_request_export_can_be_limited_to_first_rows_per_station(spark, odd_dir):
    first_two_sql = """SELECT s_no FROM (SELECT DISTINCT s_no, station FROM observations)
        QUALIFY row_number() OVER (PARTITION BY station ORDER BY s_no) <= 2"""
    requests_df = exports.export_request_json(spark, odd_dir, first_rows=2)
    assert_same_rows(requests_df.select("s_no"), run_sql(first_two_sql, odd_dir))


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_approximate_quartiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    archive_pdf = run_sql("FROM observations", data_dir).to_pandas()
    summaries = records(profiling.describe_measures_approx(spark, data_dir))
    assert [row["column_name"] for row in summaries] == list(MEASUREMENT_COLUMNS)
    for row in summaries:
        non_null = archive_pdf[row["column_name"]].dropna()
        assert row["n_values"] == len(non_null)
        assert (row["min_value"], row["max_value"]) == (non_null.min(), non_null.max())
        for name, quantile in [("q25", 0.25), ("q50", 0.5), ("q75", 0.75)]:
            assert (non_null < row[name]).sum() <= (quantile + 0.001) * len(
                non_null
            ) + 1
            assert (non_null <= row[name]).sum() >= (quantile - 0.001) * len(
                non_null
            ) - 1


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_approximate_distinct_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows_by_station = dict(
        list(run_sql("FROM observations", data_dir).to_pandas().groupby("station"))
    )
    relative_errors = []
    for row in records(profiling.distinct_counts_approx(spark, data_dir)):
        values = rows_by_station[row["station"]][row["column_name"]]
        non_empty = values[values != ""].dropna()
        exact_count = non_empty.nunique() + (len(non_empty) < len(values))
        assert row["n_filled"] == len(non_empty)
        absolute_error = abs(row["approx_distinct"] - exact_count)
        relative_errors.append(
            0 if absolute_error <= 2 else absolute_error / exact_count
        )
    assert len(relative_errors) == 10 * len(rows_by_station)
    assert (
        max(relative_errors) <= 0.15
        and np.mean(np.array(relative_errors) <= 0.05) >= 0.99
    )


def test_approximate_distinct_counts_ignore_duplicates_and_row_order(spark, tmp_path):
    rows = [make_observation(n, n) for n in range(30_000)]
    unique_dir = write_tables(tmp_path / "once", observations=rows)
    duplicated_dir = write_tables(tmp_path / "twice", observations=rows[::-1])
    write_part(duplicated_dir, "observations", rows[::3])
    first_df, second_df = (
        profiling.distinct_counts_approx(spark, path)
        for path in (unique_dir, duplicated_dir)
    )
    assert_same_rows(first_df.drop("n_filled"), second_df.drop("n_filled"))
    assert max(column(second_df, "n_filled")) == 40_000


def test_detects_multivariate_outlier_with_individually_plausible_values(
    spark, tmp_path
):
    rng = np.random.default_rng(3)
    rows = [
        make_observation(
            n,
            n,
            temperature_c=temperature,
            humidity=1 - temperature / 40 + rng.normal(0, 0.01),
        )
        for n, temperature in enumerate(rng.uniform(0, 30, 300))
    ]
    rows[100] = make_observation(100, 100, temperature_c=25.0, humidity=0.9)
    data_dir = write_tables(tmp_path, observations=[*rows, make_observation(999, 302)])
    scores = records(data_checks.check_outlier_samples(spark, data_dir), "ts")

    assert len(scores) == 303 and all(row["isolation"] is None for row in scores[300:])
    assert max(scores[:300], key=lambda row: row["isolation"]) is scores[100]
    assert scores[100]["is_outlier"] and sum(row["is_outlier"] for row in scores) < 5


def test_outlier_check_scores_every_hour_with_a_value_and_a_neighbour(spark, odd_dir):
    scores_pdf = data_checks.check_outlier_samples(spark, odd_dir).drop("ts").toPandas()
    has_value = scores_pdf[list(FEATURES)].notna().any(axis=1)
    has_neighbour = has_value.groupby(scores_pdf["station"]).transform("sum") > 1
    assert scores_pdf["isolation"].notna().equals(has_value & has_neighbour)


def test_failed_integrity_checks_warn_and_are_stored(spark, odd_dir, output, caplog):
    report_df = data_checks.data_integrity_report(spark, odd_dir, output.path)
    assert "fail the integrity check duplicates" in caplog.text
    assert_same_rows(stored(output / "integrity"), report_df)
