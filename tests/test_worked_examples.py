"""Small edge-case tests with hand-calculated expected results."""

import math

import pytest
from pytest import approx

from mizzle.functions.forecasts import COEFFICIENTS
from mizzle.jobs import JOBS
from mizzle.schema import MEASUREMENT_COLUMNS, SOURCE_FIELDS
from tests.tables import (
    START,
    hour,
    make_message,
    make_observation,
    records,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a job and returns the selected columns as sorted row tuples."""

    def run_job(name: str, columns: str, where: str = "true", **tables) -> list[tuple]:
        result = JOBS[name](spark, write_tables(tmp_path / name, **tables)).filter(
            where
        )
        column_names = columns.split()
        return [
            tuple(row.values())
            for row in records(result.select(*column_names), *column_names)
        ]

    return run_job


def make_run_outputs(run_id: int, split: str, *rows: tuple) -> list[dict]:
    base_row = {"run_id": run_id, "split_name": split, "ts": START}
    return [
        base_row | dict(zip(["actual", "probability", "predicted"], row))
        for row in rows
    ]


def test_roc_auc_counts_ties_as_half_and_fails_at_threshold(run):
    negatives = [(0, prob) for prob in (0.0, 0.1, 0.1, 0.5, 1.0, 1.5, math.nan, None)]
    rows = make_run_outputs(
        1, "test", (1, 0.5), (2, 0.9), *negatives
    ) + make_run_outputs(2, "test", (1, 0.9))
    assert run(
        "check_roc_auc", "run_id n_rain n_dry auc outcome", run_outputs=rows
    ) == [
        (1, 1, 5, approx(3.5 / 5), "failed"),
        (2, 1, 0, None, "not_run"),
    ]
    curve = run("roc_curve", "threshold tp fp", "run_id = 1", run_outputs=rows)
    assert curve == [(0.0, 1, 5), (0.1, 1, 4), (0.5, 1, 2), (1.0, 0, 1)]


def test_prediction_drift_fails_at_threshold_and_falls_back_to_predicted_class(run):
    rows = make_run_outputs(1, "train", *[(0, 0.2)] * 7, *[(0, 0.8)] * 13)
    rows += make_run_outputs(1, "test", (0, 0.2), *[(0, 0.8)] * 4, (0, None, 7))
    rows += make_run_outputs(2, "train", (0, 1.0)) + make_run_outputs(
        2, "test", (0, math.nan, 1)
    )
    rows += make_run_outputs(3, "val", (0, 0.5))
    assert run(
        "check_prediction_drift", "run_id n_test drift outcome", run_outputs=rows
    ) == [
        (1, 5, approx(7 / 20 - 1 / 5), "failed"),
        (2, 1, 0.0, "passed"),
        (3, 0, None, "not_run"),
    ]


def test_calibration_assigns_probability_one_to_last_bin(run):
    rows = make_run_outputs(
        1, "val", (1, 1.0), (0, 0.9), (0, 0.1), (1, 0.0), (1, 1.1), (None, 0.5)
    )
    brier = approx((0 + 0.81 + 0.01 + 1) / 4)
    columns = "bin_no n_rows mean_probability rain_rate brier_score"
    assert run("check_calibration", columns, run_outputs=rows) == [
        (0, 1, 0.0, 1.0, brier),
        (1, 1, 0.1, 0.0, brier),
        (9, 2, approx(0.95), 0.5, brier),
    ]


def test_baseline_ties_resolve_to_dry_and_gain_at_threshold_fails(run):
    rows = make_run_outputs(1, "train", (1, None, 1), (0, None, 1), (1, None, None))
    rows += make_run_outputs(1, "test", (0, None, 0), (1, None, 1), *[(1, None, 0)] * 9)
    rows += make_run_outputs(2, "train", (1, None, 0)) + make_run_outputs(
        2, "test", (1, None, 1)
    )
    columns = "run_id baseline_class n_test model_hits baseline_hits gain outcome"
    assert run("check_simple_model", columns, run_outputs=rows) == [
        (1, 0, 11, 2, 1, approx(0.1), "failed"),
        (2, 1, 1, 1, 1, None, "not_run"),
    ]


def test_empty_confusion_matrix_cells_are_zero(run):
    rows = make_run_outputs(1, "val", *[(1, None, 1)] * 3, (0, None, 1), (2, None, 0))
    rows += make_run_outputs(2, "val", (None, None, 0))
    columns = "actual predicted n_rows share_of_actual share_of_predicted share_of_all"
    assert run("confusion_matrix", columns, run_outputs=rows) == [
        (0, 0, 0, 0.0, 0.0, 0.0),
        (0, 1, 1, 1.0, 0.25, 0.25),
        (1, 0, 0, 0.0, 0.0, 0.0),
        (1, 1, 3, 1.0, 0.75, 0.75),
    ]


def test_unaligned_readings_extend_grid_without_filling_gaps(run):
    rows = [
        make_observation(n, offset) for n, offset in enumerate([0.5, 2, 3.5, 3.5, 5])
    ]
    assert run("missing_hours", "ts outage_start outage_hours", observations=rows) == [
        (hour(1.5), hour(1.5), 2),
        (hour(2.5), hour(1.5), 2),
        (hour(4.5), hour(4.5), 1),
    ]


def test_year_boundary_timestamp_is_included_in_both_years(run):
    new_year_hour = 92 * 24
    values = {-2: 0.0, 0: 4.0, 1: 10.0}
    rows = [
        make_observation(offset, new_year_hour + offset, humidity=value)
        for offset, value in values.items()
    ]
    columns = "slice_year n_hours n_values min_value mean_value max_value"
    assert run("yearly_slices", columns, "feature = 'humidity'", observations=rows) == [
        (2016, 3, 2, 0.0, 2.0, 4.0),
        (2017, 2, 2, 4.0, 7.0, 10.0),
    ]


def test_correlations_use_complete_pairs_and_require_nonzero_variance(run):
    pairs = [(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (9.0, math.nan)]
    rows = [
        make_observation(
            n, n, temperature_c=temperature, humidity=humidity, visibility_km=5.0
        )
        for n, (temperature, humidity) in enumerate(pairs)
    ]
    predicate = "column_a = 'temperature_c' AND n_pairs > 0"
    assert run(
        "correlation_matrix",
        "column_b n_pairs correlation",
        predicate,
        observations=rows,
    ) == [
        ("humidity", 3, approx(0.5)),
        ("temperature_c", 4, approx(1.0)),
        ("visibility_km", 4, None),
    ]


def test_value_on_iqr_fence_is_not_an_outlier(run):
    values = [-1.0, 1.0, 2.0, 3.0, 4.0, 7.5]
    rows = [
        make_observation(n, n, temperature_c=value, humidity=value - 2 * (n == 0))
        for n, value in enumerate(values)
    ]
    columns = "ts feature observed lower_fence upper_fence"
    outliers = run("check_outlier_fences", columns, observations=rows)
    assert outliers == [(hour(0), "humidity", -3.0, 1.25 - 3.75, 3.75 + 3.75)]


def test_persistence_forward_fills_gaps_but_not_unknown_labels(run):
    labels = {0: "rain", 2: "clear", 3: "fog", 4: "rain"}
    rows = [
        make_observation(n, n, weather_conditions=label) for n, label in labels.items()
    ]
    columns = "horizon_hours n_pairs accuracy f1"
    assert run("persistence_by_horizon", columns, observations=rows) == [
        (1, 2, 0.5, approx(2 / 3)),
        (2, 2, 0.0, 0.0),
        (4, 1, 1.0, 1.0),
    ]


def test_neighbour_distance_treats_sensor_zeros_as_missing(run):
    pressures = [1000.0 + n % 7 for n in range(30)] + [0.0, None]
    rows = [
        make_observation(
            n, n, temperature_c=float(n % 5 * (n < 30)), pressure_millibars=pressure
        )
        for n, pressure in enumerate(pressures)
    ]
    *_, zero_row, null_row = run(
        "check_outlier_samples", "ts mean_distance", observations=rows
    )
    assert zero_row[1] == approx(null_row[1]) and zero_row[1] < 2


def test_gap_fill_emits_null_rows_and_buffers_latest_reading(run):
    messages = [
        make_message(n, offset, Humidity=n)
        for n, offset in enumerate([0, 0, 2.5, 1, 3])
    ]
    assert run("stream_gap_fill", "ts humidity is_gap", station_messages=messages) == [
        (hour(0), 0.0, False),
        (hour(1), None, True),
        (hour(2), None, True),
        (hour(2.5), 2.0, False),
    ]


def test_label_backfill_uses_first_valid_label_before_or_after_prediction(run):
    measures = {
        field: 1.0
        for field, name in SOURCE_FIELDS.items()
        if name in MEASUREMENT_COLUMNS
    }
    reports = [
        (0, None),
        (4, "Rain"),
        (4, "snow"),
        (4, "rain"),
        (0, None),
        (8.5, "rain"),
    ]
    messages = [
        make_message(n, offset, Weather_conditions=label, **measures)
        for n, (offset, label) in enumerate(reports)
    ]
    always_rain_model = {
        "run_id": 1,
        "station": "A",
        **dict.fromkeys(COEFFICIENTS, 1.0),
    }
    columns = "message_id truth_message_id predicted actual hit"
    matches = run(
        "stream_label_backfill",
        columns,
        station_messages=messages,
        saved_models=[always_rain_model],
    )
    assert matches == [(0, 2, 1, 0, False), (4, 2, 1, 0, False)]
