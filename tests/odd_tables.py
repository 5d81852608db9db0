"""Generators for small input tables in which nearly every row is an edge case.

All data is synthetic, including the stations, the phone numbers, and the deliberately
malformed timestamps, files and messages.
"""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta, timezone

from mizzle.functions.forecasts import COEFFICIENTS
from mizzle.schema import FEATURES, MEASUREMENT_COLUMNS, SOURCE_FIELDS
from tests.tables import HEADER, START, hour

NAN = float("nan")
STATIONS = ["Hot, Port", 'Quay "B"', " Øy/雨\n=%", "hot, port", "", "Long " * 70]
LABELS = ["rain", "snow", "clear", "no_rain"] * 4 + [None] * 4
LABELS += [
    "",
    "Rain",
    " rain",
    "N/A",
    " null ",
    "???",
    "3.5",
    'rain, "heavy"',
    "Grêle",
    "GRÊLE",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2016-02-30 10:00:00",
    "2016-10-01 24:00:00",
    "2016-10-01 10:00:00+18:01",
    "2016-10-01 10:00",
    "2016-10-01 10:00:00 ",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate records for every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "observations": _generate_observations(rng),
        "outlier_flags": _generate_outlier_flags(rng),
        "bucket_files": _generate_bucket_files(rng),
        "station_messages": _generate_messages(rng),
        "prepared_rows": _generate_prepared_rows(rng),
        "run_outputs": _generate_run_outputs(rng),
        "experiment_runs": _generate_experiment_runs(rng),
        "saved_models": _generate_saved_models(rng),
        "registry_events": _generate_registry_events(rng),
        "subscribers": _generate_subscribers(rng),
    }


def _choose_station(rng: random.Random) -> str:
    return rng.choice(STATIONS + STATIONS[:1] * 2)


def _value(rng: random.Random) -> float | None:
    typical_value = rng.randrange(-30, 90) / 10
    return rng.choices([typical_value, None, NAN, 0.0, 500.5], [16, 2, 1, 2, 0.5])[0]


def _generate_timestamp_text(rng: random.Random, timestamp: datetime) -> str | None:
    tz = timezone(timedelta(minutes=rng.choice([0, 60, -210, 18 * 60])))
    local_iso = timestamp.astimezone(tz).isoformat(sep=rng.choice(" T"))
    formatted = local_iso.replace("+00:00", rng.choice(["", "Z", "-00:00"]))
    return rng.choice(INVALID_TIMESTAMPS) if rng.random() < 0.05 else formatted


def _generate_reading(
    rng: random.Random, s_no: int, station: str, timestamp: datetime
) -> dict:
    return {
        "s_no": s_no,
        "obs_time": _generate_timestamp_text(rng, timestamp),
        "station": station,
        **{name: _value(rng) for name in MEASUREMENT_COLUMNS},
        "weather_conditions": rng.choice(LABELS),
    }


def _generate_timestamps(
    rng: random.Random, start: datetime, hours: int, count: int
) -> list[datetime]:
    """Generate unordered timestamps, including duplicates and fractional-hour offsets."""
    offsets = [
        rng.randrange(hours) + rng.choice([0] * 8 + [0.5, 0.25]) for _ in range(count)
    ]
    return [start, *[start + timedelta(hours=offset) for offset in offsets]]


def _generate_observations(rng: random.Random) -> list[dict]:
    time_ranges = [
        (STATIONS[0], START, 60, 150),
        (STATIONS[0], hour(-7000), 30, 30),
        (STATIONS[1], datetime(2005, 12, 31, 12, tzinfo=UTC), 30, 40),
        (STATIONS[1], datetime(2006, 9, 1, tzinfo=UTC), 10, 10),
        (STATIONS[2], datetime(2010, 12, 31, 9, 30, tzinfo=UTC), 30, 40),
        (STATIONS[3], datetime(1969, 12, 31, 10, tzinfo=UTC), 30, 40),
        (STATIONS[4], datetime(2012, 1, 1, tzinfo=UTC), 4, 5),
        ("single", START, 1, 0),
    ]
    rows = []
    for station, start, hours, count in time_ranges:
        for timestamp in _generate_timestamps(rng, start, hours, count):
            rows.append(
                _generate_reading(rng, (len(rows) - 50) * 9001, station, timestamp)
            )
    for row in rows:
        if row["station"] == STATIONS[2]:
            row.update(visibility_km=None, wind_speed_kmph=0.1, pressure_millibars=0.0)
    for index in range(120):
        label = {"weather_conditions": rng.choice(["rain", "clear"])}
        rows.append(
            _generate_reading(rng, 10**9 + index, "steady", hour(index)) | label
        )
    rows.append({"s_no": 2**62, "obs_time": "clock not set", "station": "timeless"})
    return rows + rng.choices(rows, k=30) + rows[:1] * 100


def _generate_outlier_flags(rng: random.Random) -> list[dict]:
    features = [*FEATURES, "humidity", "pressure", "Pressure", "weather"]
    return [
        {
            "station": _choose_station(rng),
            "feature": rng.choice(features),
            "ts": timestamp,
        }
        for timestamp in _generate_timestamps(rng, hour(-5), 70, 200)
    ]


def _generate_csv_text(rng: random.Random, station: str) -> str:
    fields = rng.sample([*SOURCE_FIELDS, "Battery"], rng.randint(11, 12))
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerows([[]] * rng.randrange(2) + [fields])
    for s_no, timestamp in enumerate(
        _generate_timestamps(rng, hour(rng.randrange(70)), 20, 20)
    ):
        reading = _generate_reading(rng, s_no, station.replace("\n", " "), timestamp)
        row = [reading.get(SOURCE_FIELDS.get(field)) for field in fields]
        row[rng.randrange(len(row))] = rng.choice(["err", "1e999", "1e1", "-7", None])
        variants = [[row]] * 9 + [
            [row, row],
            [row[:4]],
            [[*row, "x"]],
            [[], row],
            [fields],
        ]
        writer.writerows(rng.choice(variants))
    return buffer.getvalue() + rng.choice(["", "7", '7,"cut, in a quo'])


def _generate_bucket_files(rng: random.Random) -> list[dict]:
    history_file = "weather_dataset_raw_development.csv"
    locations = [
        *[("prod", f"2016-10-0{day}_new.csv") for day in (1, 2, 3)],
        *[
            ("prod", name)
            for name in ("to_2016-09-01_2017-01-01.csv", "2018-01-01.CSV", "notes")
        ],
        *[
            ("dev", name)
            for name in (history_file, "2016-10-03_data.csv", "2016-09-09_data.csv")
        ],
        *[
            ("initial", name)
            for name in (history_file, "phones.txt", "model.pkl", "readme.md")
        ],
        ("initial", "weather_dataset_raw_production.csv"),
        ("user", "phones.txt"),
        ("simul", "trial.csv"),
    ]
    files = [
        (station, bucket, name, _generate_csv_text(rng, station))
        for station in STATIONS
        for bucket, name in locations
        if station == STATIONS[0] or rng.random() < 0.5
    ]
    files += [
        ("undated", "prod", "upload.csv", _generate_csv_text(rng, "undated")),
        ("idle", "prod", "2016-10-01.csv", ""),
        ("idle", "prod", "2016-10-02.csv", HEADER),
        ("idle", "dev", history_file, _generate_csv_text(rng, "idle")),
    ]
    columns = ["station", "bucket_name", "file_name", "file_text"]
    return [
        {"file_id": index * 30011, "modified_at": START, **dict(zip(columns, file))}
        for index, file in enumerate(files)
    ]


def _generate_messages(rng: random.Random) -> list[dict]:
    invalid_overrides = [
        {"S_No": 1.5},
        {"S_No": "12"},
        {"S_No": 2**63},
        {"Location": 7},
        {"Location": None},
        {"Humidity": "0.5"},
        {"Humidity": ""},
        {"Humidity": [1]},
        {"Humidity": True},
        {"Weather_conditions": 1},
        {"Timestamp": 5},
        {"Device": {"Location": 1}, "humidity": "x"},
    ]
    messages = []
    for index in range(400):
        event_time = hour(index // 8 + rng.choice([0] * 9 + [0.5, -1, -4, -30]))
        reading = _generate_reading(rng, index, _choose_station(rng), event_time)
        body = {field: reading[name] for field, name in SOURCE_FIELDS.items()}
        body = {field: value for field, value in body.items() if value is not NAN}
        text = json.dumps(body | rng.choice(invalid_overrides + [{}] * 90))
        malformed_payloads = [
            None,
            "",
            "42",
            f"[{text}]",
            text[:-9],
            text + "}",
            f"{text},{text}",
        ]
        payload = rng.choice(malformed_payloads + [text] * 90)
        message_id = rng.randrange(10**6) * 1000 + index
        messages.append(
            dict(message_id=message_id, received_at=hour(index // 8), payload=payload)
        )
    return messages


def _generate_prepared_rows(rng: random.Random) -> list[dict]:
    rows = []
    for index in range(400):
        is_empty = rng.random() < 0.1
        rows.append(
            {
                "row_id": (index - 20) * 7001,
                "station": _choose_station(rng),
                "split_name": rng.choice(
                    ["train"] * 9 + ["val", "test"] * 2 + ["Train", ""]
                ),
                "ts": hour(rng.randrange(2000)) + timedelta(microseconds=index % 3),
                **{name: None if is_empty else _value(rng) for name in FEATURES},
                "weather": rng.choice([*LABELS, " two\r\nlines; \\"]),
                "target_rain": rng.choice([0, 1] * 8 + [None, 2]),
            }
        )
    null_features_row = {
        "station": "no values",
        "split_name": "train",
        "ts": START,
        "target_rain": 1,
    }
    future_test_row = {**rows[0], "split_name": "test", "ts": hour(5000)}
    return [*rows, {**null_features_row, "row_id": 1}, {**future_test_row, "row_id": 2}]


def _generate_run_outputs(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(900):
        run_id = rng.choice([1] * 12 + list(range(2, 26)))
        actual = rng.randrange(2)
        probability = (rng.randrange(13) + 8 * actual) / 20
        row = {
            "run_id": run_id if rng.random() < 0.97 else rng.randrange(100, 110),
            "split_name": rng.choice(["train", "test"] * 4 + ["val", "train_val"]),
            "ts": START,
            "actual": 1 if run_id == 2 else actual,
            "predicted": 0 if run_id == 3 else int(probability > 0.5),
            "probability": None if run_id == 4 else probability,
        }
        invalid_overrides = [
            {"actual": None},
            {"predicted": 2},
            {"probability": NAN},
            {"probability": 1.5},
        ]
        rows.append(row | rng.choice(invalid_overrides + [{}] * 30))
    return [*rows, {"run_id": 999, "split_name": "train", "ts": START}]


def _generate_experiment_runs(rng: random.Random) -> list[dict]:
    def generate_entries(
        prefix: str, keys: list[str], values: list
    ) -> list[dict] | None:
        entries = [
            {f"{prefix}_key": rng.choice(keys), f"{prefix}_value": rng.choice(values)}
            for _ in range(rng.randrange(7))
        ]
        return None if rng.random() < 0.05 else entries

    param_keys = ["max_depth", "max_features", "class_weight", "min_samples_leaf"]
    metric_keys = [
        "train_f1_score",
        "val_f1_score",
        "val_f1_score",
        "test_f1_score",
        None,
    ]
    return [
        {
            "run_id": run_id,
            "experiment": rng.choice(["tune", "tune", "Tune", ""]),
            "station": _choose_station(rng),
            "started_at": hour(rng.randrange(4)),
            "run_status": "FAILED",
            "model_class": rng.choice(["LinearSVC", "myÉcoForest", "", None]),
            "run_tags": generate_entries(
                "tag", ["flow_run_name", "kind"], [*"abcdefgh", "", None]
            ),
            "run_params": generate_entries(
                "param", param_keys, ["7", "0.25", "None", "7\n", "1" * 10, None]
            ),
            "run_metrics": generate_entries(
                "metric", metric_keys, [0.5, 0.75, 0.75, 0.25, NAN, None]
            ),
        }
        for run_id in range(1, 100)
    ]


def _generate_saved_models(rng: random.Random) -> list[dict]:
    return [
        {
            "run_id": run_id,
            "station": rng.choice(STATIONS[:-1]),
            **{name: rng.uniform(-0.5, 0.5) for name in COEFFICIENTS},
        }
        for run_id in range(1, 25)
    ]


def _generate_registry_events(rng: random.Random) -> list[dict]:
    event_kinds = ["transition"] * 4 + ["register", "tag", "tag", "describe"]
    return [
        {
            "event_id": rng.randrange(10**4) * 1000 + index,
            "happened_at": hour(rng.randrange(10, 40)),
            "model_name": _choose_station(rng),
            "event_kind": rng.choice(event_kinds),
            "model_version": rng.randrange(1, 7),
            "run_id": rng.choice([*range(1, 30), None]),
            "stage": rng.choice(
                ["Production"] * 6 + ["Staging", "Archived", "None", None]
            ),
            "tag_key": rng.choice(["Model Tests", "model tests", None]),
            "note": rng.choice(["PASSED", "FAILED", "", None]),
        }
        for index in range(400)
    ]


def _generate_subscribers(rng: random.Random) -> list[dict]:
    phones = ["+0 555 0100", " +0 555 0100  ", "\t0101", "", "  ", None]
    return [
        {
            "subscriber_id": index,
            "station": _choose_station(rng),
            "phone": rng.choice(phones),
        }
        for index in range(20)
    ]
