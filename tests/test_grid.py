"""Tests that block-wise hourly resampling matches a join against the full hourly grid."""

import pytest

from mizzle.operators.filling import forward_fill
from mizzle.operators.grid import (
    STATION,
    resample_hourly_in_blocks,
    resample_hourly,
    build_overlapping_blocks,
)
from mizzle.operators.ordered import BLOCK_HOURS, Ordered
from mizzle.operators.statistics import describe, compute_feature_histogram
from mizzle.schema import FEATURES
from mizzle.sources.tables import read_table
from tests.tables import make_observation, write_tables


@pytest.fixture(scope="module")
def observations(spark, tmp_path_factory):
    hours_by_station = {
        "long, with gaps": range(0, 3 * BLOCK_HOURS, 7),
        "half past": [0.5, 1.5, 2, BLOCK_HOURS + 0.5, 2 * BLOCK_HOURS + 0.25],
        "one reading": [5],
        "flooded": [0, 0.5, 1, 3] * 200,
    }
    readings = [
        (station, hour) for station, hours in hours_by_station.items() for hour in hours
    ]
    rows = [
        make_observation(
            s_no, hour, station, temperature_c=float(s_no) if s_no % 3 else None
        )
        for s_no, (station, hour) in enumerate(readings)
    ]
    null_time_row = {**make_observation(len(rows), 0, "no clock"), "obs_time": None}
    tmp_dir = tmp_path_factory.mktemp("grid")
    data_dir = write_tables(tmp_dir, observations=[*rows, *rows[-50:], null_time_row])
    return read_table(spark, data_dir, "observations")


@pytest.mark.parametrize(
    "overlap, flood_rows", [(0, 10_000), (0, 500), (4, 1), (BLOCK_HOURS + 9, 10_000)]
)
def test_block_resampling_matches_full_grid(observations, overlap, flood_rows):
    grid_df = resample_hourly(observations)
    expected = (
        build_overlapping_blocks(grid_df, STATION, overlap)
        if overlap
        else Ordered.by_hour(grid_df, STATION)
    )
    resampled = resample_hourly_in_blocks(
        observations, overlap=overlap, flood_rows=flood_rows
    )

    sort_keys = [(name, "ascending") for name in ("station", expected.block, "ts")]
    actual = resampled.rows.select(expected.rows.columns).toArrow().sort_by(sort_keys)
    assert actual.to_pylist() == expected.rows.toArrow().sort_by(sort_keys).to_pylist()


def test_forward_fill_partition_count_scales_with_hours(observations):
    def resample_and_fill(**options):
        return forward_fill(
            resample_hourly_in_blocks(observations, **options), ["temperature"]
        )

    default_df = resample_and_fill()
    small_partitions_df = resample_and_fill(task_rows=400)
    sort_keys = [("station", "ascending"), ("ts", "ascending")]
    expected = default_df.toArrow().sort_by(sort_keys)
    assert (
        small_partitions_df.rdd.getNumPartitions()
        >= len(expected) / 400
        > default_df.rdd.getNumPartitions()
    )
    assert small_partitions_df.toArrow().sort_by(sort_keys).equals(expected)


def test_histogram_partition_count_scales_with_hours(observations):
    hourly = resample_hourly_in_blocks(observations, FEATURES, task_rows=400)
    keys = ["station", "feature"]
    histogram_df = compute_feature_histogram(hourly)
    hourly_pdf = hourly.rows.toPandas()
    range_partitioned_df = Ordered.by_range(
        histogram_df, keys, ["value"], hourly.n_tasks
    ).rows
    assert (
        min(df.rdd.getNumPartitions() for df in (histogram_df, range_partitioned_df))
        >= len(hourly_pdf) / 400
    )

    actual = (
        describe(histogram_df, keys, hourly.n_tasks)
        .where("feature = 'temperature'")
        .toPandas()
    )
    stat_columns = [
        "n_values",
        "mean_value",
        "std_value",
        "min_value",
        "q25",
        "q50",
        "q75",
        "max_value",
    ]
    expected = hourly_pdf.groupby("station")["temperature"].describe().to_numpy()
    assert actual.sort_values("station")[stat_columns].to_numpy() == pytest.approx(
        expected, nan_ok=True
    )
