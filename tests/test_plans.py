"""Jobs produce scalable physical plans and distribute hot keys across tasks."""

import io
import re
from contextlib import redirect_stdout
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mizzle.jobs import JOBS
from mizzle.operators.ordered import BLOCK, BLOCK_HOURS, BLOCK_SERIAL_BITS, Ordered
from mizzle.plans import buckets
from tests.tables import (
    HEADER,
    column,
    make_observation,
    format_station_time,
    write_tables,
)


def get_physical_plans(spark, job_name: str, data_dir: str) -> str:
    """Return the physical plans of a job's result and every DataFrame it checkpoints."""
    df_class = type(spark.range(1))
    original_checkpoint = df_class.checkpoint

    def explain_and_checkpoint(df: DataFrame) -> DataFrame:
        df.explain("formatted")
        return original_checkpoint(df)

    with redirect_stdout(io.StringIO()) as stdout:
        with mock.patch.object(df_class, "checkpoint", explain_and_checkpoint):
            JOBS[job_name](spark, data_dir).explain("formatted")
    return re.sub(r"#\d+L?", "", stdout.getvalue())


def max_group_size(df: DataFrame, *keys) -> int:
    return max(column(df.groupBy(*keys).count(), "count"))


def test_rain_rates_prune_columns_and_run_in_jvm(spark, tiny_dir):
    plans = get_physical_plans(spark, "rain_rate_by_split", tiny_dir)
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plans)) == {
        "obs_time:string,station:string",
        "s_no:bigint,obs_time:string,station:string,weather_conditions:string",
    }
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition|Broadcast", plans)


@pytest.mark.parametrize(
    "name, n_scans",
    [
        ("rain_rate_by_split", 1),
        ("impute_hourly_series", 1),
        ("persistence_by_horizon", 2),
        ("missing_hours", 2),
        ("reading_intervals", 1),
    ],
)
def test_two_level_scan_reuses_exchange(spark, tiny_dir, capsys, name, n_scans):
    result_df = JOBS[name](spark, tiny_dir)
    result_df.collect()
    result_df.explain()
    final_plan, _, _ = capsys.readouterr().out.partition("== Initial Plan ==")
    assert final_plan.count("FileScan") == n_scans
    assert re.search(
        r"ReusedExchange .*hashpartitioning\(station#\d+, \w*_block", final_plan
    )


@pytest.mark.parametrize(
    "name", ["rain_rate_by_split", "impute_hourly_series", "yearly_slices"]
)
def test_hourly_rows_are_shuffled_by_block_not_timestamp(spark, tiny_dir, name):
    shuffles = re.findall(
        r"hashpartitioning\((.*?), \d+\)", get_physical_plans(spark, name, tiny_dir)
    )
    assert any(keys.endswith("_block") for keys in shuffles)
    assert not any("ts" in keys.split(", ") for keys in shuffles)


@pytest.mark.parametrize(
    "name",
    [
        "rain_rate_by_split",
        "impute_hourly_series",
        "arrival_order_check",
        "check_roc_auc",
    ],
)
def test_windows_are_partitioned_or_ordered_by_block(spark, tiny_dir, name):
    plans = get_physical_plans(spark, name, tiny_dir)
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plans)
    assert windows and all("_block" in window for window in windows)


@pytest.mark.parametrize("name", ["top_runs", "head_and_tail", "sample_input_example"])
def test_top_n_applies_partial_limit_before_shuffle(spark, tiny_dir, name):
    assert re.search(
        r"row_number\(\), \d, Partial", get_physical_plans(spark, name, tiny_dir)
    )


def test_head_and_tail_limits_rows_before_first_shuffle(spark, tiny_dir):
    nodes = re.findall(
        r"^\(\d+\) (\w+)",
        get_physical_plans(spark, "head_and_tail", tiny_dir),
        re.MULTILINE,
    )
    assert nodes.index("WindowGroupLimit") < nodes.index("Exchange")


def test_flagged_outlier_rows_skips_time_grid_generation(spark, tiny_dir):
    assert "sequence(" not in get_physical_plans(
        spark, "flagged_outlier_rows", tiny_dir
    )


def test_upsert_compares_only_affected_partitions(spark, tmp_path):
    lines = [HEADER, f"1,{format_station_time(0)}", f"2,{format_station_time(9000)}"]
    file = {"file_id": 1, "station": "A", "bucket_name": "prod", "file_name": "new.csv"}
    data_dir = write_tables(
        tmp_path,
        observations=[make_observation(n, 1000 * n) for n in range(10)],
        bucket_files=[{**file, "file_text": "\n".join(lines)}],
    )
    with mock.patch.object(
        buckets, "_compare_readings", wraps=buckets._compare_readings
    ) as spy:
        assert buckets.upsert_files_into_archive(spark, data_dir).count() == 10
    assert len(spy.call_args.args[0].inputFiles()) == 2


def test_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    assert "EqualTo(split_name,train)" in get_physical_plans(
        spark, "class_weights", tiny_dir
    )
    assert "In(bucket_name, [dev,prod])" in get_physical_plans(
        spark, "check_mixed_types", tiny_dir
    )
    assert "file_text" not in get_physical_plans(spark, "latest_dated_name", tiny_dir)


def test_hot_key_is_split_into_bounded_blocks(spark):
    df = spark.range(200_000).withColumns(
        {
            "key": F.lit(1),
            "ts": F.timestamp_seconds(F.col("id") * 3600),
            "v": F.exp(-F.sqrt("id")),
        }
    )
    assert max_group_size(Ordered.by_hour(df, ["key"]).rows, BLOCK) == BLOCK_HOURS
    assert (
        max_group_size(Ordered.by_serial(df, ["key"], "id").rows, BLOCK)
        == 2**BLOCK_SERIAL_BITS
    )
    assert max_group_size(Ordered.by_range(df, ["key"], ["v"]).rows, BLOCK) < 80_000


def test_row_numbering_distributes_duplicates_across_partitions(spark, tmp_path):
    rows = [make_observation(0, 0)] * 2500 + [
        make_observation(n, n) for n in range(1, 501)
    ]
    numbered_df = JOBS["archive_period_split"](
        spark, write_tables(tmp_path, observations=rows)
    )
    assert column(numbered_df, "row_no") == list(range(1, 3001))
    assert column(numbered_df, "s_no", "row_no") == [row["s_no"] for row in rows]
    assert max_group_size(numbered_df, F.spark_partition_id()) < 1200
