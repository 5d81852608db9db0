"""Writes to the tables that jobs maintain are atomic."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from mizzle.sources.folders import resolve_output_folder, workspace
from mizzle.sources.stores import (
    AppendOnlyTable,
    MergedTable,
    VersionedTable,
    write_versioned_table,
)
from tests.tables import column, stopped_before_publishing


def test_interrupted_write_preserves_current_version(spark, output):
    table = VersionedTable(output)
    table.write(spark.range(2))
    with stopped_before_publishing("v2"):
        table.write(spark.range(5))
    assert column(table.read(), "id") == [0, 1]
    table.write(spark.range(1))
    assert column(table.read(), "id") == [0]


def test_append_is_idempotent_and_hides_uncommitted_parts(spark, output):
    table = AppendOnlyTable(output)
    table.append(spark.range(2), part=1)
    table.append(spark.range(9), part=1)
    with stopped_before_publishing("part=2"):
        table.append(spark.range(9))
    table.append(spark.range(5, 6))
    assert (
        column(table.read(), "id")
        == column(spark.read.parquet(output.path), "id")
        == [0, 1, 5]
    )
    assert column(table.read(start=2), "id") == [5]
    assert table.read(start=3).isEmpty()


def make_daily_counts_table(folder, compaction_interval):
    def sum_counts(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    return MergedTable(
        folder,
        sum_counts,
        F.date_from_unix_date(F.col("id").cast("int")),
        compaction_interval,
    )


def test_merge_is_idempotent_before_and_after_compaction(spark, output):
    table = make_daily_counts_table(output, 2)
    for batch_id in (0, 1, 1, 2, 3, 4, 4):
        table.merge(spark.range(batch_id + 1).withColumn("n", F.lit(1)), batch_id)
    assert column(table.read(), "n", "id") == [5, 4, 3, 2, 1]
    assert VersionedTable(output / "base").versions() == [2, 4]


def test_compaction_rewrites_only_changed_day_partitions(spark, output):
    for batch_id, n_days in enumerate([3, 2, 1, 1, 1]):
        make_daily_counts_table(output, 2).merge(
            spark.range(n_days).withColumn("n", F.lit(1)), batch_id
        )
    table = make_daily_counts_table(output, 2)
    assert (output / "base/v4").find("day=*") == ["day=1970-01-01"]
    assert column(table.read(), "n", "id") == [5, 2, 1]
    assert column(table.read(before=4), "n", "id") == [4, 2, 1]
    (file,) = table.read(["1970-01-02"]).inputFiles()
    assert "base/v2/day=1970-01-02" in file


def test_empty_partitioned_table_preserves_schema(spark, output):
    empty_df = spark.range(0).select(F.lit("x").alias("kind"), "id")
    assert write_versioned_table(empty_df, output, ["kind"]).dtypes == empty_df.dtypes


def test_output_folder_defaults_to_shared_workspace(spark):
    assert resolve_output_folder(spark, None).path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_workspace_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace(SimpleNamespace(sparkContext=spark_context, conf={}))
