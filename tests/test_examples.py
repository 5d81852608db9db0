"""Tests that training set partitioning bounds the number of rows each task reads."""

from pyspark.sql import functions as F

from mizzle.learning.examples import Examples
from mizzle.learning.inputs import Predictors
from mizzle.sources.folders import materialize_packed


def test_large_training_set_has_bounded_partition_sizes(spark):
    imputed_df = spark.range(1_800_000).selectExpr(
        "id",
        "'train' AS split_name",
        "int(id % 2) AS target_rain",
        "double(id % 7) AS humidity",
    )
    training_df = Examples(
        imputed_df, ["id"], "train", Predictors(["humidity"])
    ).training
    partition_sizes = [
        size
        for _, size in training_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1_800_000 and max(partition_sizes) < 205_000


def test_materialize_packed_preserves_partitions_and_row_order(spark):
    ids_df = spark.range(0, 45_000, numPartitions=3).filter("id < 30000")
    input_df = ids_df.selectExpr(
        "id", "nullif(id % 5, 0) / 7 AS humidity", "int(id % 2) AS target_rain"
    )
    expected, actual = (
        df.withColumn("part", F.spark_partition_id()).toArrow().to_pydict()
        for df in (input_df, materialize_packed(input_df))
    )
    assert actual == expected
