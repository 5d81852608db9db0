"""Fault tolerance tests: results must not depend on executor-local state."""

import pytest

from mizzle.llm import queries

OTHER_JOBS = [
    "near_copy_groups",
    "source_mix",
    "quantised_top_k",
    "chat_digests",
    "quality_grades",
]


def lose_executor_state(spark):
    """Simulate losing every executor by dropping all shuffle output and cached blocks."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in java_context.getPersistentRDDs().values():
        rdd.unpersist(True)


def test_executor_loss_triggers_shuffle_recomputation(spark):
    call_count = spark.sparkContext.accumulator(0)

    def count_calls(batches):
        call_count.add(1)
        yield from batches

    shuffled_df = (
        spark.range(9, numPartitions=1)
        .mapInArrow(count_calls, "id long")
        .repartition("id")
    )
    assert shuffled_df.collect() == shuffled_df.collect() and call_count.value == 1
    lose_executor_state(spark)
    assert len(shuffled_df.collect()) == 9 and call_count.value == 2


@pytest.mark.parametrize(
    "name",
    [
        "packed_pieces",
        *[pytest.param(name, marks=pytest.mark.exhaustive) for name in OTHER_JOBS],
    ],
)
def test_executor_loss_after_each_checkpoint_does_not_change_results(
    spark, tiny_dir, monkeypatch, name
):
    job = getattr(queries, name)
    dataframe_cls = type(spark.range(1))
    expected = sorted(job(spark, tiny_dir).collect())
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_and_lose_state(df):
        checkpointed_df = original_checkpoint(df)
        lose_executor_state(spark)
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_and_lose_state)
    result_df = job(spark, tiny_dir)
    for _ in range(2):
        assert sorted(result_df.collect()) == expected
        lose_executor_state(spark)
