"""Rank and flatten the training run log."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mizzle.functions.run_entries import (
    FLOW_TAG,
    SELECTION_METRIC,
    decimal_param,
    run_metric,
    run_param,
    run_tag,
    integer_param,
)
from mizzle.functions.text import snake_case
from mizzle.operators.ordered import get_top_n_per_group
from mizzle.operators.readings import keep_last
from mizzle.schema import SPLITS


def get_best_runs(
    runs: DataFrame,
    n_runs: int,
    metric: str = SELECTION_METRIC,
    ascending: bool = False,
    tags: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the top runs per experiment among those with the metric and all the given tags.

    Ties are broken by latest start time, then by lowest run ID.
    """
    for key, value in (tags or {}).items():
        runs = runs.filter(run_tag(key) == value)
    scored = runs.withColumn("score", run_metric(metric)).filter(
        F.col("score").isNotNull()
    )
    order = [
        F.asc("score") if ascending else F.desc("score"),
        F.desc("started_at"),
        "run_id",
    ]
    ranked = get_top_n_per_group(scored, ["experiment"], order, n_runs, "rank_no")
    return ranked.select(
        "experiment", "rank_no", "run_id", F.col("score").alias(metric)
    )


def get_best_run_per_flow(runs: DataFrame) -> DataFrame:
    """Return the run with the highest validation F1 for each training flow execution.

    Ties are broken as in ``get_best_runs``.
    """
    candidates = runs.withColumns(
        {
            FLOW_TAG: run_tag(FLOW_TAG),
            SELECTION_METRIC: run_metric(SELECTION_METRIC),
            "test_f1_score": run_metric("test_f1_score"),
        }
    ).dropna(subset=[FLOW_TAG, SELECTION_METRIC])
    sort_key = F.struct(SELECTION_METRIC, "started_at", F.bitwise_not("run_id"))
    columns = ["run_id", "station", "started_at", SELECTION_METRIC, "test_f1_score"]
    flow_keys = ["experiment", FLOW_TAG]
    return keep_last(
        candidates, flow_keys, sort_key, columns, n_candidates=F.count("*")
    )


def flatten_runs(runs: DataFrame) -> DataFrame:
    """Extract each run's name, random forest hyperparameters and F1 scores as typed columns."""
    return runs.select(
        "run_id",
        "experiment",
        F.concat(F.lit("run_"), snake_case(F.col("model_class"))).alias("run_name"),
        integer_param("max_depth").alias("max_depth"),
        decimal_param("max_features").alias("max_features"),
        run_param("class_weight").alias("class_weight"),
        integer_param("min_samples_leaf").alias("min_samples_leaf"),
        *[
            run_metric(f"{split}_f1_score").alias(f"{split}_f1_score")
            for split in SPLITS
        ],
    )
