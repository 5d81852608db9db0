"""Per-station logistic regression that scales to any number and size of stations.

Stations whose examples fit in one task are trained there in a single pass. Larger stations are
trained together, with one distributed aggregation per Newton step. Both paths take the same steps.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mizzle.learning.linear import LOGISTIC, TERMS, sum_moments
from mizzle.learning.newton import MAX_STEPS, Search, logistic_moments, minimise
from mizzle.operators.joins import salted_join
from mizzle.schema import SCALED_FEATURES
from mizzle.sources.folders import materialize

ROWS_PER_TASK = 200_000

_PENALTIES = LOGISTIC.penalties(len(SCALED_FEATURES))
_SEARCH_SCHEMA = "station string, trial array<double>, best array<double>, objective double, done boolean"


def fit_per_station(
    train_df: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Fit ``coefficients`` for each station whose scaled training data contains both classes."""
    has_both_classes = (F.min("target_rain") < F.max("target_rain")).alias("has_both")
    is_large = (F.count("*") > rows_per_task).alias("is_large")
    stations = materialize(
        train_df.groupBy("station").agg(has_both_classes, is_large).where("has_both")
    )
    small, large = (stations.where(F.col("is_large") == flag) for flag in (False, True))
    small_station_models = _fit_in_pandas(_join_station_examples(train_df, small))
    return small_station_models.unionByName(
        _fit_distributed(train_df, large.select("station"))
    )


def _join_station_examples(train_df: DataFrame, stations: DataFrame) -> DataFrame:
    return salted_join(train_df, stations, ["station"], "row_id")


def _fit_in_pandas(train_df: DataFrame) -> DataFrame:
    def fit_station(examples: pd.DataFrame) -> pd.DataFrame:
        design_matrix = np.column_stack(
            [np.ones(len(examples)), examples[list(SCALED_FEATURES)]]
        )
        signed_labels = 2.0 * examples["target_rain"].to_numpy() - 1
        result = minimise(
            lambda coefs: logistic_moments(design_matrix, signed_labels, coefs),
            _PENALTIES,
        )
        return pd.DataFrame(
            {"station": examples["station"][:1], "coefficients": [result.best]}
        )

    by_station = train_df.select("station", *SCALED_FEATURES, "target_rain").groupBy(
        "station"
    )
    return by_station.applyInPandas(
        fit_station, "station string, coefficients array<double>"
    )


def _fit_distributed(train_df: DataFrame, stations: DataFrame) -> DataFrame:
    def apply_newton_step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            next_states = [
                Search(row.trial, row.best, row.objective).advance(
                    row.moments, _PENALTIES
                )
                for row in batch.itertuples()
            ]
            yield pd.DataFrame(next_states, columns=Search._fields).assign(
                station=batch["station"]
            )

    initial_state = {
        name: F.lit(value) for name, value in Search.start(len(TERMS))._asdict().items()
    }
    states = stations.withColumns(initial_state)
    if not stations.isEmpty():
        train_df = materialize(_join_station_examples(train_df, stations))
    for _ in range(MAX_STEPS):
        active = states.where(~F.col("done"))
        if active.isEmpty():
            return states.select("station", F.col("best").alias("coefficients"))
        examples = _join_station_examples(train_df, active.select("station", "trial"))
        moments = sum_moments(examples, SCALED_FEATURES, LOGISTIC, ["station"])
        updated = active.join(moments, "station").mapInPandas(
            apply_newton_step, _SEARCH_SCHEMA
        )
        states = materialize(updated.unionByName(states.where("done")))
    raise ArithmeticError(f"the station models did not converge in {MAX_STEPS} steps")
