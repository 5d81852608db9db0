"""Training and evaluation examples for the rain models."""

import math
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mizzle.functions.times import calendar_fields
from mizzle.learning.inputs import ModelInputs, Predictors
from mizzle.operators.filling import impute, impute_coded, partition_by_split
from mizzle.operators.ordered import Ordered
from mizzle.operators.splits import filter_splits
from mizzle.schema import FEATURES, HORIZON_HOURS, SEED
from mizzle.sources.folders import materialize, materialize_packed

# Row limit for MLlib's random forest and SVM estimators, which cache 0.5 to 2 KB per example.
MAX_CACHED_ROWS = 250_000

# Small training sets get a few partitions for parallelism; large ones scale with the row count.
_BASE_PARTITIONS = 8
_MIN_PARTITION_ROWS = 2_000
_MAX_PARTITION_ROWS = 200_000


def filter_complete_examples(
    imputed_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the rows with no missing features and a valid binary target."""
    return imputed_df.dropna(subset=list(features)).filter(
        F.col("target_rain").isin(0, 1)
    )


def fill_predictors(
    splits: Ordered, predictors: Predictors, keep_cols: Sequence[str]
) -> DataFrame:
    """Impute predictors per station and split, and return ``keep_cols`` followed by the predictors.

    The input must have either a ``weather`` column or its ``encode_label_state`` as ``is_rain``.
    """
    impute_fn = impute if "weather" in splits.rows.columns else impute_coded
    imputed_df = impute_fn(splits, predictors.numerical).withColumns(
        calendar_fields("ts")
    )
    return materialize(imputed_df.select(*keep_cols, *predictors.columns))


def fill_stored_predictors(prepared_df: DataFrame, predictors: Predictors) -> DataFrame:
    """Impute the predictors of a stored training set, keeping each row's ID, split and target."""
    keep_cols = ["row_id", "split_name", "target_rain"]
    return fill_predictors(partition_by_split(prepared_df), predictors, keep_cols)


class Examples:
    """Complete ``rows`` of all splits, with ``inputs`` and ``training`` data from ``fit_split``.

    All training examples are used by default. ``max_train_rows`` downsamples them to roughly that
    count using a seeded hash, which bounds the size of a deep forest. All rows are still scored.
    """

    def __init__(
        self,
        imputed_df: DataFrame,
        key_cols: Sequence[str],
        fit_split: str,
        predictors: Predictors,
        horizon_hours: int = HORIZON_HOURS,
        max_train_rows: int | None = None,
    ) -> None:
        self.identity = list(key_cols)
        self.predictors = predictors
        self.horizon_hours = horizon_hours
        self.inputs = ModelInputs.fit(filter_splits(imputed_df, fit_split), predictors)
        self.rows = filter_complete_examples(imputed_df, predictors.numerical)
        self._fitted_on = filter_splits(self.rows, fit_split)
        if max_train_rows is not None:
            bucket = F.pmod(
                F.xxhash64(F.lit(SEED), *key_cols), max(self._fitted_on.count(), 1)
            )
            self._fitted_on = self._fitted_on.filter(bucket < max_train_rows)
        counts_df = self._fitted_on.agg(
            F.count("*"), F.count_if(F.col("target_rain") == 1)
        )
        self.n_train, self.n_rain = counts_df.first()
        self.training = self._lay_out_training()

    @classmethod
    def of_stored_set(
        cls,
        prepared_df: DataFrame,
        predictors: Predictors = Predictors(),
        max_train_rows: int | None = None,
    ) -> Self:
        """Build examples from a stored training set, imputing in ``row_id`` order."""
        imputed_df = fill_stored_predictors(prepared_df, predictors)
        return cls(
            imputed_df, ["row_id"], "train", predictors, max_train_rows=max_train_rows
        )

    @classmethod
    def of_series(
        cls,
        labelled_df: DataFrame,
        fit_split: str = "train",
        predictors: Predictors = Predictors(),
        horizon_hours: int = HORIZON_HOURS,
        max_train_rows: int | None = None,
    ) -> Self:
        """Build examples from hourly series labelled ``horizon_hours`` ahead, imputing by time."""
        splits = Ordered.by_hour(labelled_df, ["station", "split_name"])
        key_cols = ["station", "ts"]
        imputed_df = fill_predictors(
            splits, predictors, [*key_cols, "split_name", "target_rain"]
        )
        return cls(
            imputed_df, key_cols, fit_split, predictors, horizon_hours, max_train_rows
        )

    @property
    def has_both_classes(self) -> bool:
        """Whether the training set contains both positive and negative examples."""
        return 0 < self.n_rain < self.n_train

    def sample(self, n_rows: int) -> DataFrame:
        """Return a reproducible random sample of the training examples."""
        row_hash = F.xxhash64(*self.identity, F.lit(SEED))
        return self._fitted_on.orderBy(row_hash, *self.identity).limit(n_rows)

    def _lay_out_training(self) -> DataFrame:
        """Materialize the encoded training inputs and target with deterministic partitioning.

        Tree estimators draw random numbers per partition and row. Partitioning and row order depend
        only on the training examples, so a seed gives the same model on any cluster, regardless of
        the data in the other splits.
        """
        min_partitions = min(
            _BASE_PARTITIONS, math.ceil(self.n_train / _MIN_PARTITION_ROWS)
        )
        n_partitions = max(
            1, min_partitions, math.ceil(self.n_train / _MAX_PARTITION_ROWS)
        )
        partitioned_df = self._fitted_on.repartition(n_partitions, *self.identity)
        encoded_df = self.inputs.apply(
            partitioned_df.sortWithinPartitions(*self.identity)
        )
        materialize_fn = (
            materialize_packed if self.n_train > MAX_CACHED_ROWS else materialize
        )
        return materialize_fn(encoded_df.select(*self.inputs.names, "target_rain"))
