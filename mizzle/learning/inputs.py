"""Predictor selection, encoding and scaling."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from mizzle.operators.encoding import OneHot
from mizzle.operators.scaling import Scaling
from mizzle.schema import FEATURES

CATEGORICAL = ("is_rain", "ts_year", "ts_month", "ts_day", "ts_hour")


@dataclass(frozen=True)
class Predictors:
    """The numerical columns to scale and the categorical columns to one-hot encode.

    The supported categorical columns are ``is_rain`` (the current weather), ``ts_year``,
    ``ts_month``, ``ts_day`` and ``ts_hour``.
    """

    numerical: Sequence[str] = FEATURES
    categorical: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not self.numerical or not set(self.numerical) <= set(FEATURES):
            raise ValueError(
                f"choose one or more numerical predictors from {', '.join(FEATURES)}"
            )
        if not set(self.categorical) <= set(CATEGORICAL):
            raise ValueError(
                f"choose categorical predictors from {', '.join(CATEGORICAL)}"
            )

    @property
    def columns(self) -> list[str]:
        """The columns required for prediction."""
        return [*self.categorical, *self.numerical]


@dataclass(frozen=True)
class ModelInputs:
    """One-hot encoding and scaling for a set of predictors, fitted on a training split."""

    one_hot: OneHot
    scaling: Scaling

    @classmethod
    def fit(cls, df: DataFrame, predictors: Predictors) -> "ModelInputs":
        """Fit the one-hot encoder and the scaler on ``df``."""
        one_hot = OneHot.fit(df, predictors.categorical)
        return cls(one_hot, Scaling.fit(df, predictors.numerical))

    @classmethod
    def from_dict(cls, fields: dict[str, Any]) -> "ModelInputs":
        """Deserialize an instance from the output of ``dataclasses.asdict``."""
        return cls(OneHot(**fields["one_hot"]), Scaling(**fields["scaling"]))

    @property
    def names(self) -> list[str]:
        """The input column names in feature vector order, with categorical columns first."""
        indicators = [
            name for names in self.one_hot.describe().values() for name in names
        ]
        return [f"cat__{name}" for name in indicators] + [
            f"num__{n}" for n in self.scaling.means
        ]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the one-hot encoded and scaled input columns."""
        one_hot, scaling = self.one_hot, self.scaling
        exprs = [
            expr for column in one_hot.categories for expr in one_hot.indicators(column)
        ]
        exprs += [scaling.scaled(feature) for feature in scaling.means]
        return df.withColumns(
            {n: expr.cast("double") for n, expr in zip(self.names, exprs)}
        )
