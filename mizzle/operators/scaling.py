"""Standardize features globally or per station."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizzle.operators.joins import salted_join
from mizzle.operators.statistics import aggregate_per_column
from mizzle.schema import FEATURES, SCALED_FEATURES


def fit_scaler(
    df: DataFrame, keys: Sequence[str] = (), features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute ``n_values``, ``mean_value`` and ``scale_value`` per group and feature.

    The scale is the population standard deviation, or 1 for a constant feature.
    """

    def build_aggregates(value: Column) -> dict[str, Column]:
        is_constant = F.min(value) == F.max(value)
        stddev = F.stddev_pop(value)
        return {
            "n_values": F.count(value),
            "mean_value": F.when(is_constant, F.min(value)).otherwise(F.avg(value)),
            "scale_value": F.when(is_constant | (stddev == 0), 1.0).otherwise(stddev),
        }

    return aggregate_per_column(df, keys, features, build_aggregates, "feature")


def scale_per_station(
    df: DataFrame, scaler_stats: DataFrame, salt_by: str
) -> DataFrame:
    """Add the ``z_`` columns using each station's fitted scaler. Stations without one are dropped."""
    entry = F.struct("feature", F.struct("mean_value", "scale_value"))
    by_feature = F.map_from_entries(F.collect_list(entry))
    wide_stats = scaler_stats.groupBy("station").agg(
        *[by_feature[name].alias(f"_{name}") for name in FEATURES]
    )
    scaled_cols = {
        z_name: (F.col(name) - F.col(f"_{name}.mean_value"))
        / F.col(f"_{name}.scale_value")
        for name, z_name in zip(FEATURES, SCALED_FEATURES)
    }
    joined = salted_join(df, wide_stats, ["station"], salt_by)
    return joined.withColumns(scaled_cols).select(*df.columns, *scaled_cols)


@dataclass(frozen=True)
class Scaling:
    """Per-feature mean and scale shared by all stations; None for a feature with no values."""

    means: Mapping[str, float | None]
    scales: Mapping[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str] = FEATURES) -> "Scaling":
        """Fit the scaler on ``df``, usually a training split."""
        scaler_stats = fit_scaler(df, features=features).collect()
        return cls(
            {row.feature: row.mean_value for row in scaler_stats},
            {row.feature: row.scale_value for row in scaler_stats},
        )

    def scaled(self, feature: str) -> Column:
        """Return the standardized feature, ``(value - mean) / scale``."""
        return (F.col(feature) - F.lit(self.means[feature])) / F.lit(
            self.scales[feature]
        )
