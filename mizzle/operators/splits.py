"""Label hourly series with forecast targets and split them chronologically."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mizzle.functions.labels import encode_label_state, state_to_rain_code
from mizzle.operators.filling import forward_fill
from mizzle.operators.grid import (
    OVERLAP_BLOCK,
    STATION,
    resample_hourly_in_blocks,
    build_overlapping_blocks,
)
from mizzle.operators.ordered import Ordered
from mizzle.schema import HORIZON_HOURS, TRAIN_AND_VAL, TRAIN_FRACTION, VAL_FRACTION


@dataclass(frozen=True)
class SplitConfig:
    """Forecast horizon and the fractions of each series used for training and validation."""

    horizon_hours: int = HORIZON_HOURS
    train_share: float = TRAIN_FRACTION
    val_share: float = VAL_FRACTION

    def __post_init__(self) -> None:
        if self.horizon_hours < 1:
            raise ValueError("the horizon must be at least one hour")
        if (
            min(self.train_share, self.val_share) < 0
            or self.train_share + self.val_share > 1
        ):
            raise ValueError(
                "split shares must not be negative nor add up to more than 1"
            )


def label_and_split(
    series: DataFrame, rule: SplitConfig = SplitConfig(), keys: Sequence[str] = STATION
) -> DataFrame:
    """Add ``target_rain`` and ``split_name`` to hourly series.

    The target is the weather code ``horizon_hours`` later, with missing labels forward-filled. The
    series values themselves are not filled. Rows whose target hour is past the end of the series
    are dropped.
    """
    encoded = series.select("*", _weather_state())
    return _label_blocks(
        build_overlapping_blocks(encoded, keys, rule.horizon_hours), rule
    )


def label_observations(
    observations: DataFrame, columns: Sequence[str], rule: SplitConfig = SplitConfig()
) -> DataFrame:
    """Resample ``columns`` hourly, then label and split as in ``label_and_split``, in one shuffle."""
    encoded = resample_hourly_in_blocks(
        observations, [*columns, _weather_state()], rule.horizon_hours
    )
    return _label_blocks(encoded, rule)


def merge_train_and_val(df: DataFrame) -> DataFrame:
    """Merge the training and validation splits into a single ``train_val`` split."""
    split = F.col("split_name")
    return df.withColumn(
        "split_name", F.when(split.isin("train", "val"), TRAIN_AND_VAL).otherwise(split)
    )


def filter_splits(df: DataFrame, *split_names: str) -> DataFrame:
    """Keep only the rows in the given splits."""
    return df.filter(F.col("split_name").isin(*split_names))


def _weather_state() -> Column:
    return encode_label_state(F.col("weather")).alias("_state")


def _label_blocks(blocks: Ordered, rule: SplitConfig) -> DataFrame:
    horizon = rule.horizon_hours
    block_window = Window.partitionBy(*blocks.keys, OVERLAP_BLOCK).orderBy("ts")

    n_rows = F.col("n_hours") - horizon
    train_end = F.floor(n_rows * float(rule.train_share))
    val_end = train_end + F.floor(n_rows * float(rule.val_share))
    hour_no = F.col("hour_no")
    split = (
        F.when(hour_no < train_end, "train")
        .when(hour_no < val_end, "val")
        .otherwise("test")
    )

    # Blocks overlap, so keep each row only in the block that also contains its target hour.
    return (
        forward_fill(blocks, ["_state"])
        .withColumns(
            {
                "target_rain": F.lead(
                    state_to_rain_code(F.col("_state")), horizon
                ).over(block_window),
                "_target_ts": F.lead("ts", horizon).over(block_window),
                "split_name": split,
            }
        )
        .filter(F.col("_target_ts").isNotNull())
        .drop("_state", "_target_ts", OVERLAP_BLOCK, "hour_no", "n_hours")
    )
