"""Classification metrics computed from row-level ``actual`` and ``predicted`` labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizzle.functions.scores import CONFUSION_CELLS, SCORE_NAMES, Confusion, count_cells
from mizzle.functions.values import ratio_or_zero


def compute_confusion_counts(outputs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group; all 0 for a group with no valid rows."""
    return outputs.groupBy(*keys).agg(*count_cells(F.col("actual"), F.col("predicted")))


def scores(outputs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return confusion counts and the four metrics, to three decimals, per group with valid rows."""
    confusion = Confusion.columns()
    counts = compute_confusion_counts(outputs, keys).filter(confusion.total > 0)
    return counts.withColumns({name: confusion.reported(name) for name in SCORE_NAMES})


def pivot_confusion_counts(
    outputs: DataFrame, splits_by_prefix: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Pivot confusion counts to one row per run, with ``<prefix>_tp`` etc. for each set of splits."""

    def sum_over_splits(splits: Sequence[str], cell: str) -> Column:
        return F.sum(
            F.when(F.col("split_name").isin(*splits), F.col(cell)).otherwise(0)
        )

    sums = [
        sum_over_splits(splits, cell).alias(f"{prefix}_{cell}")
        for prefix, splits in splits_by_prefix.items()
        for cell in CONFUSION_CELLS
    ]
    return (
        compute_confusion_counts(outputs, ["run_id", "split_name"])
        .groupBy("run_id")
        .agg(*sums)
    )


def compute_confusion_matrix(outputs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all four cells per group with valid rows, as counts and in three normalisations."""

    def normalise(cell: str, axis: int) -> Column:
        class_counts = [
            F.col(other)
            for other in CONFUSION_CELLS
            if CONFUSION_CELLS[other][axis] == CONFUSION_CELLS[cell][axis]
        ]
        return ratio_or_zero(F.col(cell), sum(class_counts))

    n_rows = Confusion.columns().total
    cells = [
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            F.col(cell).alias("n_rows"),
            normalise(cell, 0).alias("share_of_actual"),
            normalise(cell, 1).alias("share_of_predicted"),
            (F.col(cell) / n_rows).alias("share_of_all"),
        )
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    counts = compute_confusion_counts(outputs, keys).filter(n_rows > 0)
    return counts.select(*keys, F.inline(F.array(*cells)))
