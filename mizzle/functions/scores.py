"""Binary classification metrics (rain is the positive class) and validation check statuses."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from mizzle.functions.values import ratio_or_zero

SCORE_NAMES = ("accuracy_score", "precision_score", "recall_score", "f1_score")
DEFAULT_METRIC = "f1_score"

# The (actual, predicted) classes for each confusion matrix cell.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


class Confusion(NamedTuple):
    """The four counts of a confusion matrix."""

    tp: Column
    fp: Column
    fn: Column
    tn: Column

    @classmethod
    def columns(cls, prefix: str = "") -> "Confusion":
        """Build from the ``tp``, ``fp``, ``fn`` and ``tn`` columns, with an optional prefix."""
        return cls(*[F.col(prefix + cell) for cell in CONFUSION_CELLS])

    @property
    def total(self) -> Column:
        """The total row count across all four cells."""
        return self.tp + self.fp + self.fn + self.tn

    def fraction(self, score_name: str) -> tuple[Column, Column]:
        """Return a score's numerator and denominator."""
        validate_score_name(score_name)
        return {
            "accuracy_score": (self.tp + self.tn, self.total),
            "precision_score": (self.tp, self.tp + self.fp),
            "recall_score": (self.tp, self.tp + self.fn),
            "f1_score": (2 * self.tp, 2 * self.tp + self.fp + self.fn),
        }[score_name]

    def exact(self, score_name: str) -> Column:
        """Return the unrounded score, or 0 if its denominator is 0."""
        return ratio_or_zero(*self.fraction(score_name))

    def reported(self, score_name: str) -> Column:
        """Round a score half-to-even to three decimals, scaling first to keep ties exact."""
        numerator, denominator = self.fraction(score_name)
        return F.rint(ratio_or_zero(numerator * 1000, denominator)) / 1000


def validate_score_name(name: str) -> None:
    """Raise ``ValueError`` if ``name`` is not a supported score."""
    if name not in SCORE_NAMES:
        raise ValueError(
            f"unknown score {name!r}; choose from {', '.join(SCORE_NAMES)}"
        )


def count_cells(actual: Column, predicted: Column) -> list[Column]:
    """Build a count aggregate per confusion matrix cell, ignoring classes other than 0 and 1."""
    return [
        F.count(
            F.when((actual == actual_class) & (predicted == predicted_class), 1)
        ).alias(cell)
        for cell, (actual_class, predicted_class) in CONFUSION_CELLS.items()
    ]


def outcome(metric: Column, passed: Column) -> Column:
    """Return ``not_run`` if the metric is null, otherwise ``passed`` or ``failed``."""
    return F.when(metric.isNull(), "not_run").when(passed, "passed").otherwise("failed")
