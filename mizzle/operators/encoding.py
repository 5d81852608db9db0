"""One-hot encoding with categories fitted on a training split."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_CATEGORIES = 10_000


@dataclass(frozen=True)
class OneHot:
    """One-hot encoder for integer columns. Categories are sorted ascending, nulls last."""

    categories: Mapping[str, Sequence[int | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "OneHot":
        """Collect each column's categories, raising if the total exceeds ``MAX_CATEGORIES``."""
        if not columns:
            return cls({})
        distinct_df = df.unpivot([], list(columns), "column", "value").distinct()
        rows = (
            distinct_df.orderBy(F.asc_nulls_last("value"))
            .limit(MAX_CATEGORIES + 1)
            .collect()
        )
        if len(rows) > MAX_CATEGORIES:
            raise ValueError(
                f"more than {MAX_CATEGORIES} categories in {', '.join(columns)}"
            )
        return cls(
            {
                name: [row.value for row in rows if row.column == name]
                for name in columns
            }
        )

    def indicators(self, column: str) -> list[Column]:
        """Return a 0/1 indicator per category. Unseen values are encoded as all zeros."""
        return [
            F.col(column).eqNullSafe(value).cast("int")
            for value in self.categories[column]
        ]

    def vector(self, column: str) -> Column:
        """Return a column's indicators as a single array."""
        return F.array(*self.indicators(column)).cast("array<int>")

    def describe(self) -> dict[str, dict[str, int | None]]:
        """Return a mapping from indicator name to category for each column."""
        return {
            column: {
                f"{column}_{'null' if value is None else value}": value
                for value in values
            }
            for column, values in self.categories.items()
        }
