"""Column-level DataFrame operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mizzle.functions.values import blank_to_null, nan_to_null

_NULL_NORMALIZERS = {"double": nan_to_null, "string": blank_to_null}


def require_columns(
    df: DataFrame, columns: Iterable[str], description: str = "the input"
) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise ValueError(f"{description} lacks the columns: {', '.join(missing)}")


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns and, unlike ``DataFrame.drop``, raise if any are missing."""
    require_columns(df, columns)
    return df.drop(*columns)


def make_unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to a helper column name until it collides with no existing column."""
    existing = {name.lower() for name in df.columns}
    while candidate in existing:
        candidate += "_"
    return candidate


def normalize_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and empty strings with null in the given columns."""
    return df.withColumns(
        {
            name: _NULL_NORMALIZERS[data_type](F.col(name))
            for name, data_type in df.dtypes
            if name in columns and data_type in _NULL_NORMALIZERS
        }
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
