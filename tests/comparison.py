"""Helpers for comparing tables regardless of row order."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match. Floats use a 1e-9 tolerance; null and NaN differ."""
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} for {expected.num_rows} rows"
    for name in actual.schema.names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            is_equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-9,
                equal_nan=True,
            )
        else:
            is_equal = pc.fill_null(pc.equal(actual_col, expected_col), True).to_numpy()
        is_equal = is_equal & (
            actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
        )
        if not is_equal.all():
            rows = [
                table.slice(is_equal.argmin(), 1).to_pylist()
                for table in (actual, expected)
            ]
            raise AssertionError(
                f"{name} differs in {(~is_equal).sum()} rows: {rows[0]} for {rows[1]}"
            )


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    table = pa.table(
        {name: _normalize_column(table[name]) for name in table.schema.names}
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _normalize_column(column: pa.ChunkedArray) -> pa.ChunkedArray:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.timestamp("us"))
    if pa.types.is_list(column.type):
        return pa.chunked_array(
            [[str(item) for item in column.to_pylist()]], pa.string()
        )
    return column
