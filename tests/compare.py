"""Helpers for comparing tables regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            # Parquet statistics exclude NaN, so DuckDB would otherwise assume there are no NaN values.
            connection.execute(
                f"""CREATE VIEW "{path.stem}" AS FROM read_parquet('{files}', can_have_nan = true)"""
            )
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-floating-point columns first, so that rounding errors cannot change the order."""
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), f"nulls of {name}"
    )
    if pa.types.is_list(actual.type):
        _assert_same_values(
            pc.list_value_length(actual), pc.list_value_length(expected), name
        )
        _assert_same_values(actual.flatten(), expected.flatten(), name)
    elif pa.types.is_struct(actual.type):
        for field in actual.type:
            _assert_same_values(
                actual.field(field.name), expected.field(field.name), name
            )
    else:
        assert actual.type == expected.type, name
        values = [
            array.drop_null().to_numpy(zero_copy_only=False)
            for array in (actual, expected)
        ]
        if pa.types.is_floating(actual.type):
            np.testing.assert_allclose(
                *values, rtol=1e-11, atol=1e-10, equal_nan=False, err_msg=name
            )
        else:
            np.testing.assert_array_equal(*values, name)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match. Doubles are compared with a tolerance and must not be NaN."""
    actual, expected = (
        _sort_table(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )
