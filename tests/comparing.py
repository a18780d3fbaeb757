"""Helpers for order-insensitive table comparison, with exact types and a float tolerance."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from shelfcast.schemas import INPUT_TABLES


def run_duckdb_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with the input tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for name, data_type in _column_types(actual):
        if pa.types.is_floating(data_type):
            assert (
                actual[name].is_null() == expected[name].is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual[name].drop_null(),
                expected[name].drop_null(),
                rtol=1e-9,
                atol=1e-13,
                equal_nan=False,
                err_msg=name,
            )
        else:
            assert actual[name] == expected[name], f"values differ in {name}"


def approx_rmse(errors) -> object:
    """Return the RMSE wrapped in `pytest.approx`, for comparison with `==`."""
    return pytest.approx(float(np.sqrt(np.mean(np.square(errors)))), rel=1e-9)


def collect_sorted_rows(df: DataFrame, *order_by: str) -> list[tuple]:
    return [tuple(row) for row in df.orderBy(*order_by or df.columns).collect()]


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sort_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
