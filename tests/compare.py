"""Compare Spark results against DuckDB results or explicit expected rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "reports",
    "reports_prior",
    "snapshot_files",
    "snapshot_rows",
    "regional_based",
    "country_based",
    "dashboard_views",
)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def _sort_key(row: tuple) -> list[tuple]:
    def value_key(value) -> tuple:
        if value is None:
            return (0,)
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (1, value)

    return [value_key(value) for value in row]


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by value."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=_sort_key)


def _same_value(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows(result: DataFrame | pa.Table, expected) -> None:
    """Assert that the rows match, including duplicate counts but ignoring order."""
    actual = sorted_rows(result)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual, expected, strict=False):
        matches = row == expected_row or (
            len(row) == len(expected_row) and all(map(_same_value, row, expected_row))
        )
        assert matches, f"{row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that column names, column order, types and rows match the DuckDB query result."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names, actual.schema.names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert_rows(actual, sorted_rows(expected))
