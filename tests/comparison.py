"""Helpers for comparing tables, ignoring row order and tolerating floating-point error."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def rows_of(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows into a sorted list of tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values first, so rounding errors do not change the order."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(actual: DataFrame | pa.Table, expected) -> None:
    """Assert that the table contains exactly the expected rows, in any order."""
    actual_rows = rows_of(actual)
    expected_rows = sort_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert _values_match(got, want), f"found {got}, expected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the DuckDB query result."""
    actual = result_df.toArrow()
    expected = run_duckdb_query(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert_rows_equal(actual, rows_of(expected))


def _normalize_type(kind: pa.DataType) -> str:
    return f"list of {kind.value_type}" if pa.types.is_list(kind) else str(kind)


def _values_match(got, want) -> bool:
    if isinstance(got, list | tuple) and isinstance(want, list | tuple):
        return len(got) == len(want) and all(map(_values_match, got, want))
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-13)
    return got == want
