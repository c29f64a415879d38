"""Helpers for comparing results against reference SQL queries."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(sql: str, data_dir) -> pa.Table:
    """Run a query in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: pa.Table, sql: str, data_dir) -> None:
    expected = run_sql(sql, data_dir)
    assert result.column_names == expected.column_names, expected.column_names
    for actual_field, expected_field in zip(result.schema, expected.schema):
        if not pa.types.is_list(actual_field.type):
            assert actual_field.type == expected_field.type, (
                actual_field,
                expected_field,
            )
    assert_same_rows(to_tuples(result), to_tuples(expected))


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    count_message = f"{len(actual)} rows against {len(expected)} expected"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (count_message, actual_row, expected_row)
    assert len(actual) == len(expected), count_message


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value:.6e}" if isinstance(value, float) else repr(value) for value in row
    ]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9)
    return a == b
