"""Helpers for comparing query results, ignoring row order."""

import math
from pathlib import Path

import duckdb

_DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(sql, data_dir):
    """Run DuckDB SQL on the tables in `data_dir` and return the (column name, Spark type) pairs and the rows."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    result = connection.sql(sql)
    types = [
        _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
        for dtype in result.types
    ]
    return list(zip(result.columns, types)), result.fetchall()


def sql_rows(sql, data_dir):
    return run_sql(sql, data_dir)[1]


def _row_sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-7, abs_tol=1e-8) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def sorted_rows(result):
    """Return the rows of a DataFrame or list as tuples in a deterministic order."""
    rows = result.collect() if hasattr(result, "collect") else result
    return sorted(map(tuple, rows), key=_row_sort_key)


def assert_same_rows(actual, expected):
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that column names, types and rows match the SQL result, and return the row count."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes, f"got {df.dtypes}, expected {expected_dtypes}"
    assert_same_rows(df, expected_rows)
    return len(expected_rows)
