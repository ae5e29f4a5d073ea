"""Helpers for comparing Spark results with independent reference queries run in DuckDB."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first, optionally selecting only ``columns``."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows) -> list[tuple]:
    """Sort by non-float fields first, so that floating-point error cannot reorder rows."""

    def sort_key(row: tuple) -> tuple:
        exact_fields = [(v is not None, 0 if isinstance(v, float) else v) for v in row]
        return exact_fields, [(math.isnan(v), v) for v in row if isinstance(v, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    with connect(data_dir) as connection:
        result = connection.execute(sql)
        expected_types = [(name, str(dtype)) for name, dtype, *_ in result.description]
        expected = result.fetchall()
    assert df.dtypes == [
        (name, _DUCKDB_TYPES.get(dtype, dtype.lower()))
        for name, dtype in expected_types
    ]
    assert_same_rows(collect_sorted_rows(df), expected)


def _is_close(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-10, abs_tol=1e-12)
    return ours == theirs


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``df``, this is the executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()
