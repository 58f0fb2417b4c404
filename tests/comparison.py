"""Compare results as multisets of rows, with a floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO

import duckdb
from pyspark.sql import DataFrame

from forkline.sources.tables import SCHEMAS


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted((tuple(row.values()) for row in collect_records(df)), key=_sort_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on the same DataFrame, this is the final adaptive plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{len(actual)} and {len(expected)} rows; {actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with database(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    assert_same_rows(collect_records(df), expected.to_pylist())


def _sort_key(value: object) -> str:
    if isinstance(value, dict):
        return _sort_key(sorted(value.items()))
    if isinstance(value, list | tuple):
        return f"[{','.join(map(_sort_key, value))}]"
    return f"{round(value, 6) + 0.0:.6f}" if isinstance(value, float) else repr(value)


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_is_close(a[key], b[key]) for key in a)
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
