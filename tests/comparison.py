"""Helpers for comparing Spark results with DuckDB queries and with each other, ignoring row order."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from marginlens.sources.tables import INPUT_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the input tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in INPUT_SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query).to_arrow_table()
    actual = result.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    _assert_same(
        _rows(actual, actual.column_names), _rows(expected, actual.column_names)
    )


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    _assert_same(
        _rows(actual.toArrow(), actual.columns),
        _rows(expected.toArrow(), actual.columns),
    )


def group_rows(pdf: pd.DataFrame, *keys: str) -> dict[tuple, pd.DataFrame]:
    """Group rows by ``keys``, representing null key values as None."""
    groups = pdf.groupby(list(keys), dropna=False)
    return {
        tuple(None if pd.isna(value) else value for value in key): group
        for key, group in groups
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, with the final operator first."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def _get_column_types(table: pa.Table) -> dict[str, str]:
    def normalize_type(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype):
            return f"list of {normalize_type(dtype.value_type)}"
        return (
            "timestamp"
            if pa.types.is_timestamp(dtype)
            else str(dtype).replace("decimal64", "decimal128")
        )

    return {field.name: normalize_type(field.type) for field in table.schema}


def _rows(table: pa.Table, columns: Iterable[str]) -> list[tuple]:
    def get_sort_key(row: tuple) -> list[str]:
        return [str(value) for value in row if not isinstance(value, float)]

    def get_values(column: pa.ChunkedArray) -> list:
        return (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()

    return sorted(
        zip(*[get_values(table[column]) for column in columns]), key=get_sort_key
    )


def _assert_same(actual: list[tuple], expected: list[tuple]) -> None:
    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    for left, right in zip(actual, expected):
        assert left == right or all(
            map(values_match, left, right)
        ), f"\n  actual {left}\nexpected {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
