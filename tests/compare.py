"""Helpers for comparing Spark results with DuckDB results and with each other."""

from __future__ import annotations

import contextlib
import functools
import io
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


@functools.cache
def _get_connection(data_dir: str):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
    return connection


def run_sql(data_dir: str, statement: str) -> pa.Table:
    return pa.table(_get_connection(data_dir).sql(statement))


def _to_normalized_arrow(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to Arrow with naive UTC timestamps and all columns nullable."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls last. Floats are compared last and rounded, since engines differ in the final digits."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is None, 0 if value is None or isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    return sort_rows(
        zip(
            *(column.to_pylist() for column in _to_normalized_arrow(result).columns),
            strict=True,
        )
    )


def collect_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return collect_rows(run_sql(data_dir, statement))


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = _to_normalized_arrow(actual)
    expected = _to_normalized_arrow(expected)
    assert (
        actual.schema == expected.schema
    ), f"\n{actual.schema}\n--- expected ---\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(
        collect_rows(actual), collect_rows(expected), strict=True
    ):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9, nan_ok=True) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert (
                list(actual_row) == approx_row
            ), f"{actual_row}, expected {expected_row}"


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the result matches the SQL and uses no Cartesian product, nested loop join or row-wise Python UDF."""
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_plan(result)
    )
    assert_results_equal(result, run_sql(data_dir, statement))


def parametrize_queries(*pairs):
    """Parametrize a test over pairs of a ``query`` and its reference SQL ``statement``."""
    return pytest.mark.parametrize(
        ("query", "statement"), pairs, ids=[query.__name__ for query, _ in pairs]
    )


def get_executed_plan(result: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    result.collect()
    return get_plan(result)


def get_plan(result: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        result.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]
