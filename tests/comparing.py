"""Helpers for comparing results with expected rows, ignoring row order and floating-point rounding."""

import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tabulith.plans import expected_sql


def _sort_key(value):
    if isinstance(value, list | tuple):
        return (2, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (0, 1) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (0, 0) if value is None else (1, value)


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows = sorted(map(tuple, rows), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert _is_close(left, right, tolerance), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
                )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the result of a DuckDB query."""
    columns, rows = run_sql(sql, data_dir)
    assert actual.columns == columns
    assert_rows_equal(actual, rows)


def assert_query_matches_its_sql(
    spark: SparkSession, query: Callable, data_dir: str
) -> None:
    """Assert that a query matches the reference SQL file of the same name in its package."""
    package = query.__module__.rpartition(".")[0]
    assert_matches_sql(
        query(spark, data_dir), expected_sql(package, query.__name__), data_dir
    )


def records(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts, for use in brute-force reference implementations."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
