"""Compare results row by row, ignoring row order, with a floating-point tolerance."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tapetalk.sources.tables import SCHEMAS

Result = DataFrame | pa.Table | list


def run_sql(sql: str, capture_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against a capture's tables and return the result."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(capture_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(sql).arrow())


def collect_rows(result: Result) -> list[tuple]:
    """Collect a result as tuples, with timestamps as timezone-naive UTC datetimes."""
    if isinstance(result, list):
        return [
            tuple(x.replace(tzinfo=None) if isinstance(x, datetime) else x for x in row)
            for row in result
        ]
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def assert_same_rows(actual: Result, expected: Result, tolerance: float = 1e-9) -> None:
    """Assert that both results contain the same rows, including duplicates, in any order."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = repr([value for value in row if not isinstance(value, float)])
        return non_float_key, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right and type(left) is type(right)

    actual_rows = sorted(collect_rows(actual), key=sort_key)
    expected_rows = sorted(collect_rows(expected), key=sort_key)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, capture_dir: str | Path) -> int:
    """Assert that the DataFrame has the same columns and rows as ``sql`` run on a capture; return the row count."""
    expected = run_sql(sql, capture_dir)
    assert sorted(actual_df.columns) == sorted(expected.column_names)
    assert_same_rows(actual_df, expected.select(actual_df.columns))
    return expected.num_rows
