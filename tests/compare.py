"""Helpers for comparing query results as multisets of rows."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from ridestitch.plans.sql import load_sql
from ridestitch.sources.tables import TABLE_SCHEMAS


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, converting timestamps to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def read_input_rows(data_dir, table_name: str) -> list[dict]:
    """Read the rows of an input table."""
    return collect_rows(pq.read_table(Path(data_dir, f"{table_name}.parquet")))


def run_reference_sql(query_name: str, data_dir) -> list[dict]:
    """Run the reference SQL for `query_name` in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        result = connection.sql(load_sql(query_name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that rows and column order match, ignoring row order and float rounding errors."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            map(_same_value, actual_row.values(), expected_row.values())
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(spark, query, data_dir) -> list[dict]:
    """Assert that a query matches its reference SQL, and return its rows."""
    actual = collect_rows(query(spark, str(data_dir)))
    assert_same_rows(actual, run_reference_sql(query.__name__, data_dir))
    return actual


def _same_value(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-7)
    return type(one) is type(other) and one == other


def _sort_key(row: dict) -> tuple:
    exact_values = [
        _format_value(value) for value in row.values() if not isinstance(value, float)
    ]
    return exact_values, [
        f"{value:.6g}" for value in row.values() if isinstance(value, float)
    ]


def _format_value(value) -> str:
    return value.isoformat() if isinstance(value, datetime) else repr(value)
