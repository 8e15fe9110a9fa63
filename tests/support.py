"""Helpers for comparing results and running the reference SQL in DuckDB."""

from collections.abc import Iterable
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from playtrace.sources.schemas import TABLE_SCHEMAS
from playtrace.statements import load_statement


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows in a deterministic order, with timestamps normalized to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return in_order(zip(*columns))


def in_order(records: Iterable[tuple]) -> list[tuple]:
    def sort_key(record: tuple) -> list[str]:
        return [
            f"{value + 0:.6g}" if isinstance(value, float) else repr(value)
            for value in record
        ]

    return sorted(map(tuple, records), key=sort_key)


def assert_rows(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared approximately."""
    actual_rows = rows(result)
    expected_rows = in_order(expected)
    assert actual_rows == [
        tuple(map(_approx_if_float, record)) for record in expected_rows
    ]


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the library's SQL statement `name` in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(load_statement(name)).to_arrow_table()


def assert_matches_sql(result: DataFrame, name: str, data_dir: str) -> None:
    expected = run_reference_sql(name, data_dir)
    assert result.columns == expected.column_names
    assert_rows(result, rows(expected))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )
