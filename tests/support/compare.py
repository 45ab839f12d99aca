"""Helpers for comparing Spark results with DuckDB results and hand-written expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tapledger.plain_sql import plain_sql
from tapledger.sources.schemas import TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and return the result."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '**/*.parquet' if path.is_dir() else path}'"
            )
    return connection.sql(sql).to_arrow_table()


def to_records(table: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries, with timestamps in UTC."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def to_tuples(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the given columns (all by default) as a sorted list of tuples."""
    return _sort_rows(
        tuple(row[name] for name in columns or row) for row in to_records(table)
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(to_tuples(actual), to_tuples(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(actual: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that ``actual`` matches the result of the library's reference SQL for ``query_name``."""
    assert_tables_equal(actual, run_sql(data_dir, plain_sql(query_name)))


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [
            (value is not None, value) for value in row if not isinstance(value, float)
        ],
    )


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
