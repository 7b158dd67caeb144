"""Helpers for comparing Spark results with DuckDB results or hand-written expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from adfunnel.queries.snapshot import TABLE_NAMES


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_NAMES.values():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC regardless of the system time zone."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in collect_dicts(result)]


def _sort_key(row: tuple) -> tuple:
    return [str(value) for value in row if not isinstance(value, float)], [
        v for v in row if isinstance(v, float)
    ]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1.1e-9)
    return one == other


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order. Doubles may differ in the ninth decimal, as sums are order-dependent."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same schema (column names, types and order) and the same rows."""
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"got {actual_schema}, expected {expected_schema}"
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))
