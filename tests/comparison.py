"""Compare a job's output with the result of its reference SQL statement."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.queries.sql import load_statements
from footfall.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')")
        return pa.table(connection.sql(sql).arrow())


def assert_matches_statement(result: DataFrame, name: str, data_dir: str) -> None:
    assert_same_rows(result.toArrow(), run_sql(load_statements()[name], data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and small float differences."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(map(_strip_timezone, column.to_pylist()) for column in table.columns))
    return sorted(rows, key=_row_sort_key)


def _row_sort_key(row: tuple) -> tuple:
    doubles = [value for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), doubles


def _strip_timezone(value):
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, list):
        return [_strip_timezone(item) for item in value]
    if isinstance(value, dict):
        return {key: _strip_timezone(item) for key, item in value.items()}
    return value


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return got == wanted
