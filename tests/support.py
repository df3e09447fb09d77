"""Helpers for writing small test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from jobloom.plain_sql import load_sql_statements
from jobloom.sources.schemas import TABLE_SCHEMAS

Rows = list[dict[str, Any]]

SQL_STATEMENTS = load_sql_statements()


def write_rows(path: Path, table: str, rows: Iterable[Mapping[str, Any]]) -> None:
    """Write rows to a single Parquet file using the table's schema; missing fields are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table])), path
    )


def write_tables(folder: Path, **tables: Rows) -> str:
    """Write every table in ``TABLE_SCHEMAS``; tables that are not provided are written empty."""
    for name in TABLE_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_rows(folder: str, table: str) -> Rows:
    return pq.read_table(Path(folder) / f"{table}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> Rows:
    return [row.asDict(recursive=True) for row in df.collect()]


def run_sql(folder: str, statement: str) -> Rows:
    """Run SQL text, or a named statement from ``SQL_STATEMENTS``, in DuckDB against the folder's tables."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(SQL_STATEMENTS.get(statement, statement))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: Rows | DataFrame, expected: Rows | DataFrame) -> None:
    """Assert that rows and column names match in any order. Floats use a tolerance, as summation order may differ."""
    actual_rows, expected_rows = (
        _normalize_rows(collect_rows(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def select_columns(rows: Rows, *columns: str) -> Rows:
    return [{name: row[name] for name in columns} for row in rows]


def _normalize_rows(rows: Rows) -> Rows:
    def to_utc(value: Any) -> Any:
        return value.astimezone(timezone.utc) if isinstance(value, datetime) else value

    def sort_key(row: dict[str, Any]) -> tuple[list[str], list[float]]:
        non_float_values = [
            repr(value) for value in row.values() if not isinstance(value, float)
        ]
        return non_float_values, [
            value for value in row.values() if isinstance(value, float)
        ]

    return sorted(
        ({name: to_utc(row[name]) for name in sorted(row)} for row in rows),
        key=sort_key,
    )


def _values_equal(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected and type(actual) is type(expected)
