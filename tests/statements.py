"""Helpers for comparing a job's result with its reference DuckDB SQL statement."""

from __future__ import annotations

import importlib
import importlib.util
import math
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa

from neighborframe.catalog import JOBS


def _find_statement(job_name: str) -> str | None:
    sql_module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(sql_module_name) is None:
        return None
    return getattr(importlib.import_module(sql_module_name), job_name.upper(), None)


STATEMENTS = {name: sql for name in JOBS if (sql := _find_statement(name))}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: pa.Table, sql: str, data_dir: str) -> None:
    assert_same_rows(result, run_sql(sql, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order and floating-point rounding errors."""
    assert actual.column_names == expected.column_names, expected.column_names
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[list]:
    def sort_key(row: list) -> tuple:
        exact_values = [
            str(value) for value in row if isinstance(value, (int, str, date))
        ]
        return exact_values, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted((list(row.values()) for row in table.to_pylist()), key=sort_key)


def _values_match(got, wanted) -> bool:
    if type(got) is not type(wanted):
        return False
    if isinstance(got, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
