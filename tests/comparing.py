"""Helpers for comparing a Spark job's output with its reference SQL query."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from senseweave.plans.sql import load_sql

Record = dict[str, Any]


def collect_records(df: DataFrame) -> list[Record]:
    """Collect a DataFrame's rows as nested dicts."""
    return [row.asDict(recursive=True) for row in df.collect()]


def run_sql(sql: str, data_dir: Path | str) -> tuple[list[str], list[Record]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "**/*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).to_view(path.stem)
        result = conn.sql(sql)
        return result.columns, [
            dict(zip(result.columns, row)) for row in result.fetchall()
        ]


def run_reference_sql(query_name: str, data_dir: Path | str) -> list[Record]:
    """Run one of the library's reference SQL queries and return its rows."""
    return run_sql(load_sql(query_name), data_dir)[1]


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: Path | str) -> int:
    """Assert that columns and rows match the reference SQL query, and return the row count."""
    columns, expected = run_sql(load_sql(query_name), data_dir)
    if "created_at" not in columns:
        df = df.drop("created_at")
    assert df.columns == columns
    assert_same_rows(collect_records(df), expected)
    return len(expected)


def assert_same_rows(actual: list[Record], expected: list[Record]) -> None:
    """Assert that rows match in any order, with a float tolerance as summation order can vary."""
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(got, wanted), f"\n   got {got}\nwanted {wanted}"
    assert len(actual) == len(expected)


def _sort_key(row: Record) -> tuple[str, str]:
    non_float_values = [value for value in row.values() if not isinstance(value, float)]
    return repr(non_float_values), repr(list(row.values()))


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, dict) and isinstance(wanted, dict):
        return list(got) == list(wanted) and all(
            map(_values_match, got.values(), wanted.values())
        )
    if isinstance(got, float) and isinstance(wanted, float):
        is_close = math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
        return is_close or (math.isnan(got) and math.isnan(wanted))
    return got == wanted and (isinstance(got, datetime) or type(got) is type(wanted))
