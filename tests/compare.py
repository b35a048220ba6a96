"""Helpers for comparing DataFrames with expected values."""

from __future__ import annotations

import math
import os
from contextlib import redirect_stdout
from io import StringIO

import duckdb
import pytest


def rows(df):
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(tuples):
    """Sort rows by their non-float values first, so that floating-point error cannot change the order."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [repr(value) for value in row]

    return sorted(tuples, key=sort_key)


def as_dict(df, keys=1):
    """Map the first `keys` columns to the remaining columns, asserting that keys are unique."""
    pairs = [(tuple(row[:keys]), tuple(row[keys:])) for row in df.collect()]
    mapping = {
        key[0] if keys == 1 else key: value[0] if len(value) == 1 else value
        for key, value in pairs
    }
    assert len(mapping) == len(pairs)
    return mapping


def close_to(expected):
    return pytest.approx(expected, rel=1e-9, abs=1e-9)


def connect(tables_dir):
    """Return a DuckDB connection with a view for each Parquet table in `tables_dir`."""
    connection = duckdb.connect()
    for entry in os.scandir(tables_dir):
        name, extension = os.path.splitext(entry.name)
        if extension == ".parquet":
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{entry.path}')"
            )
    return connection


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_matches_sql(df, sql, tables_dir):
    """Check column names and all rows against a DuckDB query over the same tables."""
    cursor = connect(tables_dir).execute(sql)
    assert df.columns == [column[0] for column in cursor.description]
    expected = sort_rows(cursor.fetchall())
    actual = rows(df)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row!r:.600} is not {expected_row!r:.600}"
    assert len(actual) == len(expected)


def has_skew_join(df):
    """Run a query and return whether any of its joins split a skewed partition across tasks."""
    df.collect()
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    return "skew=true" in plan.getvalue()
