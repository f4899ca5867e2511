"""Helpers for comparing Spark results with DuckDB SQL and with expected rows computed in Python."""

import io
import math
from contextlib import redirect_stdout

import duckdb

from tests.samples import TABLES_BY_NAME


def run_sql(folder, query):
    """Run a DuckDB query against a data folder and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name, table in TABLES_BY_NAME.items():
            connection.sql(f"CREATE VIEW {name} AS FROM '{table.path_in(folder)}'")
        return connection.sql(query).to_arrow_table()


def collect_tuples(table):
    """Collect a DataFrame or an Arrow table as a list of tuples, with timestamps in UTC."""
    table = table.toArrow() if hasattr(table, "toArrow") else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def fetch_sql_rows(folder, query):
    return collect_tuples(run_sql(folder, query))


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _sort_key(row):
    return [
        (0,) if v is None else (1, round(v, 4) if isinstance(v, float) else v)
        for v in row
    ]


def _values_equal(a, b):
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_rows_equal(actual, expected):
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = sorted(
        actual if isinstance(actual, list) else collect_tuples(actual), key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def assert_matches_sql(actual, folder, query):
    expected = run_sql(folder, query)
    assert_rows_equal(actual.select(expected.column_names), collect_tuples(expected))
