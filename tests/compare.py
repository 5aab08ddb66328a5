"""Helpers for comparing Spark results with DuckDB and inspecting query plans."""

from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str):
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _as_arrow(table):
    return table.toArrow() if isinstance(table, DataFrame) else table


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC)
    return "NaN" if value != value else value


def sorted_rows(table) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table in an order unaffected by floating-point error."""
    rows = [
        tuple(_normalize_value(value) for value in row.values())
        for row in _as_arrow(table).to_pylist()
    ]
    return sorted(
        rows,
        key=lambda row: [str(value) for value in row if not isinstance(value, float)],
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that both tables hold the same multiset of rows. Only doubles are compared with a tolerance."""
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame or Arrow table has the same columns and rows as DuckDB's result for ``sql``."""
    actual = _as_arrow(result)
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()
