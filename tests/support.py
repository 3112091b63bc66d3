"""Helpers for building test rows and comparing results."""

from collections.abc import Iterable, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

# Disable auto-broadcast joins and AQE partition coalescing so small tables are shuffled like large ones.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_order(number: int, day: int, status: str = "Open", customer: int = 1) -> tuple:
    return number, date(2024, 1, day), date(2024, 2, 1), None, status, None, customer


def line(number: int, quantity: int = 1, price: str = "2.50") -> tuple:
    return number, "P1", quantity, Decimal(price), 1


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def fetch_one_row(data_dir: str, query: str) -> tuple:
    [row] = connect_duckdb(data_dir).sql(query).fetchall()
    return row


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples sorted by their non-float values, since floats may differ in the last digits."""

    def sort_key(row: tuple) -> list:
        return [(value is None, value) for value in row if not isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared approximately."""
    actual_rows = sort_rows(actual.collect())
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        assert actual.columns == expected.columns
        assert_rows_equal(actual, expected.fetchall())


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
