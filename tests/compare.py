"""Helpers for comparing results as multisets of rows."""

import csv
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, Row

from purser.statements import get_sql_statement

SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def _sort_key(row):
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_floats), [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def collect_sorted_rows(result) -> list[tuple]:
    """Return the rows of a DataFrame or list as tuples in a deterministic order."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(tuple, rows), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point error."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, 1e-9, 1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row
    assert len(actual) == len(expected)


def run_statement(
    name: str, data_dir: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run the named SQL statement in DuckDB and return its Spark-style dtypes and its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(get_sql_statement(name))
        types = [
            SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def statement_rows(name: str, data_dir: str) -> list[Row]:
    """Return a SQL statement's result as `Row` objects, for use in a brute-force check."""
    dtypes, rows = run_statement(name, data_dir)
    row_factory = Row(*dict(dtypes))
    return [row_factory(*row) for row in rows]


def assert_matches_statement(actual: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the columns, types and rows match the result of the named SQL statement."""
    expected_dtypes, expected_rows = run_statement(name, data_dir)
    assert actual.dtypes == expected_dtypes
    assert_same_rows(actual, expected_rows)


def assert_near_rank(
    value: float, values: list[float], share: float, slack: float
) -> None:
    """Assert that the rank of `value` among n values is within `slack` * n + 1 of `share` * n."""
    ranks = [
        rank for rank, other in enumerate(sorted(values), start=1) if other == value
    ]
    assert (
        min(abs(rank - share * len(values)) for rank in ranks)
        <= slack * len(values) + 1
    )


def read_csv_records(folder: Path) -> list[dict[str, str]]:
    """Read the records of a folder's CSV files in filename order, without Spark."""
    records = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return records


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
