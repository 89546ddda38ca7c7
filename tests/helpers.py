"""Test helpers for reading the input tables without Spark and comparing results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.schemas import TABLES

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "BIGINT[]": "array<bigint>",
    "DOUBLE[]": "array<double>",
    "VARCHAR[]": "array<string>",
}


@cache
def database(tables: str):
    """Return an in-memory DuckDB connection loaded with every table in the `tables` directory."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(tables) / f"{name}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def query_to_pandas(tables: str, sql: str) -> pd.DataFrame:
    return database(tables).sql(sql).df()


def write_text_files(tables: str, output_dir: Path) -> None:
    """Reconstruct the original CSV files from the raw lines in `student_csv`."""
    output_dir.mkdir()
    sql = "SELECT file_name, string_agg(line_text || chr(10), '' ORDER BY line_no) FROM student_csv GROUP BY 1"
    for name, text in database(tables).sql(sql).fetchall():
        (output_dir / name.replace("é", "e")).write_text(text, encoding="utf-8")


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute `df` and return the row count of each shuffle, largest first. `df` must be planned with AQE disabled."""
    return sorted((n_rows for n_rows, _ in _iter_shuffle_metrics(df)), reverse=True)


def max_shuffle_rows_per_task(df: DataFrame) -> float:
    """Like `shuffle_row_counts`, but return the highest average rows per task across all shuffles."""
    return max(n_rows / n_tasks for n_rows, n_tasks in _iter_shuffle_metrics(df))


def _iter_shuffle_metrics(df: DataFrame) -> Iterator[tuple[int, int]]:
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            yield node.metrics().apply(
                "shuffleRecordsWritten"
            ).value(), node.numPartitions()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def assert_matches_sql(df: DataFrame, sql: str, tables: str) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    expected = database(tables).sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(data_type), str(data_type).lower())
        for data_type in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal ignoring order, comparing doubles with a tolerance and treating NaNs as equal."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_equal(
            actual_row, expected_row
        ), f"{tuple(actual_row)} != {tuple(expected_row)}"


def _values_equal(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (0, 0) if value is None else (1, value)
