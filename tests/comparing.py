"""Helpers that compare Spark results with DuckDB results and with expected rows."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

# Maps Spark type names to DuckDB type names where they differ by more than case.
_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<int>": "INTEGER[]",
    "array<double>": "DOUBLE[]",
}


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def query_duckdb(folder: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the tables in ``folder`` and return its rows."""
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).fetchall()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sort_key(row: Sequence) -> tuple:
    exact_keys = [
        repr(value) if not isinstance(value, float | list) else "" for value in row
    ]
    float_keys = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return exact_keys, float_keys


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    return actual == expected


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that the rows are equal, within floating-point tolerance for doubles."""
    actual, expected = list(actual), list(expected)
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or _is_close(
            row, expected_row
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    df: DataFrame, folder: str, sql: str, ordered: bool = False
) -> None:
    """Assert that a DataFrame's column names, types and rows match DuckDB's result for ``sql``."""
    with connect_duckdb(folder) as connection:
        relation = connection.sql(sql)
        expected_schema = [
            (name, str(dtype)) for name, dtype in zip(relation.columns, relation.types)
        ]
        expected = relation.fetchall()
    actual_schema = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(collect_rows(df), expected, ordered)


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the Spark jobs that an action triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))
