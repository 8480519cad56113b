"""Helpers for comparing results, inspecting query plans and running reference SQL in DuckDB."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from parcelyard.plans.directory import load_sql
from parcelyard.sources.shop import Shop


@cache
def _connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in Shop.table_names():
        path = Path(folder) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_named_sql(name: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a named SQL query or shared CTE on the tables in ``folder``; return columns and rows."""
    return run_sql(load_sql(name), folder)


def run_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run arbitrary SQL on the tables in ``folder``; return columns and rows."""
    with _connect_duckdb(folder).cursor() as cursor:
        result = cursor.sql(sql)
        return list(result.columns), result.fetchall()


def run_named_sql_as_dicts(name: str, folder: str) -> list[dict]:
    """Like ``run_named_sql``, but return each row as a dictionary."""
    columns, rows = run_named_sql(name, folder)
    return [dict(zip(columns, row)) for row in rows]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as tuples, optionally selecting only the given columns."""
    return [tuple(row) for row in df.select(*columns or "*").collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its initial and final adaptive (AQE) plans."""
    df.collect()
    return get_physical_plan(df)


def count_scanned_rows(df: DataFrame, column: str) -> int:
    """Count the rows output by Parquet scans that read ``column``. Requires AQE to be off."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in map(leaves.apply, range(leaves.size()))
        if "parquet" in scan.nodeName() and column in list(scan.schema().fieldNames())
    )


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Count the rows written by shuffles that include ``column``. Requires AQE to be off."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    shuffled_rows = 0
    while nodes:
        node = nodes.pop()
        nodes += map(node.children().apply, range(node.children().size()))
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            shuffled_rows += node.metrics().apply("shuffleRecordsWritten").value()
    return shuffled_rows


def _to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(
        tuple(
            float(f"{value:.11g}") if isinstance(value, float) else value
            for value in row
        )
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts = _to_multiset(actual)
    expected_counts = _to_multiset(expected)
    missing = list(expected_counts - actual_counts)
    extra = list(actual_counts - expected_counts)
    if missing or extra:
        raise AssertionError(
            f"{len(missing)} rows missing, such as {sorted(missing, key=repr)[:3]}\n"
            f"{len(extra)} rows too many, such as {sorted(extra, key=repr)[:3]}"
        )


def assert_matches_sql(result_df: DataFrame, name: str, folder: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the named SQL query."""
    columns, rows = run_named_sql(name, folder)
    assert result_df.columns == columns
    assert_same_rows(result_df, rows)
