"""Registry of the built-in queries and their reference SQL implementations.

Each query that can be expressed in SQL has a file of the same name in ``sql``. These files target
DuckDB, favour clarity over speed, and are used to cross-check results in the tests. A statement can
reference any other statement by name, as well as the shared definitions in ``sql/terms``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from parcelyard.plans import (
    analytics,
    catalogue,
    exchange,
    history,
    orders,
    predictions,
    shipping,
    stock,
    streams,
)
from parcelyard.sources.shop import ShopSource

Query = Callable[[SparkSession, ShopSource], DataFrame]

QUERY_MODULES = (
    orders,
    history,
    exchange,
    catalogue,
    stock,
    shipping,
    analytics,
    predictions,
    streams,
)
SQL_FOLDER = Path(__file__).parent / "sql"


def get_all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    return sorted(path.stem for path in SQL_FOLDER.glob("*.sql"))


def load_sql(name: str) -> str:
    """Return executable SQL for a query or shared definition, including its dependencies."""
    return resolve_sql_dependencies(f"SELECT * FROM {name}")


def resolve_sql_dependencies(sql: str) -> str:
    """Wrap ``sql`` in a query that defines its transitive dependencies as CTEs."""
    sql_paths = {path.stem: path for path in SQL_FOLDER.rglob("*.sql")}
    dependencies: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for table_name in re.findall(r"\b(?:FROM|JOIN) (\w+)", statement):
            if table_name in sql_paths and table_name not in dependencies:
                dependency_sql = (
                    sql_paths[table_name].read_text(encoding="utf-8").strip()
                )
                collect_dependencies(dependency_sql)
                dependencies[table_name] = dependency_sql

    collect_dependencies(sql)
    ctes = ",\n".join(f"{name} AS (\n{body}\n)" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM ({sql})"
