"""Catalog of built-in queries: the ``(spark, data_dir)`` functions in each ``queries`` module."""

import importlib
import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "dashboard",
    "quality",
    "streaming",
    "estimates",
    "models",
    "sources",
    "sinks",
    "operators",
    "functions",
)


def all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by function name."""
    modules = (
        importlib.import_module(f"caseatlas.{package}.queries") for package in _PACKAGES
    )
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL over the data directory's tables, if it has any."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
