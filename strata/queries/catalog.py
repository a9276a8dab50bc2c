"""Query discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import strata.queries

Query = Callable[[SparkSession, str], DataFrame]

_HELPER_MODULES = ("catalog", "inputs", "sql")


def discover_queries() -> dict[str, Query]:
    """Return the public functions of this package's query modules, keyed by name."""
    module_names = (
        module_info.name
        for module_info in pkgutil.iter_modules(strata.queries.__path__)
    )
    modules = (
        importlib.import_module(f"strata.queries.{name}")
        for name in module_names
        if name not in _HELPER_MODULES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB statement, if it has one."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
