"""Catalog of predefined queries, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ridestitch import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Find all public functions in this package's modules that take `(spark, data_dir)` first."""
    queries = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        if module_info.ispkg:
            continue
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module_info.name and _is_query(function):
                queries[name] = function
    return queries


def _is_query(function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return parameters[:2] == ["spark", "data_dir"] and not function.__name__.startswith(
        "_"
    )
