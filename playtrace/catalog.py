"""Registry of built-in queries: the public functions of each package's `queries` module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = ("plans", "features", "analysis", "quality", "streaming", "social", "models")

Query = Callable[..., DataFrame]


def get_package_queries(package: str) -> dict[str, Query]:
    """Return a package's queries by name. Each takes a SparkSession and the input data directory."""
    module = importlib.import_module(f"playtrace.{package}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
