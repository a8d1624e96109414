"""Registry of named queries, discovered from each subpackage's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = ("sources", "star", "plans", "audits", "analytics", "models", "streaming")

Query = Callable[[SparkSession, str], DataFrame]


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the public functions in a subpackage's ``queries`` module that take ``data_dir``."""
    module = import_module(f"rosterlake.{package}.queries")
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all subpackages, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
