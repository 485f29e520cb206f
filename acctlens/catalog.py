"""Catalog of the built-in queries defined in each package's ``queries`` module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_PACKAGES = (
    "sources",
    "operators",
    "features",
    "evaluation",
    "graph",
    "learning",
    "jobs",
    "streaming",
)


def get_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions by name. Each takes a SparkSession and a table directory."""
    modules = [
        importlib.import_module(f"acctlens.{package}.queries") for package in _PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
