"""Finding the ready-made queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

# The packages whose ``queries`` module has functions of a session and a folder of source tables.
PACKAGES = ("plans", "model", "analyses", "audits", "changes", "streaming", "learning")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every such function by its name."""
    modules = [import_module(f"cardloom.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
