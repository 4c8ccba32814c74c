"""Registry of built-in queries: the public functions of each subpackage's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries by name. Each maps a session and an input directory to a DataFrame."""
    files = sorted(Path(__file__).parent.glob("*/queries.py"))
    modules = [
        import_module(f"crewledger.{file.parent.name}.queries") for file in files
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
