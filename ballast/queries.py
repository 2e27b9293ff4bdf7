"""Registry of the predefined queries from all packages."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = "exposures loans stress counterparties disclosure scorecard monitoring streaming plans".split()


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name.

    Each takes a SparkSession and an input directory.
    """
    modules = (import_module(f"ballast.{package}.queries") for package in PACKAGES)
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
