"""Query registry that maps names to the public functions of each package's `queries` module.

A query takes a SparkSession and a directory of source tables, and returns a DataFrame.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "sources",
    "quality",
    "cleaning",
    "features",
    "warehouse",
    "reports",
    "streaming",
    "models",
)


def import_query_modules() -> list[ModuleType]:
    return [import_module(f"{__package__}.{package}.queries") for package in PACKAGES]


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in import_query_modules()
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
