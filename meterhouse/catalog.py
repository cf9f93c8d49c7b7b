"""Registry of built-in queries. Each takes `(spark, data_dir)` and returns a DataFrame."""

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

PACKAGES = (
    "streaming",
    "lake",
    "warehouse",
    "reports",
    "quality",
    "hierarchy",
    "analytics",
    "models",
    "plans",
)


def get_module_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a module, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_package_queries(package: str) -> dict[str, Callable[..., DataFrame]]:
    return get_module_queries(importlib.import_module(f"meterhouse.{package}.queries"))


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
