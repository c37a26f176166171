"""Registry of named queries: the public functions of each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "sales",
    "orders",
    "reports",
    "rfm",
    "quality",
    "baskets",
    "identity",
    "models",
    "plans",
    "streaming",
)


def get_named_queries(*packages: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the queries in the given packages (all by default). Each takes a session and the source tables."""
    modules = [
        import_module(f"tillhouse.{package}.queries")
        for package in packages or PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
