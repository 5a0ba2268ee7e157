"""Registry of built-in queries, discovered from the public functions in each package's `queries` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QUERY_PACKAGES = (
    "plans",
    "sources",
    "ingest",
    "models",
    "places",
    "quality",
    "reports",
    "seismology",
    "streaming",
    "learning",
)

# A query takes a SparkSession and the directory containing the input tables.
Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    modules = [
        import_module(f"tremorlake.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def summary(query: Query) -> str:
    return inspect.getdoc(query).splitlines()[0]
