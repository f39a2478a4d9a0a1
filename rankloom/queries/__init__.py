"""Built-in reports over the standard tables.

Each report is a function of ``(spark, data_dir)``, where ``data_dir`` contains one ``<table>.parquet``
per table. Reports that can be expressed in SQL have a matching ``*_SQL`` constant with a simple
DuckDB reference query; the tests compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_REPORT_MODULES = (
    "medians",
    "cleaning",
    "ranks",
    "correlations",
    "timeseries",
    "significance",
    "noise",
    "estimates",
    "models",
    "upkeep",
)


def all_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all reports (the public functions of this package's report modules), keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in _REPORT_MODULES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
