"""Predefined queries that run the jobs. Each takes a Spark session and a folder of raw tables and returns a DataFrame.

They demonstrate every job end to end with typical parameters. Output is written to a temporary warehouse under
`spark.checkpoint.dir` that lasts for the lifetime of the application. To keep it, call the job with your own warehouse.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_MODULES = "loading deliveries cleaning searching profiling quality crm places changes streams models".split()


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries, keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
