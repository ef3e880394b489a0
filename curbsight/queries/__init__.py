"""Predefined queries over a data directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data also accept
an ``output`` directory, which defaults to a new one under the cluster's shared directory. Queries
that can be expressed in SQL have an equivalent DuckDB SQL constant next to them, and the tests
compare the two.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

TOPICS = (
    "reports",
    "dashboard",
    "traffic",
    "timeline",
    "places",
    "boxes",
    "models",
    "frames",
    "detections",
    "ingest",
    "maintenance",
    "streams",
)


def get_queries_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, in topic order."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: query
        for module in modules
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
