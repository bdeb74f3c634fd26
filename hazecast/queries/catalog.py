"""Discovery of built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hazecast.queries import (
    audits,
    collection,
    features,
    forecasting,
    histories,
    network,
    reports,
    streams,
    verification,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    collection,
    histories,
    features,
    network,
    audits,
    reports,
    verification,
    forecasting,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return the public `(spark, data_dir)` functions defined in the query modules, by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_reference_sql(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
