"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillguard.plans import (
    features,
    ingest,
    monitoring,
    profiling,
    sampling,
    scoring,
    streams,
    training,
)

_MODULES = (
    ingest,
    features,
    sampling,
    training,
    scoring,
    monitoring,
    profiling,
    streams,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' public DataFrame-returning functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
