"""Lookup of predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.plans import (
    estimates,
    franchises,
    incremental,
    loading,
    products,
    quality,
    revenue,
    streams,
)

_QUERY_MODULES = (
    loading,
    franchises,
    quality,
    revenue,
    products,
    incremental,
    streams,
    estimates,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
