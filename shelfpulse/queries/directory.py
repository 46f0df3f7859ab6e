"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.queries import (
    changes,
    collection,
    history,
    loading,
    maintenance,
    models,
    offers,
    search,
    streams,
    volatility,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    collection,
    loading,
    maintenance,
    offers,
    changes,
    volatility,
    history,
    search,
    streams,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name and in definition order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
