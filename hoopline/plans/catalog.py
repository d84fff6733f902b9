"""Discovery of the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hoopline.plans import (
    evaluation,
    feed,
    games,
    health,
    learning,
    loading,
    models,
    replays,
    service,
    snapshots,
    teams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    loading,
    feed,
    health,
    snapshots,
    games,
    teams,
    learning,
    models,
    evaluation,
    service,
    replays,
)


def discover_queries() -> dict[str, Query]:
    """Return all queries by name. Every public function defined in a query module is a query."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
