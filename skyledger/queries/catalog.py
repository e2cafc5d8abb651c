"""Query discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries import (
    climate,
    dashboard,
    estimates,
    history,
    ingest,
    learning,
    loads,
    models,
    quality,
    series,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]
TOPICS = (
    ingest,
    loads,
    models,
    series,
    quality,
    dashboard,
    history,
    streams,
    estimates,
    climate,
    learning,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the topic modules, keyed by name, in definition order."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
