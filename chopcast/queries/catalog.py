"""Registry of the named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chopcast.queries import (
    evaluation,
    features,
    indicators,
    ingest,
    models,
    preparation,
    reports,
    streams,
)

_MODULES = (
    ingest,
    indicators,
    features,
    preparation,
    models,
    evaluation,
    reports,
    streams,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
