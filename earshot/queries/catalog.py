"""Registry of queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from earshot.queries import (
    analysis,
    brands,
    ingestion,
    learning,
    marts,
    monitoring,
    streams,
    views,
)

MODULES = (ingestion, marts, views, monitoring, analysis, brands, streams, learning)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
