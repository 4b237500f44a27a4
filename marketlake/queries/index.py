"""Registry of the predefined queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlake.queries import (
    catalog,
    charts,
    cleaning,
    comparison,
    ingest,
    models,
    news,
    prices,
    quality,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (ingest, cleaning, warehouse, streams, models)
_REPORT_MODULES = (prices, news, catalog, charts, comparison, quality)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (*_JOB_MODULES, *_REPORT_MODULES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
