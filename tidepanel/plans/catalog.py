"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tidepanel.plans import (
    characteristics,
    coded,
    corrected,
    deliveries,
    forecasting,
    loading,
    pricing,
    quality,
    streams,
    studies,
    trading,
)

_MODULES = (
    loading,
    corrected,
    coded,
    quality,
    deliveries,
    trading,
    characteristics,
    pricing,
    studies,
    forecasting,
    streams,
)


def queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def writes_tables(query: Callable[..., DataFrame]) -> bool:
    """Return whether the query accepts an `output` directory to write tables to."""
    return "output" in inspect.signature(query).parameters
