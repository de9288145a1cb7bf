"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickerloom.queries import (
    bars,
    cards,
    indicators,
    market,
    models,
    news,
    prices,
    snapshots,
    universe,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public functions whose first parameters are ``(spark, folder)``, keyed by name."""
    return {
        name: function
        for module in (
            universe,
            bars,
            snapshots,
            indicators,
            prices,
            market,
            cards,
            news,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
