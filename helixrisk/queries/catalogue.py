"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from helixrisk.queries import (
    features,
    genomes,
    literature,
    metrics,
    quality,
    questions,
    release,
    streams,
    training,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            release,
            literature,
            quality,
            features,
            metrics,
            genomes,
            questions,
            streams,
            training,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
