"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from textmatrix.plans import (
    estimates,
    matrices,
    pairs,
    stages,
    streams,
    text,
    word_jobs,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (word_jobs, text, pairs, matrices, streams, estimates, stages)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
