"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans import (
    corpus,
    evaluation,
    faces,
    graph,
    reviews,
    sentences,
    signs,
    streams,
)


def all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the plan modules' public functions whose first parameters are ``spark, data_dir``, keyed by name."""
    return {
        name: function
        for module in (
            graph,
            corpus,
            reviews,
            sentences,
            faces,
            signs,
            evaluation,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
