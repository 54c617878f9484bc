"""Named queries: each takes a SparkSession and a data directory, runs one job or report and returns the result.

They show how the library's components fit together, and always recompute from the raw tables. For large datasets,
build the warehouse once and pass its stored tables to the functions in ``chatterlake.plans`` instead.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chatterlake.queries import (
    analytics,
    ingest,
    learning,
    live,
    reports,
    scoring,
    streams,
    upkeep,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (
            scoring,
            ingest,
            warehouse,
            reports,
            upkeep,
            live,
            streams,
            analytics,
            learning,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
