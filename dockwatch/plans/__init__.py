"""Standard jobs. Each takes a SparkSession and a dataset directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from dockwatch.plans import audits, feed, history, models, streams, tables


def catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Return all standard jobs, keyed by name."""
    return {
        name: job
        for module in (feed, tables, audits, history, streams, models)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
