"""Predefined jobs that read a folder of the tables in :mod:`footfall.sources.tables`.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also accept a
``folder``, which defaults to a new folder under ``spark.checkpoint.dir``.
Sessions use the anchored rule with a 15-minute window unless a job specifies otherwise.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from footfall.queries import (
    analyses,
    logs,
    maintenance,
    predictions,
    reports,
    sessions,
    streams,
)


def get_catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all predefined jobs, keyed by name."""
    return {
        name: function
        for module in (
            reports,
            logs,
            sessions,
            analyses,
            predictions,
            maintenance,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
