"""Predefined jobs that run against a directory of tables.

A plan is a function of ``(spark, data_dir)`` that passes tables from
:class:`rosterflow.sources.tables.TableReader` to the library and returns the result. Plans that persist data
write to a new directory under ``spark.checkpoint.dir``, never to ``data_dir``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rosterflow.plans import (
    analytics,
    ingest,
    landing,
    monitoring,
    running,
    steps,
    upkeep,
)

Plan = Callable[[SparkSession, str], DataFrame]


def build_catalog() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: function
        for module in (steps, ingest, landing, running, upkeep, monitoring, analytics)
        for name, function in vars(module).items()
        if inspect.isfunction(function) and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
