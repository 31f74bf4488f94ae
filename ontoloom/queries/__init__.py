"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``. To choose the output directory, call the
underlying job in :mod:`ontoloom.plans`, :mod:`ontoloom.instances` or :mod:`ontoloom.streaming`.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ontoloom.queries import (
    bindings,
    catalogs,
    deployments,
    files,
    instances,
    ontologies,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (
            files,
            catalogs,
            ontologies,
            bindings,
            deployments,
            instances,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
