"""Named queries over a directory of source tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables also accept an
``output_dir``, which defaults to a temporary directory under ``spark.checkpoint.dir``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll.queries import audits, cleaning, dashboard, estimates, publishing, updates

QUERY_MODULES = (publishing, cleaning, audits, dashboard, updates, estimates)


def get_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, in module order."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
