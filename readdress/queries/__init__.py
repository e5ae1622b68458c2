"""Entry points for running each job and report on a directory of Parquet tables.

A query is a function of ``(spark, sf_dir)``, where ``sf_dir`` contains ``<table>.parquet`` for the
tables named in ``readdress.schema``. Jobs run in a sandbox database in the shared directory, so the
input tables are never modified. If a query can be expressed in SQL, the adjacent ``<NAME>_SQL``
constant is an independent DuckDB reference implementation that the tests compare it against.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class Query(NamedTuple):
    """A query function and its optional DuckDB reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


def all_queries() -> dict[str, Query]:
    """Discover the queries in this package's modules and return them keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_query_signature = list(inspect.signature(function).parameters) == [
                "spark",
                "sf_dir",
            ]
            if has_query_signature and not name.startswith("_"):
                queries[name] = Query(
                    function, getattr(module, f"{name.upper()}_SQL", None)
                )
    return queries
