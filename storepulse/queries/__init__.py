"""Registry of named jobs and reports, each a function taking a SparkSession and a folder of input tables.

A query that runs a job gives it a new folder under ``spark.checkpoint.dir`` and returns the job's
output. To customize folders or settings, call the job in ``plans`` or ``streaming`` directly.

Queries with exact results have a reference implementation in ``sql/<name>.sql``, written in plain
DuckDB SQL and not optimized for scale. The tests compare the results of the two implementations.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def list_sql_queries() -> list[str]:
    """Return the sorted names of queries that have a reference SQL implementation."""
    entries = files(__name__).joinpath("sql").iterdir()
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in entries
        if entry.name.endswith(".sql")
    )


def render_sql(name: str) -> str:
    """Return a query's SQL, recursively expanding each ``{{query_name}}`` placeholder into a subquery."""
    template = files(__name__).joinpath(f"sql/{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{([\w/]+)\}\}", lambda match: f"(\n{render_sql(match[1])})", template
    )
