"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession

from postpulse.plans import (
    annotation,
    archive,
    bursts,
    clustering,
    estimates,
    models,
    posts,
    reports,
    series,
    streams,
    topics,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    reports,
    archive,
    posts,
    words,
    topics,
    series,
    bursts,
    annotation,
    streams,
    clustering,
    estimates,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_statements() -> dict[str, str]:
    """Return the DuckDB statement for each query that has one, keyed by query name.

    Statements are looked up by uppercased query name in the matching ``MODULE_sql`` module.
    """
    statements = {}
    for name, query in all_queries().items():
        module = f"{query.__module__}_sql"
        if find_spec(module) and (
            statement := getattr(import_module(module), name.upper(), None)
        ):
            statements[name] = statement
    return statements
