"""Look up predefined queries and their reference SQL by name."""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from logflow.plans import (
    collecting,
    insight,
    live,
    parsing,
    publishing,
    scripts,
    sending,
    shaping,
    state,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    parsing,
    shaping,
    state,
    publishing,
    sending,
    collecting,
    insight,
    scripts,
    live,
)


def all_queries(modules: Sequence[ModuleType] = _MODULES) -> dict[str, Query]:
    """Find the public functions in the plan modules that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def get_query_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
