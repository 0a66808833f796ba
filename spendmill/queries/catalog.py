"""Look up queries and their reference SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

AREAS = [
    "reading",
    "cleaning",
    "loading",
    "kpis",
    "drilldown",
    "alerts",
    "trends",
    "campaigns",
    "orders",
    "quality",
    "estimates",
    "streams",
]

Query = Callable[[SparkSession, str], DataFrame]


def get_area_queries(area: str) -> dict[str, Query]:
    """Return the public functions of a module listed in ``AREAS``, in definition order."""
    module = import_module(f"{__package__}.{area}")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }


def get_query_sql(query: Query) -> str | None:
    """Return a query's reference SQL, if any. The SQL reads views named after the input tables."""
    return getattr(
        import_module(f"{query.__module__}_sql"), f"{query.__name__.upper()}_SQL", None
    )
