"""Look up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stockloom.queries import (
    backtests,
    changes,
    costing,
    expiry,
    forecasts,
    health,
    loading,
    marts,
    pareto,
    planning,
    replenishment,
    sketches,
    sku_figures,
    snapshots,
    suppliers,
    usage,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    marts,
    loading,
    changes,
    health,
    pareto,
    replenishment,
    expiry,
    suppliers,
    costing,
    usage,
    planning,
    backtests,
    forecasts,
    sketches,
    snapshots,
    sku_figures,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def sql_definition(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL, or None if it has no exact SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
