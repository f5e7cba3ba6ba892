"""Registry of the named queries, used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from junctura.plans import (
    camera_feeds,
    edge_graphs,
    metric_tables,
    saved_runs,
    social_network,
    streams,
    traffic_metrics,
)

_MODULES = (
    edge_graphs,
    saved_runs,
    camera_feeds,
    traffic_metrics,
    metric_tables,
    streams,
    social_network,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_reference_sql(name: str) -> str | None:
    """Return a query's DuckDB reference SQL, or ``None`` if it has no SQL equivalent."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
