"""Discover the named queries."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from sanmetrics.queries import (
    buffers,
    exports,
    feed,
    history,
    performance,
    raw_table,
    rollups,
    samples,
    streams,
)

MODULES = (
    exports,
    buffers,
    samples,
    rollups,
    raw_table,
    feed,
    performance,
    history,
    streams,
)


def public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``module``, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries, keyed by name."""
    return {
        name: query
        for module in MODULES
        for name, query in public_functions(module).items()
    }
