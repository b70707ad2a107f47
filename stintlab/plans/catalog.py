"""Registry of the named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from stintlab.plans import (
    conditions,
    dashboard,
    feeds,
    loads,
    models,
    pace,
    reports,
    stints,
    strategy,
    upkeep,
    wear,
)

Query = Callable[..., DataFrame]

AREAS = (
    feeds,
    loads,
    upkeep,
    stints,
    reports,
    dashboard,
    wear,
    strategy,
    conditions,
    pace,
    models,
)


def named_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules`` (default: ``AREAS``), keyed by name."""
    return {
        name: member
        for module in modules or AREAS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
