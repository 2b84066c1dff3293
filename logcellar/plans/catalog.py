"""Registry of built-in jobs by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logcellar.plans import (
    archiving,
    audits,
    capacity,
    flat,
    monitoring,
    payloads,
    positions,
    reading,
    upkeep,
)

_JOB_MODULES = (
    reading,
    archiving,
    positions,
    audits,
    upkeep,
    flat,
    payloads,
    monitoring,
    capacity,
)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
