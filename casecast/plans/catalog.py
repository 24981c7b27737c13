"""Registry of the built-in analyses exposed by the CLI, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from casecast.plans import (
    audits,
    encoding,
    intake,
    process,
    profiling,
    scoring,
    sla,
    streams,
    training,
)

_ANALYSIS_MODULES = (
    intake,
    profiling,
    process,
    sla,
    encoding,
    training,
    scoring,
    audits,
    streams,
)

ANALYSES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _ANALYSIS_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member) and member.__module__ == module.__name__
    if not name.startswith("_")
}
