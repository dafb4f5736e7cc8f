"""Registry for looking up jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from senseweave.plans import (
    assistant,
    contexts,
    decisions,
    learning,
    media,
    messages,
    monitoring,
    movement,
    producers,
    replies,
    retention,
    safety,
    stages,
    streams,
)

Job = Callable[..., DataFrame]

_MODULES = (
    producers,
    media,
    replies,
    messages,
    contexts,
    streams,
    decisions,
    safety,
    assistant,
    movement,
    monitoring,
    learning,
    retention,
    stages,
)


def _discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Find the public functions defined in ``module`` that are annotated to return a DataFrame."""
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and job.__annotations__["return"] == "DataFrame"
        and not name.startswith("_")
    }


JOBS = {
    name: job for module in _MODULES for name, job in _discover_jobs(module).items()
}
