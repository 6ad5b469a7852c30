"""Job discovery: every public function in a batch or streaming job module is a job."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tastemill.plans import (
    baselines,
    coding,
    list_quality,
    model_quality,
    own_tables,
    preparation,
    profiling,
    serving,
    training,
    tuning,
)
from tastemill.streaming import lists, model, plays

BATCH_MODULES = (
    preparation,
    profiling,
    coding,
    baselines,
    tuning,
    training,
    own_tables,
    serving,
    model_quality,
    list_quality,
)
STREAMING_MODULES = (plays, lists, model)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch and streaming jobs, keyed by name."""
    return jobs_in(*BATCH_MODULES, *STREAMING_MODULES)


def jobs_in(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
