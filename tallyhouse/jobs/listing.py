"""Job discovery."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.jobs import (
    analytics,
    learning,
    loads,
    quality,
    refreshes,
    reports,
    staging,
    streams,
    workbooks,
)

_JOB_MODULES = (
    refreshes,
    loads,
    staging,
    reports,
    workbooks,
    quality,
    analytics,
    streams,
    learning,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
