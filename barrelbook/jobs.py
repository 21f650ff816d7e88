"""Job registry: the public functions in the job modules that take ``(spark, data_dir)`` and return a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from barrelbook.plans import (
    clean,
    dashboard,
    dated,
    fields,
    ingest,
    load,
    modelling,
    quality,
    refresh,
    serve,
    territories,
)
from barrelbook.streaming import field_reports, series

Job = Callable[..., DataFrame]

_BATCH_MODULES = (
    ingest,
    clean,
    load,
    refresh,
    serve,
    dashboard,
    quality,
    fields,
    territories,
    modelling,
)
_MODULES = (*_BATCH_MODULES, field_reports, series)


def _discover_jobs(module: ModuleType) -> dict[str, Job]:
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and function.__annotations__["return"] == "DataFrame"
    }


JOBS: dict[str, Job] = {
    name: job for module in _MODULES for name, job in _discover_jobs(module).items()
}

# Same as JOBS, with fixed-date variants replacing the jobs that depend on the current time.
DATED_JOBS: dict[str, Job] = {
    name: getattr(dated, name, job) for name, job in JOBS.items()
}
