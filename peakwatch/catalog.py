"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from peakwatch.plans import (
    analysis,
    anomalies,
    audits,
    backtests,
    capacity,
    features,
    forecasts,
    incidents,
    live,
    loading,
    serving,
    suppliers,
    traffic,
)

_JOB_MODULES = (
    loading,
    audits,
    traffic,
    features,
    capacity,
    forecasts,
    serving,
    backtests,
    suppliers,
    anomalies,
    incidents,
    live,
    analysis,
)

COMMANDS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

# Commands that require only a data folder because all of their options have defaults.
JOBS = {
    name: job
    for name, job in COMMANDS.items()
    if len(job.__kwdefaults__ or ()) == len(inspect.getfullargspec(job).kwonlyargs)
}
