"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from airshed.plans import (
    demographics,
    events,
    exploration,
    feeds,
    fetching,
    files,
    modelling,
    places,
    quality,
    repairs,
    studies,
)
from airshed.streaming import jobs as streams

JOB_MODULES = (
    studies,
    feeds,
    places,
    fetching,
    files,
    quality,
    repairs,
    exploration,
    events,
    demographics,
    modelling,
    streams,
)

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in ``modules`` whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_jobs(*JOB_MODULES)
