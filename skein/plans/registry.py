"""Every job by name, for the command line and for callers that pick jobs at run time."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skein.plans import catalog, hashtags, medals, passengers, posts

Job = Callable[[SparkSession, str], DataFrame]
# Public helpers of the job modules that do not take a raw data set folder.
_NOT_DATA_SET_JOBS = ("register_all", "register_typed_views")


def _jobs_of(module) -> dict[str, Job]:
    return {
        name: fn
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if fn.__module__ == module.__name__
        and not name.startswith(("load_", "_"))
        and name not in _NOT_DATA_SET_JOBS
    }


def all_jobs() -> dict[str, Job]:
    jobs: dict[str, Job] = {}
    for module in (posts, passengers, medals, hashtags, catalog):
        jobs.update(_jobs_of(module))
    return jobs
