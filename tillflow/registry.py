"""Job registration and discovery."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("tillflow.plans", "tillflow.streaming")
_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function taking `(spark, data_dir)` as a `tillflow run` job under its own name.

    Jobs that write output also take `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
    """
    _jobs[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package in _JOB_PACKAGES:
        for module in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))
