"""Registry of jobs that the CLI can run by name.

A job takes a session and the input table directory, and returns a DataFrame. Its other
parameters are optional. Jobs that persist results accept ``output``, which defaults to a
new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
J = TypeVar("J", bound=Job)

_JOB_PACKAGES = ("ingest", "maps", "plans", "quality", "stats")

_job_registry: dict[str, Job] = {}


def job(function: J) -> J:
    """Register a function as a job, under its own name."""
    _job_registry[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, sorted by name."""
    for package_name in _JOB_PACKAGES:
        package = importlib.import_module(f"ninefold.{package_name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items()))
