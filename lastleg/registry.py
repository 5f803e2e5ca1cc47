"""Job registry. A job takes a SparkSession and an input directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "reports",
    "staging",
    "streaming",
    "lifecycle",
    "partners",
    "requestors",
    "demand",
    "dispatch",
    "sketches",
    "models",
)

Job = Callable[..., DataFrame]


def get_area_jobs(area: str) -> dict[str, Job]:
    """Return the functions defined in an area's `jobs` module by name, in definition order."""
    module = import_module(f"lastleg.{area}.jobs")
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job) and job.__module__ == module.__name__
    }


def get_all_jobs() -> dict[str, Job]:
    return {name: job for area in AREAS for name, job in get_area_jobs(area).items()}
