"""Registry of jobs by name. A job takes a SparkSession and the input table directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "cars",
    "plans",
    "lineage",
    "typedefs",
    "catalog",
    "delivery",
    "flows",
    "columns",
    "streaming",
    "learning",
)


def get_package_jobs(package: str) -> dict[str, Job]:
    """Return the public functions defined in a package's ``jobs`` module, keyed by name."""
    module = import_module(f"planloom.{package}.jobs")
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    return {
        name: job
        for package in PACKAGES
        for name, job in get_package_jobs(package).items()
    }
