"""Discovery of jobs and their reference queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import millrace.jobs

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all public ``(spark, data_dir)`` entry points in the domain packages, by name."""
    jobs = {}
    for module_info in pkgutil.walk_packages(millrace.jobs.__path__, "millrace.jobs."):
        if module_info.name.count(".") < 3:
            continue
        module = importlib.import_module(module_info.name)
        for name, func in inspect.getmembers(module, inspect.isfunction):
            is_public = func.__module__ == module_info.name and not name.startswith("_")
            if is_public and list(inspect.signature(func).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = func
    return dict(sorted(jobs.items()))


def get_reference_queries() -> dict[str, str]:
    """Return each job's reference query, if its ``sql`` module defines the uppercased job name."""
    queries = {}
    for name, job in discover_jobs().items():
        sql_module = importlib.import_module("..sql", job.__module__)
        if hasattr(sql_module, name.upper()):
            queries[name] = getattr(sql_module, name.upper())
    return queries
