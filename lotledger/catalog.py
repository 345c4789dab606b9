"""Registry of jobs that can be run by name. A job is a function of ``(spark, data_dir)`` that returns a DataFrame."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from lotledger import analytics, models, plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in the library, keyed by name and ordered by module."""
    jobs = {}
    for package in (plans, streaming, analytics, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if (
                    function.__module__ == module.name
                    and not name.startswith("_")
                    and _is_job(function)
                ):
                    jobs[name] = function
    return jobs


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
