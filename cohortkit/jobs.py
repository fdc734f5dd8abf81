"""Discovery of batch and streaming jobs."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortkit import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions that require only ``spark`` and ``data_dir`` and return a DataFrame."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in vars(
                importlib.import_module(module_info.name)
            ).items():
                defined_in_module = (
                    inspect.isfunction(function)
                    and function.__module__ == module_info.name
                )
                if defined_in_module and not name.startswith("_") and _is_job(function):
                    jobs[name] = function
    return jobs


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )
