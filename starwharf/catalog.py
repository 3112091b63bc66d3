"""Discovery of built-in jobs by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from starwharf import models, plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `plans` and `models` that require only `spark` and `data_dir`, by name."""
    jobs = {}
    for package in (plans, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                parameters = inspect.signature(function).parameters.values()
                required = [
                    param.name for param in parameters if param.default is param.empty
                ]
                if required == ["spark", "data_dir"] and not name.startswith("_"):
                    jobs[name] = function
    return jobs
