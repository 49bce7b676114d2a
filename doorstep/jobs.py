"""Job discovery by name, for the command line and schedulers."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from doorstep import plans, streaming

Jobs = dict[str, Callable[..., DataFrame]]


def all_jobs() -> Jobs:
    """Return all jobs in the ``plans`` and ``streaming`` packages."""
    return discover_jobs(
        *(
            import_module(module_info.name)
            for package in (plans, streaming)
            for module_info in pkgutil.iter_modules(
                package.__path__, f"{package.__name__}."
            )
        )
    )


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the modules' public functions whose required parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _required_parameters(function) == ["spark", "data_dir"]
    }


def _required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
