"""Job registry that exposes every job from one module, e.g. ``jobs.leaver_feed(spark, source, as_of=day)``.

A job is a public function in ``plans`` or ``streaming`` with the signature ``(spark, source, *, ...)`` that returns
a DataFrame. Jobs are discovered automatically. Those that write data take an ``output`` directory.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from clinicmart import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the jobs found in the given modules, sorted by name."""
    functions = (
        member
        for module in modules
        for member in inspect.getmembers(module, inspect.isfunction)
    )
    jobs = {
        name: function
        for name, function in functions
        if not name.startswith("_") and _is_job(function)
    }
    return dict(sorted(jobs.items()))


def _is_job(function: Callable) -> bool:
    return inspect.getfullargspec(function).args == ["spark", "source"]


def _import_submodules(package: ModuleType) -> list[ModuleType]:
    return [
        import_module(info.name)
        for info in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]


JOBS = discover_jobs(*_import_submodules(plans), *_import_submodules(streaming))

globals().update(JOBS)
__all__ = list(JOBS)
