"""Job discovery and lookup by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from tidemark import models, plans, streaming


def discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return a module's public functions whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all CRM jobs, keyed by name."""
    return {
        name: job
        for package in (plans, streaming, models)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
        for name, job in discover_jobs(import_module(module_info.name)).items()
    }
