"""Query discovery and lookup by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from shelflife import plans


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in every `queries` module, keyed by name."""
    subpackages = (
        module.name for module in pkgutil.iter_modules(plans.__path__) if module.ispkg
    )
    modules = (
        import_module(f"{plans.__name__}.{subpackage}.queries")
        for subpackage in subpackages
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
