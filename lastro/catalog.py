"""Query registry, built from the public functions of the ``queries`` modules."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from lastro import plans


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries by name. Each takes a SparkSession, a table directory and any options."""
    packages = [
        info.name for info in pkgutil.iter_modules(plans.__path__, "lastro.plans.")
    ]
    modules = (
        import_module(f"{package}.queries")
        for package in [*packages, "lastro.streaming"]
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
