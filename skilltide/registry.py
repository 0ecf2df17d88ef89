"""Entry point registry: the public functions of each package's ``queries`` module, plus the saved views."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "trends",
    "salaries",
    "repos",
    "survey",
    "board",
    "remote",
    "warehouse",
    "monitoring",
    "streaming",
)


def get_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the entry points by name. Each takes a session, a data folder and options, and returns a DataFrame."""
    module_names = [*(f"{package}.queries" for package in PACKAGES), "views"]
    modules = [importlib.import_module(f"skilltide.{name}") for name in module_names]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
