"""Look up jobs and their SQL queries by name."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from footfall import plans

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all ``jobs`` modules, keyed by name."""
    packages = [info.name for info in iter_modules(plans.__path__) if info.ispkg]
    modules = [
        import_module(f"{plans.__name__}.{package}.jobs") for package in packages
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


@cache
def sql_files() -> dict[str, str]:
    """Return the contents of every ``.sql`` file in the job packages, keyed by file stem."""
    package_dirs = [
        entry for entry in resources.files(plans).iterdir() if entry.is_dir()
    ]
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for package_dir in package_dirs
        for entry in package_dir.iterdir()
        if entry.name.endswith(".sql")
    }


def build_sql(name: str) -> str:
    """Build a standalone query over the input tables, inlining referenced SQL files as CTEs."""
    queries = sql_files()
    ctes: dict[str, str] = {}

    def add_cte(query_name: str) -> None:
        for dependency in _TABLE_REFERENCE_PATTERN.findall(queries[query_name]):
            if dependency in queries and dependency not in ctes:
                add_cte(dependency)
        ctes[query_name] = f"{query_name} AS (\n{queries[query_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
