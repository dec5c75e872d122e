"""Catalog of built-in queries and their reference SQL.

A query is a function `run_<name>(spark, data_dir, ...)`. If its result can be expressed in SQL, the file
`sql/<name>.sql` next to its module holds a reference implementation in DuckDB's dialect, written for clarity
rather than performance. Those files serve as specifications and tests; no job runs them.
"""

import importlib
import pkgutil
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

PACKAGES = ("plans", "sources", "operators", "analytics", "models", "streaming")


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions in the library, keyed by name."""
    registry = {}
    for package in (importlib.import_module(f"ringtally.{name}") for name in PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(module.name))
            registry |= {
                name.removeprefix("run_"): query
                for name, query in members.items()
                if name.startswith("run_")
            }
    return registry


def prepend_shared_definitions(statement: str) -> str:
    """Prepend the shared SQL definitions to a statement that queries the input tables."""
    shared_sql = (files("ringtally") / "sql" / "shared_definitions.sql").read_text(
        "utf-8"
    )
    return f"{shared_sql}SELECT * FROM (\n{statement})"


def specifications() -> dict[str, str]:
    """Return the complete reference SQL statement for each query that has one, keyed by name."""
    folders = (files("ringtally") / package / "sql" for package in PACKAGES)
    return {
        path.name.removesuffix(".sql"): prepend_shared_definitions(
            path.read_text("utf-8")
        )
        for folder in folders
        if folder.is_dir()
        for path in sorted(folder.iterdir(), key=str)
    }
