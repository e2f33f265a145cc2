"""Catalog of named queries and the reference SQL that specifies most of them.

Each package defines its named queries in `queries.py` and their reference SQL in `sql/`. The SQL
targets DuckDB and favors clarity over speed. Tests compare the Spark output against it.
"""

import inspect
import re
from collections.abc import Callable
from graphlib import TopologicalSorter
from importlib import import_module, resources

from pyspark.sql import DataFrame

PACKAGES = (
    "ingest",
    "marts",
    "quality",
    "history",
    "analytics",
    "learning",
    "streaming",
    "plans",
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions by name. Each takes (spark, data_dir)."""
    queries = {}
    for package in PACKAGES:
        module = import_module(f"aeromart.{package}.queries")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                queries[name] = member
    return queries


def specification(name: str) -> str | None:
    """Return the reference SQL for `name` as one statement over the input tables, or None if absent.

    Each SQL file declares its dependencies in a `-- uses: a, b` line.
    """
    if _read_sql_file(name) is None:
        return None
    deps, pending = {}, [name]
    while pending:
        current = pending.pop()
        uses_match = re.search(
            r"^-- uses: (.*)$", _read_sql_file(current), re.MULTILINE
        )
        deps[current] = uses_match[1].split(", ") if uses_match else []
        pending += [dep for dep in deps[current] if dep not in deps]
    ctes = (
        f"{cte} AS (\n{_read_sql_file(cte)})"
        for cte in TopologicalSorter(deps).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _read_sql_file(name: str) -> str | None:
    for package in PACKAGES:
        path = resources.files(f"aeromart.{package}") / "sql" / f"{name}.sql"
        if path.is_file():
            return path.read_text(encoding="utf-8")
    return None
