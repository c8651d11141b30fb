"""Lookup of built-in queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = ("sales", "reports", "payments", "logs", "metrics", "orders", "shop", "risk")

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each area's ``queries`` module, keyed by name."""
    queries = {}
    for area in AREAS:
        module = import_module(f"{__package__}.{area}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def load_reference_sql(name: str) -> str | None:
    """Load the reference DuckDB SQL for a query, or return None if its result cannot be expressed in SQL."""
    sql = _read_sql_file(name)
    return sql and expand_sql(sql)


def expand_sql(sql: str) -> str:
    """Inline each file listed in the statement's ``-- uses:`` line as a CTE.

    ``file as name`` aliases the CTE, for example to shadow an input table.
    """
    uses_match = _USES_PATTERN.search(sql)
    if uses_match is None:
        return sql
    dependencies = (entry.split(" as ") for entry in uses_match[1].split(", "))
    ctes = ",\n".join(
        f"{names[-1]} AS (\n{load_reference_sql(names[0])})" for names in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_USES_PATTERN.sub('', sql)})"


def _read_sql_file(name: str) -> str | None:
    paths = (resources.files(f"{__package__}.{area}") / f"{name}.sql" for area in AREAS)
    return next(
        (path.read_text(encoding="utf-8") for path in paths if path.is_file()), None
    )
