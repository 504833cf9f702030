"""Look up queries and their SQL definitions by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from revloom.queries import (
    billing,
    jobs,
    models,
    predictions,
    quality,
    retention,
    revenue,
    streams,
    versions,
)

QUERY_MODULES = (
    models,
    revenue,
    retention,
    billing,
    versions,
    quality,
    predictions,
    jobs,
    streams,
)

_SQL_DIR = resources.files("revloom.queries") / "sql"
_USES_PREFIX = "-- uses: "


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def _collect_sql_dependencies(name: str, definitions: dict[str, str]) -> None:
    sql = (_SQL_DIR / f"{name}.sql").read_text()
    for line in sql.splitlines():
        if line.startswith(_USES_PREFIX):
            for dependency in line.removeprefix(_USES_PREFIX).split(", "):
                _collect_sql_dependencies(dependency, definitions)
    definitions.setdefault(name.rpartition("/")[2], sql)


def sql_definition(name: str) -> str:
    """Build a query's equivalent as a self-contained DuckDB statement over the source tables.

    The definitions favor readability over performance. A file's ``-- uses:`` lines list its
    dependencies, which are included as common table expressions.
    """
    definitions: dict[str, str] = {}
    _collect_sql_dependencies(name, definitions)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in definitions.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {list(definitions)[-1]}"
