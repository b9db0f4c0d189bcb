"""Discover plans and their reference SQL queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

_ROOT = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- Uses: (.+)$", re.MULTILINE)


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions in the plan subpackages, keyed by name."""
    plans = {}
    for module_info in pkgutil.walk_packages([str(_ROOT)], f"{__package__}."):
        if module_info.name.rpartition(".")[0] != __package__:
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if function.__module__ == module_info.name and not name.startswith("_"):
                    plans[name] = function
    return plans


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8") for path in _ROOT.glob("*/*.sql")
    }


def _resolve_dependencies(sql: str) -> list[str]:
    direct_deps = [
        name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in [*_resolve_dependencies(_read_sql_files()[name]), name]
        )
    )


def complete(sql: str) -> str:
    """Prepend the dependencies declared in a query's ``-- Uses: a, b`` line as common table expressions."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_read_sql_files()[name]})"
        for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def build_sql_statements() -> dict[str, str]:
    """Build the DuckDB reference query for each plan that has one. The DuckDB time zone must be UTC."""
    return {
        name: complete(_read_sql_files()[name])
        for name in discover_plans()
        if name in _read_sql_files()
    }
