"""Discover queries and the reference SQL that defines their expected results."""

import inspect
from collections.abc import Callable, Iterable
from datetime import date, datetime
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PARSERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}

_QUERY_MODULES = (
    "analytics.queries",
    "catalog.queries",
    "exports.queries",
    "ingest.queries",
    "loads.queries",
    "maintenance.queries",
    "models.queries",
    "quality.queries",
    "store.queries",
    "worksheet.currencies",
    "worksheet.feed",
    "worksheet.progress",
    "worksheet.rates",
    "worksheet.staging",
)


def discover_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by `<topic>.<function>`."""
    queries = {}
    for module_path in _QUERY_MODULES:
        module = import_module(f"{__package__}.{module_path}")
        topic = module_path.partition(".")[0]
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[f"{topic}.{name}"] = function
    return queries


def parse_parameters(query: Query, assignments: Iterable[str]) -> dict[str, object]:
    """Parse strings such as `after=2020-01-31` into typed keyword arguments for `query`."""
    _, _, *optional_params = inspect.signature(query).parameters.values()
    parsers = {
        parameter.name: _PARSERS[parameter.annotation] for parameter in optional_params
    }
    kwargs = {}
    for assignment in assignments:
        name, separator, raw_value = assignment.partition("=")
        if not separator or name not in parsers:
            raise ValueError(
                f"cannot use {assignment!r}: the query takes {sorted(parsers)}"
            )
        kwargs[name] = parsers[name](raw_value)
    return kwargs


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL stored next to `query`, or None if it has no fixed result."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.exists() else None
