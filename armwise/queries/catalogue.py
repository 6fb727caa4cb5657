"""Registry of built-in reports, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from armwise.queries import (
    cleaning,
    comparisons,
    distributions,
    exploration,
    exports,
    live,
    modelling,
    quality,
    verdicts,
)

_MODULES = [
    exports,
    cleaning,
    comparisons,
    distributions,
    verdicts,
    quality,
    exploration,
    modelling,
    live,
]

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in inspect.getmembers(module, inspect.isfunction)
    if member.__module__ == module.__name__ and not name.startswith("_")
}


def get_report_description(name: str) -> str:
    """Return the first line of the report's docstring."""
    return inspect.getdoc(REPORTS[name]).partition("\n")[0]
