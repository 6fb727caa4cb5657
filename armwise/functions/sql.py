"""Helpers for using SQL expressions with the DataFrame API."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def expr_columns(**exprs: str) -> dict[str, Column]:
    """Convert named SQL expressions to a column mapping for ``withColumns``."""
    return {name: F.expr(expr) for name, expr in exprs.items()}


def aliased_columns(**exprs: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``select``, ``groupBy`` and ``agg``."""
    return [F.expr(f"{expr} AS {identifier(name)}") for name, expr in exprs.items()]


def identifier(name: str) -> str:
    """Quote a column name with backticks, so it can contain any character."""
    return f"`{name.replace('`', '``')}`"


def quoted(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007b")
    return f"'{escaped}'"


def quoted_array(strings: Iterable[str]) -> str:
    """Build a SQL array of string literals."""
    return f"cast(array({', '.join(map(quoted, strings))}) AS array<string>)"


def map_from_exprs(exprs: Mapping[str, str]) -> str:
    """Build a SQL map of names to expressions, which ``explode`` turns into one row per name."""
    return (
        f"map({', '.join(f'{quoted(name)}, {expr}' for name, expr in exprs.items())})"
    )


def total(value: str, where: str = "true") -> str:
    """Sum ``value`` over the rows matching ``where``, returning 0 instead of null."""
    return f"coalesce(sum(if({where}, {value}, NULL)), 0)"


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body``, so it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
