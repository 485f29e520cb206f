"""Helpers for using SQL expression strings with the DataFrame API."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*sql: str) -> list[Column]:
    """Convert SQL expression strings to Columns for ``agg`` and ``select``."""
    return [F.expr(expression) for expression in sql]


def identifier(name: str) -> str:
    """Quote an externally supplied column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote an externally supplied string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def characters(code_points: Iterable[int]) -> str:
    """Build a SQL string literal from code points, using Unicode escapes."""
    return "'" + "".join(rf"\U{code_point:08X}" for code_point in code_points) + "'"


def evaluate_once(sql: str) -> str:
    """Evaluate an expensive expression once per row.

    Spark inlines a projected expression into every filter that references it. It does not inline
    through a generator, so the expression is wrapped in a single-row ``explode``.
    """
    return f"explode(array({sql}))"
