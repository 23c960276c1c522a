"""Helpers for aliasing Spark SQL expressions with keyword arguments.

Rules are written as SQL strings so that the DataFrame API and the SQL table functions share one
definition of each. Caller-supplied values, such as badges and search terms, are never interpolated
into these strings: they are bound as literals.
"""

from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A DataFrame or a SQL query string.
Rows = TypeVar("Rows", DataFrame, str)


def named(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` and ``agg``, e.g. ``agg(*named(taps="count(*)"))``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def expr_columns(**expressions: str) -> dict[str, Column]:
    """Build the mapping of columns to add or replace with ``withColumns``."""
    return {name: F.expr(sql) for name, sql in expressions.items()}


def select_list_sql(**expressions: str) -> str:
    """Build a SQL select list of aliased expressions."""
    return ", ".join(f"{sql} AS `{name}`" for name, sql in expressions.items())


def add_columns(rows: Rows, **expressions: str) -> Rows:
    """Add columns to a DataFrame or SQL query string, returning the same type as ``rows``."""
    if isinstance(rows, str):
        return f"SELECT *, {select_list_sql(**expressions)} FROM ({rows})"
    return rows.withColumns(expr_columns(**expressions))


def ascending(*names: str) -> list[Column]:
    """Build the sort order used by all reports: ascending, with nulls last."""
    return [F.asc_nulls_last(name) for name in names]
