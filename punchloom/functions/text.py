"""Wildcard matching for the report search filters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark rejects LIKE patterns with a backslash before an ordinary character. Keep the three valid
# escape sequences (\%, \_ and \\) and strip the backslash from all others.
_ESCAPE_PATTERN = r"(?s)(\\[%_\\])|\\(.)"
_ESCAPE_REPLACEMENT = "$1$2"


def contains_term(column: str, term: str) -> Column:
    """Return a case-insensitive predicate that checks whether ``column`` contains ``term``.

    ``%`` matches any sequence of characters and ``_`` matches a single character. A backslash
    escapes the next character.
    """
    return F.ilike(
        column,
        F.regexp_replace(F.lit(f"%{term}%"), _ESCAPE_PATTERN, _ESCAPE_REPLACEMENT),
    )


def contains_term_sql(column: str, term: str) -> str:
    """Return :func:`contains_term` as a SQL string, where ``term`` names a column or parameter."""
    pattern = f"regexp_replace(concat('%', {term}, '%'), r'{_ESCAPE_PATTERN}', '{_ESCAPE_REPLACEMENT}')"
    return f"({column} ILIKE {pattern})"
