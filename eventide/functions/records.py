"""Record access: nested fields and SQL expression strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def field(path: str) -> Column:
    """A (possibly nested) field such as ``"header.locale"``; null when a parent is null."""
    return F.col(path)


def expr_column(expression: str, alias: str | None = None) -> Column:
    """A SQL expression string evaluated per row by Catalyst (no Python involved)."""
    c = F.expr(expression)
    return c.alias(alias) if alias else c
