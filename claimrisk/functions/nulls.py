"""Predicates for filtering out rows with null values."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def present(*columns: str) -> Column:
    """Return a condition that all ``columns`` are non-null. Unlike ``dropna``, it supports predicate pushdown."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
