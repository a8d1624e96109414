"""Filter predicates shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Check that no column is null. Unlike ``dropna``, allows predicate pushdown and keeps NaN."""
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return F.abs(value) < float("inf")
