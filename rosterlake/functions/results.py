"""Expressions that summarise scores and results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STRONG_WIN_RATE = 0.5


def total(column: str, where: Column | None = None) -> Column:
    """Sum a column, optionally filtered by ``where``. Returns 0 if there are no non-null values."""
    values = F.col(column) if where is None else F.when(where, F.col(column))
    return F.coalesce(F.sum(values), F.lit(0))


def score_summary_aggs() -> list[Column]:
    """Return fact table aggregates. ``maps`` counts all rows; the sum and mean skip null scores."""
    return [
        F.count("*").alias("maps"),
        F.sum("fantasy_score").alias("total_score"),
        F.avg("fantasy_score").alias("avg_score"),
    ]


def win_rate(wins: Column, losses: Column) -> Column:
    """Return the fraction of decided games won, or null if there are no decided games."""
    return F.try_divide(wins, wins + losses)


def strength_tier(rate: Column, strong_threshold: float = STRONG_WIN_RATE) -> Column:
    """Classify a win rate as ``strong`` or ``weak``, or as ``unrated`` if it is null."""
    return (
        F.when(rate >= strong_threshold, "strong")
        .when(rate.isNotNull(), "weak")
        .otherwise("unrated")
    )
