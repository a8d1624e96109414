"""Player value metrics: points per unit of price, and price changes compared with scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.analytics.form import weekly_scores
from rosterlake.operators.ranking import with_rank_desc
from rosterlake.star.schemas import WEEK

_PLAYER_WEEK_KEY = ["fk_player", *WEEK]


def weekly_values(fact: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the score, price (if any) and score-to-price ratio for each player and week played."""
    rating = F.try_divide("total_score", "price").alias("value_rating")
    priced = weekly_scores(fact).join(
        prices.select(*_PLAYER_WEEK_KEY, "price"), _PLAYER_WEEK_KEY, "left"
    )
    return priced.select(*_PLAYER_WEEK_KEY, "total_score", "price", rating)


def value_rating(fact: DataFrame, prices: DataFrame) -> DataFrame:
    """Return ``weekly_values`` with players ranked by value rating within each week."""
    values = weekly_values(fact, prices)
    return with_rank_desc(values, WEEK, "value_rating", "fk_player", "value_rank")


def price_moves(fact: DataFrame, prices: DataFrame) -> DataFrame:
    """Return week-over-week price changes within a stage, with the prior week's maps and score."""
    previous_week = prices.join(
        weekly_scores(fact), _PLAYER_WEEK_KEY, "left"
    ).selectExpr(
        "fk_player",
        "stage_id",
        "try_add(week_number, 1) AS week_number",
        "price AS previous_price",
        "coalesce(maps, 0) AS previous_maps",
        "total_score AS previous_score",
    )
    return prices.join(previous_week, _PLAYER_WEEK_KEY).selectExpr(
        *_PLAYER_WEEK_KEY,
        "price",
        "price - previous_price AS price_change",
        "previous_maps",
        "previous_score"
    )
