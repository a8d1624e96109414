"""Audit of price feed coverage for the weeks played."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.star.fact import has_week
from rosterlake.star.prices import holding_prices
from rosterlake.star.schemas import WEEK


def audit_price_coverage(
    fact: DataFrame, price_feed: DataFrame, players: DataFrame
) -> DataFrame:
    """Count player-weeks played per stage, and those whose price would invalidate a value rating.

    A price may be missing, non-positive or late. A late price was published after the player's
    first match of the week started, so it may already reflect the result.
    """
    join_keys = ["fk_player", *WEEK]
    price = F.col("price")
    return (
        fact.filter(has_week())
        .groupBy(*join_keys)
        .agg(F.min("match_start").alias("first_start"))
        .join(players.selectExpr("id AS fk_player"), "fk_player", "left_semi")
        .join(holding_prices(price_feed), join_keys, "left")
        .groupBy("stage_id")
        .agg(
            F.count("*").alias("n_player_weeks"),
            F.count_if(price.isNull()).alias("n_unpriced"),
            F.count_if(price <= 0).alias("n_free"),
            F.count_if(F.col("published_at") > F.col("first_start")).alias(
                "n_priced_late"
            ),
        )
    )
