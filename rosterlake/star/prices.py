"""Weekly player prices, from a feed that may contain revised, duplicate or late publications."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.predicates import all_not_null
from rosterlake.star.schemas import WEEK

PRICE_KEY = ("person_id", *WEEK)
OUTCOMES = ("priced", "no_player", "no_week", "incomplete")


def publication_sort_key() -> Column:
    """Return a struct that sorts publications by ``published_at`` (nulls first), then by price."""
    return F.struct("published_at", "price")


def filter_valid_publications(feed: DataFrame) -> DataFrame:
    """Keep feed rows with a non-null person, week and price."""
    return feed.filter(all_not_null(*PRICE_KEY, "price"))


def holding_prices(feed: DataFrame) -> DataFrame:
    """Return the latest valid price per ``fk_player`` and week, with its ``feed_rows`` count."""
    return _get_latest_publications(filter_valid_publications(feed))


def get_player_prices(feed: DataFrame, players: DataFrame) -> DataFrame:
    """Return the ``holding_prices`` rows whose player exists in the player dimension."""
    return holding_prices(feed).join(
        players.selectExpr("id AS fk_player"), "fk_player", "semi"
    )


def resolve_price_keys(
    feed: DataFrame, players: DataFrame, weeks: DataFrame
) -> DataFrame:
    """Return the latest prices with ``fk_time``, the other week columns and one of ``OUTCOMES``.

    Feed rows with a null key or price are grouped into a single row, so the sum of ``feed_rows``
    reconciles with the input row count.
    """
    is_valid = all_not_null(*PRICE_KEY, "price")
    masked_keys = {name: F.when(is_valid, F.col(name)) for name in PRICE_KEY}
    player_lookup = players.select(
        F.col("id").alias("fk_player"), F.lit(True).alias("is_player")
    )
    outcome = (
        F.when(F.col("fk_player").isNull(), "incomplete")
        .when(F.col("is_player").isNull(), "no_player")
        .when(F.col("fk_time").isNull(), "no_week")
        .otherwise("priced")
    )
    return (
        _get_latest_publications(feed.withColumns(masked_keys))
        .join(weeks.withColumnRenamed("id", "fk_time"), list(WEEK), "left")
        .join(player_lookup, "fk_player", "left")
        .withColumn("outcome", outcome)
    )


def priced(resolved_prices: DataFrame) -> DataFrame:
    """Filter ``resolve_price_keys`` output to the rows that belong in the price fact table."""
    return resolved_prices.filter(F.col("outcome") == "priced")


def _get_latest_publications(publications: DataFrame) -> DataFrame:
    return (
        publications.groupBy(*PRICE_KEY)
        .agg(
            F.max(publication_sort_key()).alias("last"), F.count("*").alias("feed_rows")
        )
        .selectExpr("person_id AS fk_player", *WEEK, "last.*", "feed_rows")
    )
