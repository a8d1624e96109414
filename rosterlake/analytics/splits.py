"""Player performance splits by opponent strength, result and game map."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.results import STRONG_WIN_RATE, strength_tier
from rosterlake.operators.joins import broadcast_if_small
from rosterlake.star.schemas import COUNTERS
from rosterlake.storage import materialize


def with_opponent_tier(
    fact: DataFrame, team_records: DataFrame, strong_threshold: float = STRONG_WIN_RATE
) -> DataFrame:
    """Add ``opponent_tier`` based on the opponent's regional win rate in ``team_records``.

    Records cover the whole period, so do not use the tier for forecasting: it leaks future results.
    """
    win_rates = materialize(
        team_records.selectExpr("region", "fk_team AS fk_opponent", "win_rate")
    )
    joined = fact.join(broadcast_if_small(win_rates), ["region", "fk_opponent"], "left")
    tier = strength_tier(F.col("win_rate"), strong_threshold)
    return joined.select(*fact.columns, tier.alias("opponent_tier"))


def by_opponent_strength(
    fact: DataFrame, team_records: DataFrame, strong_threshold: float = STRONG_WIN_RATE
) -> DataFrame:
    """Average scores and stat counters per region, player and opponent tier."""
    return (
        with_opponent_tier(fact, team_records, strong_threshold)
        .groupBy("region", "fk_player", "opponent_tier")
        .agg(
            F.count("*").alias("maps"),
            F.avg("fantasy_score").alias("avg_score"),
            *(F.avg(counter).alias(f"avg_{counter}") for counter in COUNTERS),
        )
    )


def by_result(fact: DataFrame) -> DataFrame:
    """Compute each player's mean score in wins and losses for each ``level`` (map and match)."""

    def aggregate_split(level: str) -> Column:
        won = F.col(f"{level}_win")
        score = F.col("fantasy_score")
        return F.struct(
            F.lit(level).alias("level"),
            F.count_if(won).alias("win_maps"),
            F.count_if(~won).alias("loss_maps"),
            F.avg(F.when(won, score)).alias("win_avg"),
            F.avg(F.when(~won, score)).alias("loss_avg"),
        )

    return (
        fact.groupBy("fk_player")
        .agg(F.array(aggregate_split("map"), aggregate_split("match")).alias("splits"))
        .select("fk_player", F.inline("splits"))
        .filter(F.col("win_maps") + F.col("loss_maps") > 0)
        .withColumn("gap", F.col("win_avg") - F.col("loss_avg"))
    )


def by_game_map(fact: DataFrame, game_maps: DataFrame) -> DataFrame:
    """Compute each player's mean score and win rate for each ``level`` (map and mode subtotal)."""
    per_map = fact.groupBy("fk_player", "fk_map").agg(
        F.count("*").alias("n_rows"),
        F.sum("fantasy_score").alias("points"),
        F.count("fantasy_score").alias("n_scored"),
        F.count_if("map_win").alias("n_won"),
        F.count("map_win").alias("n_decided"),
    )
    mode_cols = ["fk_player", "map_type"]
    map_cols = ["fk_map", "map_name"]
    return (
        per_map.join(game_maps.withColumnRenamed("id", "fk_map"), "fk_map", "left")
        .groupingSets([mode_cols, mode_cols + map_cols], *mode_cols, *map_cols)
        .agg(
            F.when(F.grouping("fk_map") == 1, "mode").otherwise("map").alias("level"),
            F.sum("n_rows").alias("maps"),
            F.try_divide(F.sum("points"), F.sum("n_scored")).alias("avg_score"),
            F.try_divide(F.sum("n_won"), F.sum("n_decided")).alias("win_rate"),
        )
        .select(
            "fk_player", "level", "map_type", *map_cols, "maps", "avg_score", "win_rate"
        )
    )
