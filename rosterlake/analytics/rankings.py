"""Player rankings by roster pool and role."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.predicates import all_not_null
from rosterlake.functions.regions import roster_pool
from rosterlake.functions.results import score_summary_aggs
from rosterlake.operators.ranking import rank_desc, cumulative_share, with_rankings
from rosterlake.star.dimensions import with_player_name

# Maps each metric's short name, used in output column names, to its source column.
_COMPARISON_METRICS = {
    "score": "fantasy_score",
    "assists": "assists",
    "mitigated": "mitigated",
}


def pool_leaderboard(fact: DataFrame, players: DataFrame) -> DataFrame:
    """Rank all players by total score within each roster pool they have played in."""
    pool = roster_pool(F.col("region")).alias("roster_pool")
    totals = fact.groupBy(pool, "fk_player").agg(*score_summary_aggs())
    ranked = with_rankings(
        totals, ["roster_pool"], "total_score", pool_rank=rank_desc()
    )
    return with_player_name(ranked, players).select(
        "roster_pool",
        "fk_player",
        "player_name",
        "maps",
        "total_score",
        "avg_score",
        "pool_rank",
    )


def role_percentiles(fact: DataFrame) -> DataFrame:
    """Compute each player's metric means and percentiles (``cume_dist``) by region and role."""
    group_cols = ["region", "role", "fk_player"]
    means = (
        fact.filter(all_not_null("role"))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("maps"),
            *(F.avg(c).alias(name) for name, c in _COMPARISON_METRICS.items()),
        )
        .unpivot([*group_cols, "maps"], list(_COMPARISON_METRICS), "measure", "mean")
    )
    ranked = with_rankings(
        means, ["region", "role", "measure"], "mean", share=cumulative_share()
    )

    def pivot_metric(value_col: str, name: str) -> Column:
        return F.max(F.when(F.col("measure") == name, F.col(value_col)))

    return ranked.groupBy(*group_cols, "maps").agg(
        *(
            pivot_metric("mean", name).alias(f"avg_{name}")
            for name in _COMPARISON_METRICS
        ),
        *(
            pivot_metric("share", name).alias(f"{name}_pct")
            for name in _COMPARISON_METRICS
        ),
    )
