"""Players' team histories and shares of team stats."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.predicates import all_not_null
from rosterlake.operators.joins import with_group_aggregates
from rosterlake.operators.ordering import OrderedGroups
from rosterlake.star.schemas import PLAY_ORDER

_SHARE_METRICS = {
    "elimination_share": "eliminations",
    "damage_share": "damage",
    "healing_share": "healing",
}


def team_stints(fact: DataFrame) -> DataFrame:
    """Group each player's consecutive maps for a team into stints. Rejoining starts a new stint."""
    valid_rows = fact.filter(all_not_null("fk_team", "match_start"))
    appearances = valid_rows.select("fk_player", *PLAY_ORDER, "fk_team")
    previous_team = F.col("previous")[0]
    is_new_stint = ~previous_team.eqNullSafe(F.col("fk_team"))
    player_groups = (
        OrderedGroups.of(appearances, ["fk_player"], PLAY_ORDER)
        .with_history("fk_team", 1)
        .with_running_sums(stint_number=is_new_stint.cast("long"))
    )
    return (
        player_groups.rows()
        .groupBy("fk_player", "stint_number", "fk_team")
        .agg(
            F.min("match_start").alias("first_start"),
            F.max("match_start").alias("last_start"),
            F.count("*").alias("maps"),
            F.max(F.when(is_new_stint, previous_team)).alias("previous_team"),
        )
    )


def team_shares(fact: DataFrame) -> DataFrame:
    """Compute each player's share of team totals on the maps they played, per tournament."""
    team_map_keys = ["match_map_id", "fk_team"]
    metrics = list(_SHARE_METRICS.values())
    player_totals = (
        fact.filter(all_not_null("fk_team"))
        .groupBy(*team_map_keys, "tournament_id", "fk_player")
        .agg(*(F.sum(F.coalesce(metric, F.lit(0))).alias(metric) for metric in metrics))
    )
    team_aggs = [F.sum(metric).alias(f"team_{metric}") for metric in metrics]
    share_aggs = [
        F.try_divide(F.sum(metric), F.sum(f"team_{metric}")).alias(share_col)
        for share_col, metric in _SHARE_METRICS.items()
    ]
    return (
        with_group_aggregates(player_totals, team_map_keys, *team_aggs)
        .groupBy("tournament_id", "fk_team", "fk_player")
        .agg(F.count("*").alias("maps"), *share_aggs)
    )
