"""Hero ban rates and their impact on fantasy scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.config import DEFAULT_SCOPE, Scope
from rosterlake.functions.predicates import all_not_null
from rosterlake.functions.results import total
from rosterlake.sources.league import League
from rosterlake.star.dimensions import dim_hero
from rosterlake.star.fact import aggregate_by_map
from rosterlake.star.hierarchy import in_scope, played_maps
from rosterlake.storage import materialize


def ban_rates(league: League, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Compute each hero's ban rate and the banning teams' win rate per region with played maps."""

    def team_won(team: str) -> Column:
        return F.col("map_winner_id") == F.col(f"{team}_id")

    def build_ban_struct(team: str, counts_for_map: Column) -> Column:
        return F.struct(
            F.col(f"{team}_ban_id").alias("fk_hero"),
            F.col(f"{team}_won").alias("won"),
            counts_for_map.alias("counts_for_map"),
        )

    draft_counts = materialize(
        played_maps(league)
        .filter(in_scope(scope))
        .withColumns({"team1_won": team_won("team1"), "team2_won": team_won("team2")})
        .groupBy("region", "team1_ban_id", "team2_ban_id", "team1_won", "team2_won")
        .agg(F.count("*").alias("maps"))
    )
    bans_differ = ~F.col("team2_ban_id").eqNullSafe(F.col("team1_ban_id"))
    bans = F.array(
        build_ban_struct("team1", F.lit(True)), build_ban_struct("team2", bans_differ)
    )
    hero_stats = (
        draft_counts.select("region", "maps", F.inline(bans))
        .groupBy("region", "fk_hero")
        .agg(
            F.sum("maps").alias("bans"),
            total("maps", where=F.col("counts_for_map")).alias("maps_banned"),
            total("maps", where=F.col("won")).alias("bans_won"),
            total("maps", where=all_not_null("won")).alias("bans_decided"),
        )
    )
    regions = F.explode(F.lit(list(set(scope.regions))).cast("array<string>"))
    return (
        dim_hero(league)
        .select(regions.alias("region"), F.col("id").alias("fk_hero"), "hero_name")
        .join(
            draft_counts.groupBy("region").agg(F.sum("maps").alias("region_maps")),
            "region",
        )
        .join(hero_stats, ["region", "fk_hero"], "left")
        .fillna(0, ["bans", "maps_banned"])
        .select(
            "region",
            "fk_hero",
            "hero_name",
            "bans",
            "maps_banned",
            (F.col("maps_banned") / F.col("region_maps")).alias("ban_rate"),
            F.try_divide("bans_won", "bans_decided").alias("banning_win_rate"),
        )
    )


def ban_impact_by_role(league: League, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Compare each role's mean score on maps where a hero is banned with its mean on other maps.

    Totals for the other maps are derived by subtraction to avoid a cross join with heroes.
    """
    score_aggs = [
        F.count("fantasy_score").alias("n_rows"),
        F.sum("fantasy_score").alias("points"),
    ]
    draft_scores = materialize(
        aggregate_by_map(league, "role", *score_aggs, scope=scope)
        .filter(all_not_null("role", "points"))
        .groupBy("role", "team1_ban_id", "team2_ban_id")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("points").alias("points"))
    )
    role_totals = draft_scores.groupBy("role").agg(
        F.sum("n_rows").alias("role_rows"), F.sum("points").alias("role_points")
    )
    banned_heroes = F.explode(F.array_distinct(F.array("team1_ban_id", "team2_ban_id")))
    return (
        draft_scores.withColumn("fk_hero", banned_heroes)
        .groupBy("fk_hero", "role")
        .agg(
            F.sum("n_rows").alias("banned_rows"), F.sum("points").alias("banned_points")
        )
        .join(
            dim_hero(league).selectExpr("id AS fk_hero", "role AS hero_role"), "fk_hero"
        )
        .join(role_totals, "role")
        .selectExpr(
            "fk_hero",
            "hero_role",
            "role",
            "banned_rows",
            "banned_points / banned_rows AS banned_avg",
            "role_rows - banned_rows AS other_rows",
            "try_divide(role_points - banned_points, role_rows - banned_rows) AS other_avg",
        )
    )
