"""Denormalize the hierarchy of tournaments, stages, matches and played maps.

All joins are left joins, so orphaned rows are kept with null parent columns. A downstream scope
filter lets the optimizer convert them to inner joins and push the filter down to the scans.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.config import DEFAULT_SCOPE, Scope
from rosterlake.functions.predicates import all_not_null
from rosterlake.sources.league import League
from rosterlake.sources.schemas import CHILD_TABLES


def stages(league: League) -> DataFrame:
    """Return one row per tournament phase, with its tournament's region."""
    regions = league["tournament"].selectExpr("id AS tournament_id", "region")
    phases = league["tournament_phase"].selectExpr(
        "id AS stage_id",
        "tournament_id",
        "name AS stage_name",
        "type AS stage_type",
        "start_date AS stage_start",
        "end_date AS stage_end",
    )
    return phases.join(regions, "tournament_id", "left")


def matches(league: League) -> DataFrame:
    """Return one row per match with its stage, omitting free-text columns to keep rows narrow."""
    schedule = league["tournament_match"].selectExpr(
        "id AS match_id",
        "tournament_phase_id AS stage_id",
        "team1_id",
        "team2_id",
        "winning_team_id AS match_winner_id",
        "start_date AS scheduled_start",
    )
    return schedule.join(stages(league).drop("stage_name"), "stage_id", "left")


def played_maps(league: League) -> DataFrame:
    """Return one row per played map, joined to its match."""
    league.open_together(*CHILD_TABLES)
    maps = league["match_map"].selectExpr(
        "id AS match_map_id",
        "match_id",
        "map_id AS fk_map",
        "team1_ban_id",
        "team2_ban_id",
        "winning_team_id AS map_winner_id",
        "complete",
    )
    return maps.join(matches(league), "match_id", "left")


def in_scope(scope: Scope = DEFAULT_SCOPE) -> Column:
    """Check whether a row's region and phase type are in scope, at any hierarchy level."""
    return F.col("region").isin(*scope.regions) & F.col("stage_type").isin(
        *scope.phase_types
    )


def has_distinct_teams() -> Column:
    """Check whether the row's match is between two different teams."""
    return F.col("team1_id") != F.col("team2_id")


def get_contests(league: League, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return in-scope matches between distinct teams. ``team1_won`` is null if neither has won."""
    winner = F.col("match_winner_id")
    team1_won = F.when(winner == F.col("team1_id"), True).when(
        winner == F.col("team2_id"), False
    )
    valid_matches = matches(league).filter(in_scope(scope) & has_distinct_teams())
    return valid_matches.withColumn("team1_won", team1_won)


def filter_decided(contests: DataFrame) -> DataFrame:
    """Filter ``get_contests`` output to matches won by one of their two teams."""
    return contests.filter(all_not_null("team1_won"))


def explode_team_sides(contests: DataFrame) -> DataFrame:
    """Explode each contest into one row per team, with ``fk_team``, ``fk_opponent`` and ``won``."""

    def build_side(team_col: str, opponent_col: str, won: Column) -> Column:
        return F.struct(
            F.col(team_col).alias("fk_team"),
            F.col(opponent_col).alias("fk_opponent"),
            won.alias("won"),
        )

    team1_won = F.col("team1_won")
    sides = [
        build_side("team1_id", "team2_id", team1_won),
        build_side("team2_id", "team1_id", ~team1_won),
    ]
    return contests.select("*", F.inline(F.array(*sides)))
