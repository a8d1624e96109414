"""Team matchup reports: pre-match form, head-to-head records, map pools and points allowed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.predicates import all_not_null
from rosterlake.functions.results import strength_tier, total, win_rate
from rosterlake.operators.joins import with_group_aggregates
from rosterlake.operators.ordering import with_prior_sums
from rosterlake.operators.ranking import rank_desc, with_rankings
from rosterlake.star.hierarchy import explode_team_sides, filter_decided
from rosterlake.storage import materialize


def form_before_match(contests: DataFrame) -> DataFrame:
    """Compute both teams' regional records as of each dated match, from strictly earlier ones."""
    sides = explode_team_sides(contests.filter(all_not_null("scheduled_start")))
    won = F.col("won")
    records = with_prior_sums(
        sides,
        sides,
        ["region", "fk_team"],
        "scheduled_start",
        prior_wins=won.cast("long"),
        prior_losses=(~won).cast("long"),
    )
    rate = win_rate(F.col("prior_wins"), F.col("prior_losses"))
    match_window = Window.partitionBy("match_id").orderBy("fk_team")
    opponent_rate = F.coalesce(
        F.lag(rate).over(match_window), F.lead(rate).over(match_window)
    )
    return records.select(
        "match_id",
        "fk_team",
        "fk_opponent",
        "region",
        "prior_wins",
        "prior_losses",
        rate.alias("prior_win_rate"),
        opponent_rate.alias("opponent_win_rate"),
    ).withColumn("opponent_tier", strength_tier(F.col("opponent_win_rate")))


def head_to_head(contests: DataFrame, match_maps: DataFrame) -> DataFrame:
    """Count match and map wins per pair of teams that have met; ``team_a`` has the lower id."""
    maps_won = match_maps.groupBy("match_id", "winning_team_id").count()

    def count_map_wins(team_col: str) -> Column:
        return total("count", where=F.col("winning_team_id") == F.col(team_col))

    per_match = (
        filter_decided(contests)
        .withColumns(
            {
                "team_a": F.least("team1_id", "team2_id"),
                "team_b": F.greatest("team1_id", "team2_id"),
            }
        )
        .join(maps_won, "match_id", "left")
        .groupBy("match_id", "team_a", "team_b", "match_winner_id", "scheduled_start")
        .agg(
            count_map_wins("team_a").alias("a_maps"),
            count_map_wins("team_b").alias("b_maps"),
        )
    )
    latest_match = F.max(F.struct("scheduled_start", "match_id", "match_winner_id"))
    return per_match.groupBy("team_a", "team_b").agg(
        F.count_if(F.col("match_winner_id") == F.col("team_a")).alias("a_wins"),
        F.count_if(F.col("match_winner_id") == F.col("team_b")).alias("b_wins"),
        F.sum("a_maps").alias("a_maps"),
        F.sum("b_maps").alias("b_maps"),
        latest_match["match_id"].alias("last_match_id"),
        latest_match["match_winner_id"].alias("last_winner"),
    )


def map_pool(contests: DataFrame, match_maps: DataFrame) -> DataFrame:
    """Compute each team's results, play share and most frequent ban per game map."""
    maps = match_maps.filter(all_not_null("map_id")).withColumnRenamed(
        "map_id", "fk_map"
    )
    team = F.col("fk_team")
    winner = F.col("winning_team_id")
    ban = F.when(team == F.col("team1_id"), F.col("team1_ban_id")).otherwise(
        F.col("team2_ban_id")
    )
    per_ban = (
        explode_team_sides(maps.join(contests, "match_id"))
        .groupBy("fk_team", "fk_map", ban.alias("ban"))
        .agg(
            F.count("*").alias("maps"),
            F.count_if(winner == team).alias("wins"),
            F.count_if(winner == F.col("fk_opponent")).alias("losses"),
        )
    )
    ban_order = F.when(F.col("ban").isNotNull(), F.struct(-F.col("maps"), "ban"))
    count_cols = ["maps", "wins", "losses"]
    map_stats = materialize(
        per_ban.groupBy("fk_team", "fk_map").agg(
            *(F.sum(c).alias(c) for c in count_cols),
            F.min(ban_order)["ban"].alias("top_ban"),
        )
    )
    return with_group_aggregates(
        map_stats, ["fk_team"], F.sum("maps").alias("team_maps")
    ).select(
        "fk_team",
        "fk_map",
        *count_cols,
        win_rate(F.col("wins"), F.col("losses")).alias("win_rate"),
        (F.col("maps") / F.col("team_maps")).alias("play_share"),
        "top_ban",
    )


def points_allowed_by_role(fact: DataFrame) -> DataFrame:
    """Rank opponents by mean fantasy points allowed per tournament and role."""
    group_cols = ["tournament_id", "role"]
    points_allowed = (
        fact.filter(all_not_null("fk_opponent", "role", "fantasy_score"))
        .groupBy(*group_cols, "fk_opponent")
        .agg(F.count("*").alias("maps"), F.sum("fantasy_score").alias("points"))
        .withColumn("avg_allowed", F.col("points") / F.col("maps"))
    )
    ranked = with_rankings(
        points_allowed, group_cols, "avg_allowed", matchup_rank=rank_desc()
    )
    role_avg = (F.sum("points") / F.sum("maps")).alias("role_avg")
    return with_group_aggregates(ranked, group_cols, role_avg).select(
        "tournament_id",
        "fk_opponent",
        "role",
        "maps",
        "avg_allowed",
        "role_avg",
        "matchup_rank",
    )
