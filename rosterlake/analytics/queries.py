"""Query entry points that run each report on a source table directory with the default scope."""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.analytics import (
    bans,
    estimates,
    form,
    lineup,
    matchups,
    rankings,
    rosters,
    splits,
    standings,
    value,
)
from rosterlake.analytics.scorecard import write_scorecard
from rosterlake.sources.league import read_checked_league
from rosterlake.star.aggregates import team_matches
from rosterlake.star.dimensions import dim_gamemap, dim_player
from rosterlake.star.fact import fact_rows
from rosterlake.star.hierarchy import get_contests
from rosterlake.star.prices import get_player_prices
from rosterlake.storage import new_temp_path


def _load_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_rows(read_checked_league(spark, data_dir))


def player_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's weekly map count, total score and mean score."""
    league = read_checked_league(spark, data_dir)
    return form.player_weekly(fact_rows(league), dim_player(league))


def recent_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each player's last five maps."""
    return form.recent_maps(_load_fact(spark, data_dir))


def recent_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each player's last three matches."""
    return form.recent_matches(_load_fact(spark, data_dir))


def recent_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each player's last three played weeks in each region."""
    return form.recent_weeks(_load_fact(spark, data_dir))


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's five-map moving average score."""
    return form.rolling_form(_load_fact(spark, data_dir))


def player_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear trend of each player's last ten scores."""
    return form.player_trend(_load_fact(spark, data_dir))


def player_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each player's consistency from their score distribution."""
    return form.player_consistency(_load_fact(spark, data_dir))


def vs_opponent_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each player's performance by opponent strength."""
    league = read_checked_league(spark, data_dir)
    team_records = standings.team_record(team_matches(league))
    return splits.by_opponent_strength(fact_rows(league), team_records)


def win_loss_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's mean score in wins and losses."""
    return splits.by_result(_load_fact(spark, data_dir))


def player_by_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each player's score and win rate by game map and mode."""
    league = read_checked_league(spark, data_dir)
    return splits.by_game_map(fact_rows(league), dim_gamemap(league))


def value_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each week's players by points per unit of price."""
    league = read_checked_league(spark, data_dir)
    prices = get_player_prices(league["player_price"], dim_player(league))
    return value.value_rating(fact_rows(league), prices)


def price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's weekly price change with their previous week's score."""
    league = read_checked_league(spark, data_dir)
    prices = get_player_prices(league["player_price"], dim_player(league))
    return value.price_moves(fact_rows(league), prices)


def best_budget_lineup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each week's highest-scoring five-player lineup within the budget."""
    league = read_checked_league(spark, data_dir)
    return lineup.find_best_lineups(
        lineup.get_lineup_candidates(fact_rows(league), league["player_price"])
    )


def team_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's wins, losses and undecided matches per region."""
    return standings.team_record(team_matches(read_checked_league(spark, data_dir)))


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each region's teams by win rate and assign strength tiers."""
    return standings.team_strength(team_record(spark, data_dir))


def strength_of_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each team's schedule by the win rates of its opponents."""
    return standings.strength_of_schedule(
        team_matches(read_checked_league(spark, data_dir))
    )


def stage_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage's standings and flag playoff teams so that seeding can be checked."""
    league = read_checked_league(spark, data_dir)
    return standings.stage_standings(get_contests(league), league["match_map"])


def team_form_before_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' win-loss records as of the start of each match."""
    return matchups.form_before_match(
        get_contests(read_checked_league(spark, data_dir))
    )


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record for each pair of teams that have met."""
    league = read_checked_league(spark, data_dir)
    return matchups.head_to_head(get_contests(league), league["match_map"])


def team_map_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's results and most frequent ban per game map."""
    league = read_checked_league(spark, data_dir)
    return matchups.map_pool(get_contests(league), league["match_map"])


def points_allowed_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank opponents by points allowed to each role."""
    return matchups.points_allowed_by_role(_load_fact(spark, data_dir))


def hero_ban_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hero's ban rate and the banning teams' win rate per region."""
    return bans.ban_rates(read_checked_league(spark, data_dir))


def ban_impact_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each role's score with and without each hero banned."""
    return bans.ban_impact_by_role(read_checked_league(spark, data_dir))


def roster_pool_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all players by total score within the Korean and western roster pools."""
    league = read_checked_league(spark, data_dir)
    return rankings.pool_leaderboard(fact_rows(league), dim_player(league))


def role_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's percentile ranks within their role and region."""
    return rankings.role_percentiles(_load_fact(spark, data_dir))


def player_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each player's team history from the maps they played."""
    return rosters.team_stints(_load_fact(spark, data_dir))


def player_team_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's share of their team's eliminations, damage and healing."""
    return rosters.team_shares(_load_fact(spark, data_dir))


def player_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return per-player form, trend, opponent, result, map and value metrics."""
    return write_scorecard(
        read_checked_league(spark, data_dir), new_temp_path(spark, "reports")
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score quantiles for each region, role and game mode."""
    league = read_checked_league(spark, data_dir)
    return estimates.score_quantiles(fact_rows(league), dim_gamemap(league))


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct players and matches from tournament level up to the whole league."""
    return estimates.distinct_players(_load_fact(spark, data_dir))
