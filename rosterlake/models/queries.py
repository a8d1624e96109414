"""Queries that run the models on a directory of source tables with the default scope and cutoff."""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.models import effects, elo, forecasts, profiles, roles, strength
from rosterlake.sources.league import read_checked_league
from rosterlake.star.fact import fact_rows
from rosterlake.star.hierarchy import get_contests


def schedule_adjusted_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit team strengths jointly per region, adjusting for strength of schedule."""
    return strength.fit_team_strengths(
        get_contests(read_checked_league(spark, data_dir))
    )


def schedule_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the match graph's connected components, within which team strengths are comparable."""
    return strength.find_schedule_components(
        get_contests(read_checked_league(spark, data_dir))
    )


def team_elo_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Elo rating history per tournament."""
    return elo.elo_history(get_contests(read_checked_league(spark, data_dir)))


def opponent_adjusted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's score against an average opponent."""
    return effects.opponent_adjusted_scores(
        fact_rows(read_checked_league(spark, data_dir))
    )


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar players in the same role for each player."""
    return profiles.find_similar_players(
        fact_rows(read_checked_league(spark, data_dir))
    )


def player_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into six playing styles."""
    return profiles.cluster_player_styles(
        fact_rows(read_checked_league(spark, data_dir))
    )


def player_score_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each player's mean score per week from their earlier form."""
    return forecasts.forecast_scores(fact_rows(read_checked_league(spark, data_dir)))


def match_winner_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the winner of each match from both teams' earlier results."""
    return forecasts.forecast_winners(
        get_contests(read_checked_league(spark, data_dir))
    )


def fair_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each published price with the fair price predicted from the player's form."""
    league = read_checked_league(spark, data_dir)
    return forecasts.estimate_fair_prices(fact_rows(league), league["player_price"])


def role_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute roles for stat rows from their counters."""
    return roles.impute_roles(read_checked_league(spark, data_dir)["player_map_stats"])
