"""Scorecard of key metrics for roster selection, with one row per player."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.analytics import form, splits
from rosterlake.analytics.standings import team_record
from rosterlake.analytics.value import weekly_values
from rosterlake.config import DEFAULT_SCOPE, Scope
from rosterlake.functions.predicates import all_not_null
from rosterlake.functions.results import score_summary_aggs
from rosterlake.operators.ordering import top_n_per_group
from rosterlake.sinks.table import write_tables
from rosterlake.sources.league import League
from rosterlake.star.dimensions import dim_gamemap, dim_player, with_player_name
from rosterlake.star.fact import fact_rows
from rosterlake.star.prices import get_player_prices
from rosterlake.star.schemas import PLAY_ORDER, WEEK
from rosterlake.storage import ScratchSpace

# Prefer maps with at least this many scores so that a single outlier does not decide the best map.
BEST_MAP_MIN_SCORES = 3

_TEAM_RESULT_COLUMNS = ("region", "fk_team", "match_id", "match_win")
_REQUIRED_COLUMNS = (
    "fk_player",
    "fk_opponent",
    "fk_map",
    "map_win",
    "fantasy_score",
    "stage_start",
)


def scorecard(
    fact: DataFrame, players: DataFrame, game_maps: DataFrame, price_feed: DataFrame
) -> DataFrame:
    """Build a scorecard row for each player in ``fact``. Metrics without data are null.

    * Recent form: the mean score of the last five maps, three matches and three weeks.
    * Trend: the slope and direction of the last ten scores.
    * Opponents: the mean score against strong and against weak teams.
    * Results: the mean score on maps won and on maps lost.
    * Best map: the known game map with the highest mean score.
    * Value: points per unit of price over all scored weeks with a positive price.
    """
    metric_dfs = [
        form.recent_maps(fact).selectExpr(
            "fk_player", "last_start", "avg_score AS recent_maps_avg"
        ),
        form.recent_matches(fact).selectExpr(
            "fk_player", "avg_score AS recent_matches_avg"
        ),
        form.recent_weeks(fact, group=["fk_player"]).selectExpr(
            "fk_player", "avg_score AS recent_weeks_avg"
        ),
        form.player_trend(fact).selectExpr(
            "fk_player", "slope AS trend_slope", "trend"
        ),
        _best_map(fact, game_maps),
        _value_for_price(fact, price_feed, players),
    ]
    career = _career_stats(fact)
    df = with_player_name(career, players).select(
        "fk_player", "player_name", *career.columns[1:]
    )
    for metric_df in metric_dfs:
        df = df.join(metric_df, "fk_player", "left")
    return df


def write_scorecard(
    league: League, output_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Write ``player_scorecard.parquet``, materializing the source joins once for all metrics."""
    fact = fact_rows(league, scope).select(
        *_REQUIRED_COLUMNS, *_TEAM_RESULT_COLUMNS, *PLAY_ORDER, *WEEK
    )
    spark = fact.sparkSession
    with ScratchSpace(spark) as scratch:
        df = scorecard(
            scratch.store(fact),
            dim_player(league),
            dim_gamemap(league),
            league["player_price"],
        )
        return write_tables(spark, output_dir, {"player_scorecard": df})[
            "player_scorecard"
        ]


def _career_stats(fact: DataFrame) -> DataFrame:
    def avg_score_if(condition: Column) -> Column:
        return F.avg(F.when(condition, F.col("fantasy_score")))

    records = team_record(
        fact.select(*_TEAM_RESULT_COLUMNS).filter(all_not_null("fk_team")).distinct()
    )
    return (
        splits.with_opponent_tier(fact, records)
        .groupBy("fk_player")
        .agg(
            *score_summary_aggs(),
            avg_score_if(F.col("opponent_tier") == "strong").alias("avg_vs_strong"),
            avg_score_if(F.col("opponent_tier") == "weak").alias("avg_vs_weak"),
            avg_score_if(F.col("map_win")).alias("avg_in_wins"),
            avg_score_if(~F.col("map_win")).alias("avg_in_losses"),
        )
    )


def _best_map(fact: DataFrame, game_maps: DataFrame) -> DataFrame:
    per_map = (
        fact.filter(all_not_null("fantasy_score"))
        .groupBy("fk_player", "fk_map")
        .agg(*score_summary_aggs())
        .join(game_maps.selectExpr("id AS fk_map", "map_name"), "fk_map")
    )
    order = [
        (F.col("maps") >= BEST_MAP_MIN_SCORES).desc(),
        F.desc("avg_score"),
        F.asc("fk_map"),
    ]
    return top_n_per_group(per_map, ["fk_player"], order, 1).selectExpr(
        "fk_player",
        "fk_map AS best_map",
        "map_name AS best_map_name",
        "avg_score AS best_map_avg",
    )


def _value_for_price(
    fact: DataFrame, price_feed: DataFrame, players: DataFrame
) -> DataFrame:
    return (
        weekly_values(fact, get_player_prices(price_feed, players))
        .filter("price > 0 AND total_score IS NOT NULL")
        .groupBy("fk_player")
        .agg(
            F.count("*").alias("priced_weeks"),
            F.avg("price").alias("avg_price"),
            (F.sum("total_score") / F.sum("price")).alias("points_per_price"),
        )
    )
