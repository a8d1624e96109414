"""Aggregations of the fact table to coarser grains."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.config import DEFAULT_SCOPE, Scope
from rosterlake.functions.predicates import all_not_null
from rosterlake.sources.league import League
from rosterlake.star.fact import aggregate_by_map
from rosterlake.star.schemas import COUNTERS, TEAM_MATCH_SCHEMA

# Maps each time hierarchy level to the grouping column it adds, from coarsest to finest.
TIME_LEVELS = {
    "region": "region",
    "tournament": "tournament_id",
    "stage": "stage_id",
    "week": "week_number",
    "match": "match_id",
    "map": "match_map_id",
}

_TEAM_MATCH_KEY = (
    "fk_team",
    "match_id",
    "fk_opponent",
    "region",
    "tournament_id",
    "match_win",
)


def team_matches(league: League, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return one row per team and match, with maps played, maps won and summed measures."""
    return _aggregate_by_team_and_match(
        aggregate_by_map(league, "fk_team", *_measure_sums(), scope=scope)
    )


def team_matches_from_fact(fact: DataFrame) -> DataFrame:
    """Compute ``team_matches`` from fact rows already enriched with their match context."""
    map_totals = fact.groupBy(*_TEAM_MATCH_KEY, "match_map_id", "map_win").agg(
        *_measure_sums()
    )
    return _aggregate_by_team_and_match(map_totals)


def _aggregate_by_team_and_match(map_totals: DataFrame) -> DataFrame:
    map_counts = [
        F.count("*").alias("maps_played"),
        F.count_if("map_win").alias("maps_won"),
    ]
    matches = (
        map_totals.filter(all_not_null("fk_team"))
        .groupBy(*_TEAM_MATCH_KEY)
        .agg(*map_counts, *_measure_sums())
    )
    return matches.select(*TEAM_MATCH_SCHEMA.names)


def _measure_sums() -> list[Column]:
    return [F.sum(measure).alias(measure) for measure in ("fantasy_score", *COUNTERS)]


def row_totals() -> list[Column]:
    """Return the ``n_rows`` and ``total_score`` aggregate expressions for fact rows."""
    return [F.count("*").alias("n_rows"), F.sum("fantasy_score").alias("total_score")]


def rollup_totals() -> list[Column]:
    """Return aggregate expressions that roll ``row_totals`` up to a coarser grain."""
    return [F.sum(name).alias(name) for name in ("n_rows", "total_score")]


def aggregate_by_map_and_date(
    league: League, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute ``row_totals`` per played map and date, the finest grain time-based reports need."""
    return aggregate_by_map(league, "recorded_start", *row_totals(), scope=scope)


def aggregate_match_totals(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate within-match totals to row count, distinct matches and total score per group."""
    n_rows, total_score = rollup_totals()
    n_matches = F.count_distinct("match_id").alias("n_matches")
    return totals.groupBy(*group_cols).agg(n_rows, n_matches, total_score)


def roll_up_by_time(totals: DataFrame) -> DataFrame:
    """Roll up ``aggregate_by_map_and_date`` to each time hierarchy level, named in ``level``."""
    columns = list(TIME_LEVELS.values())
    depth = len(columns) - F.bit_count(F.grouping_id())
    return (
        totals.groupingSets([columns[: i + 1] for i in range(len(columns))], *columns)
        .agg(
            F.element_at(F.lit(list(TIME_LEVELS)), depth).alias("level"),
            *rollup_totals()
        )
        .select("level", *columns, "n_rows", "total_score")
    )
