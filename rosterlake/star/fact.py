"""Build the player-per-map fact by enriching stat rows with match context and team-side columns."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.config import DEFAULT_SCOPE, NO_VARIANTS, Scope, BuildVariants
from rosterlake.functions.predicates import all_not_null
from rosterlake.functions.regions import region_key
from rosterlake.functions.weeks import week_number
from rosterlake.operators.joins import (
    hint_hash_join_if_small,
    join_null_safe,
    estimate_size_bytes,
)
from rosterlake.sources.league import League
from rosterlake.sources.schemas import CHILD_TABLES
from rosterlake.star.hierarchy import played_maps
from rosterlake.star.schemas import FACT_PARTITIONING, FACT_SCHEMA, WEEK
from rosterlake.star.variants import with_variants

# Estimated growth in row size after joining a played map to its match, stage and tournament.
_CONTEXT_SIZE_FACTOR = 3

_NULL_PERSON_REASON = "null person_id"

_STAT_COLUMN_MAPPING = {
    "id": "pms_id",
    "person_id": "fk_player",
    "team_id": "fk_team",
    "damage_dealt": "damage",
    "healing_done": "healing",
    "damage_mitigated": "mitigated",
    "cached_fantasy_score": "fantasy_score",
    "match_start_date": "recorded_start",
}


def select_stat_rows(league: League) -> DataFrame:
    """Return ``player_map_stats`` with its columns renamed to match the fact table."""
    league.open_together("player_map_stats", *CHILD_TABLES)
    return league["player_map_stats"].withColumnsRenamed(_STAT_COLUMN_MAPPING)


def with_match_context(stats: DataFrame, league: League) -> DataFrame:
    """Join map, match, stage and tournament columns to stat rows or their per-map aggregates.

    Expects the column names from ``select_stat_rows``. Also derives the week if ``recorded_start``
    is present, and the opponent, bans and results if ``fk_team`` is present. The four parent
    tables are joined to each other first, so the stat table is joined only once.
    """
    context_bytes = estimate_size_bytes(league["match_map"]) * _CONTEXT_SIZE_FACTOR
    context = hint_hash_join_if_small(played_maps(league), context_bytes)
    derived = {"fk_region": region_key(F.col("region"))}
    if "recorded_start" in stats.columns:
        start = F.coalesce("recorded_start", "scheduled_start")
        derived |= {
            "match_start": start,
            "week_number": week_number(start, F.col("stage_start")),
        }
    if "fk_team" in stats.columns:
        derived |= _side_columns()
    return stats.join(context, "match_map_id", "left").withColumns(derived)


def _side_columns() -> dict[str, Column]:
    """Return the opponent, ban and win columns relative to ``fk_team``.

    Any team other than team 1 is treated as team 2, even if it is null or not in the match.
    """
    team = F.col("fk_team")
    is_team1 = team == F.col("team1_id")

    def select_by_side(team1_col: str, team2_col: str) -> Column:
        return F.when(is_team1, F.col(team1_col)).otherwise(F.col(team2_col))

    return {
        "fk_opponent": select_by_side("team2_id", "team1_id"),
        "fk_team_ban": select_by_side("team1_ban_id", "team2_ban_id"),
        "fk_opponent_ban": select_by_side("team2_ban_id", "team1_ban_id"),
        "map_win": team == F.col("map_winner_id"),
        "match_win": team == F.col("match_winner_id"),
    }


def build_wide_stats(league: League) -> DataFrame:
    """Return all stat rows with their match context, unfiltered."""
    return with_match_context(select_stat_rows(league), league)


def scope_rules(scope: Scope) -> dict[str, Column]:
    """Return the ordered predicates that a wide stat row must pass, keyed by drop reason."""
    rules = {
        "region not in scope": F.col("region").isin(*scope.regions),
        "phase type not in scope": F.col("stage_type").isin(*scope.phase_types),
        _NULL_PERSON_REASON: all_not_null("fk_player"),
    }
    if scope.complete_only:
        rules["incomplete map"] = F.col("complete")
    return rules


def drop_reason(scope: Scope) -> Column:
    """Return the first failed rule's reason, or null if all pass. A null predicate fails."""
    failures = [
        F.when(~rule.eqNullSafe(True), reason)
        for reason, rule in scope_rules(scope).items()
    ]
    return F.coalesce(*failures)


def filter_in_scope(wide_stats: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Keep the wide stat rows that pass every scope rule."""
    return wide_stats.filter(reduce(operator.and_, scope_rules(scope).values()))


def fact_rows(
    league: League, scope: Scope = DEFAULT_SCOPE, variants: BuildVariants = NO_VARIANTS
) -> DataFrame:
    """Build the fact rows with all intermediate columns, as input for analytics and audits.

    Duplicates and stat rows of non-players are kept, and the stored score is not recomputed.
    """
    return filter_in_scope(
        with_variants(build_wide_stats(league), league, variants), scope
    )


def has_week() -> Column:
    """Check whether a wide stat row has a week, using its dates instead of computing the week."""
    return all_not_null("match_start", "stage_start")


def aggregate_by_map(
    league: League, group_col: str, *agg_exprs: Column, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate the fact rows by played map and ``group_col``, and add the match context.

    This is the base for reports that need no per-player detail. Aggregating before the join makes
    the join several times smaller and avoids key skew.
    """
    rules = scope_rules(scope)
    grouped = (
        select_stat_rows(league)
        .filter(rules.pop(_NULL_PERSON_REASON))
        .groupBy("match_map_id", group_col)
    )
    return with_match_context(grouped.agg(*agg_exprs), league).filter(
        reduce(operator.and_, rules.values())
    )


def build_dated_maps(league: League, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return the context and fact row count (``n_rows``) per played map and ``recorded_start``."""
    map_counts = aggregate_by_map(
        league, "recorded_start", F.count("*").alias("n_rows"), scope=scope
    )
    unused_cols = [
        "stage_type",
        "stage_start",
        "stage_end",
        "scheduled_start",
        "match_start",
        "complete",
    ]
    return map_counts.drop(*unused_cols)


def expand_maps_to_fact(maps: DataFrame, league: League) -> DataFrame:
    """Expand ``build_dated_maps`` output into fact rows, keeping any columns added to it."""
    stats = select_stat_rows(league).filter(all_not_null("fk_player"))
    joined = join_null_safe(
        stats, maps.drop("n_rows"), ["match_map_id", "recorded_start"], "inner"
    )
    return joined.withColumns(_side_columns())


def count_stat_rows(
    league: League, scope: Scope = DEFAULT_SCOPE, variants: BuildVariants = NO_VARIANTS
) -> DataFrame:
    """Count all stat rows as ``n_rows`` by ``drop_reason``, fact partition and week.

    Rows with the same map, date and null status of ``fk_player`` are classified identically, so
    they are pre-aggregated before the join.
    """
    team_cols = ["fk_team"] if variants.region_from_team else []
    pre_aggregated = (
        select_stat_rows(league)
        .groupBy("match_map_id", "recorded_start", F.isnull("fk_player"), *team_cols)
        .agg(F.max("fk_player").alias("fk_player"), F.count("*").alias("n_rows"))
    )
    return (
        with_variants(with_match_context(pre_aggregated, league), league, variants)
        .groupBy(drop_reason(scope).alias("drop_reason"), *FACT_PARTITIONING, *WEEK)
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def kept(row_counts: DataFrame) -> DataFrame:
    """Filter ``count_stat_rows`` output to the groups included in the fact table."""
    return row_counts.filter(F.isnull("drop_reason"))


def with_week_key(df: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Add ``fk_time`` from the week dimension; it is null for a row without a week."""
    return df.join(dim_time.selectExpr(*WEEK, "id AS fk_time"), list(WEEK), "left")


def to_published_fact(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Add ``fk_time`` and project to the warehouse schema of ``fact_player_map_stats``."""
    return with_week_key(fact, dim_time).select(*FACT_SCHEMA.names)
