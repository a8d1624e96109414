"""Queries that run the star schema transformations on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.config import (
    DEFAULT_SCOPE,
    DEFAULT_SCORING,
    GLOBAL_REGION,
    Scope,
    ScoringRules,
)
from rosterlake.functions.predicates import all_not_null
from rosterlake.functions.scoring import compute_fantasy_score, score_components
from rosterlake.operators.frames import union_by_name
from rosterlake.operators.ordering import with_dense_ids
from rosterlake.sinks.table import write_tables
from rosterlake.sources.league import read_checked_league
from rosterlake.sources.schemas import TEAM_HOME
from rosterlake.star import aggregates, dimensions, variants, views
from rosterlake.star.fact import (
    fact_rows,
    kept,
    count_stat_rows,
    build_wide_stats,
    with_week_key,
)
from rosterlake.star.schemas import LOOKUP_KEYS, WEEK
from rosterlake.storage import new_temp_path


def fantasy_score(
    spark: SparkSession, data_dir: str, rules: ScoringRules = DEFAULT_SCORING
) -> DataFrame:
    """Compute each stat row's fantasy score and score components from its counters."""
    return read_checked_league(spark, data_dir)["player_map_stats"].select(
        F.col("id").alias("pms_id"),
        *(points.alias(name) for name, points in score_components(rules).items()),
        compute_fantasy_score(rules).alias("fantasy_score"),
    )


def dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the region, player, team, map and hero dimensions, and return their union."""
    dims = dimensions.build_static_dimensions(
        spark, read_checked_league(spark, data_dir)
    )
    written_dims = write_tables(spark, new_temp_path(spark, "dimensions"), dims)
    common_cols = ("id", "name", "category")
    labeled_dims = [
        dim.toDF(*common_cols[: len(dim.columns)]).withColumn("dimension", F.lit(name))
        for name, dim in written_dims.items()
    ]
    return union_by_name(labeled_dims).select("dimension", *common_cols)


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension: an id and stage attributes for each week that has fact rows."""
    league = read_checked_league(spark, data_dir)
    return dimensions.dim_time(league, kept(count_stat_rows(league)))


def fact_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stat rows with their match context, unfiltered."""
    return build_wide_stats(read_checked_league(spark, data_dir)).selectExpr(
        "pms_id",
        "fk_player AS person_id",
        "fk_team AS team_id",
        "match_id",
        "fk_map AS map_id",
        "complete",
        "stage_id",
        "stage_type AS phase_type",
        "tournament_id",
        "region",
        "match_start",
        "week_number",
        "fk_opponent",
        "fk_team_ban",
        "fk_opponent_ban",
        "map_win",
        "match_win",
        "fk_region",
    )


def star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows with foreign keys resolved to dimension names."""
    league = read_checked_league(spark, data_dir)
    fact = fact_rows(league)
    time_tables = {
        "dim_time": dimensions.dim_time(league, kept(count_stat_rows(league)))
    }
    dims = dimensions.build_static_dimensions(spark, league)
    dims |= write_tables(spark, new_temp_path(spark, "dimensions"), time_tables)
    return views.with_dimension_names(
        with_week_key(fact, dims["dim_time"]), dims
    ).select(
        "pms_id",
        "match_id",
        "region_name",
        "stage_name",
        "week_number",
        "player_name",
        "role",
        "team_name",
        "opponent_name",
        "map_name",
        "map_type",
        "team_ban_name",
        "opponent_ban_name",
        "fantasy_score",
    )


def surrogate_remap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four lookup dimensions with dense surrogate ids and remap the fact keys to them."""
    league = read_checked_league(spark, data_dir)
    surrogate_dims = views.assign_surrogate_ids(
        dimensions.build_static_dimensions(spark, league)
    )
    written_dims = write_tables(
        spark, new_temp_path(spark, "dimensions"), surrogate_dims
    )
    return views.with_surrogate_keys(
        fact_rows(league).select("pms_id", *LOOKUP_KEYS), written_dims
    )


def time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up row counts and scores by region, tournament, stage, week, match and played map."""
    return aggregates.roll_up_by_time(
        aggregates.aggregate_by_map_and_date(read_checked_league(spark, data_dir))
    )


def bracket_as_one_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly totals with dense ids, treating each playoff bracket as a single week."""
    totals = aggregates.aggregate_by_map_and_date(read_checked_league(spark, data_dir))
    totals_with_week = variants.collapse_bracket_weeks(totals).filter(
        all_not_null("week_number")
    )
    return with_dense_ids(
        aggregates.aggregate_match_totals(
            totals_with_week, *WEEK, "stage_type", "region"
        ),
        WEEK,
    )


def global_region_from_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by region and tournament, using each team's home region for global tournaments."""
    scope_with_global = Scope(regions=(*DEFAULT_SCOPE.regions, GLOBAL_REGION))
    league = read_checked_league(spark, data_dir)
    player_totals = (
        fact_rows(league, scope_with_global)
        .groupBy("region", "tournament_id", "fk_team", "fk_player")
        .agg(*aggregates.row_totals())
    )
    home_region_totals = variants.assign_home_regions(player_totals, league[TEAM_HOME])
    in_scope_totals = home_region_totals.filter(
        F.col("region").isin(*DEFAULT_SCOPE.regions)
    )
    return in_scope_totals.groupBy("region", "tournament_id", "is_global").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct("fk_team").alias("n_teams"),
        F.count_distinct("fk_player").alias("n_players"),
        F.sum("total_score").alias("total_score"),
    )
