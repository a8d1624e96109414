"""The six dimension tables. All except the week dimension reuse existing ids as their keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.config import REGION_KEYS
from rosterlake.functions.predicates import all_not_null
from rosterlake.functions.regions import region_key
from rosterlake.operators.frames import create_literal_df
from rosterlake.operators.ordering import with_dense_ids
from rosterlake.sources.league import League
from rosterlake.star.hierarchy import stages
from rosterlake.star.schemas import DIMENSION_SCHEMAS, WEEK


def dim_region(spark: SparkSession) -> DataFrame:
    """Return all regions of the fantasy game, regardless of the build scope."""
    regions = [(key, name) for name, key in REGION_KEYS.items()]
    return create_literal_df(spark, regions, "id bigint, region_name string")


def dim_player(league: League) -> DataFrame:
    """Return the persons whose job is exactly ``player``."""
    return (
        league["person"]
        .filter(F.col("job") == "player")
        .selectExpr("id", "alias AS player_name")
    )


def dim_team(league: League) -> DataFrame:
    """Return all teams, as a role-playing dimension for the player's team and the opponent."""
    return league["team"].selectExpr("id", "name AS team_name")


def dim_gamemap(league: League) -> DataFrame:
    """Return all game maps with their modes."""
    return league["game_map"].selectExpr("id", "name AS map_name", "mode AS map_type")


def dim_hero(league: League) -> DataFrame:
    """Return all heroes with their roles. Both ban foreign keys reference this dimension."""
    return league["game_hero"].selectExpr(
        "id", "name AS hero_name", "game_role AS role"
    )


def build_static_dimensions(
    spark: SparkSession, league: League
) -> dict[str, DataFrame]:
    """Build the five dimensions that do not depend on the fact table, keyed by table name."""
    return {
        "dim_region": dim_region(spark),
        "dim_player": dim_player(league),
        "dim_team": dim_team(league),
        "dim_gamemap": dim_gamemap(league),
        "dim_hero": dim_hero(league),
    }


def get_distinct_weeks(df: DataFrame) -> DataFrame:
    """Return the distinct weeks in fact rows, or in any aggregate with the week columns."""
    return df.filter(all_not_null("week_number")).select(*WEEK).distinct()


def assign_week_ids(df: DataFrame) -> DataFrame:
    """Number the distinct weeks from 1 by stage id, then week. The ids are not chronological."""
    return with_dense_ids(get_distinct_weeks(df), WEEK)


def build_week_dimension_rows(league: League, weeks: DataFrame) -> DataFrame:
    """Build week dimension rows by joining numbered weeks to their current stage attributes."""
    return (
        weeks.select("id", *WEEK)
        .join(stages(league), "stage_id", "left")
        .withColumn("fk_region", region_key(F.col("region")))
        .select(*DIMENSION_SCHEMAS["dim_time"].names)
    )


def dim_time(league: League, fact: DataFrame) -> DataFrame:
    """Return one row for each week in the fact table, or in a summary of it."""
    return build_week_dimension_rows(league, assign_week_ids(fact))


def with_player_name(df: DataFrame, players: DataFrame) -> DataFrame:
    """Add ``player_name`` from the player dimension; it is null for unmatched rows."""
    return df.join(players.withColumnRenamed("id", "fk_player"), "fk_player", "left")
