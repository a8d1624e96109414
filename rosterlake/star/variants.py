"""Optional rules for assigning week and region. Both expect rows that have match context."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.config import GLOBAL_REGION, BuildVariants
from rosterlake.functions.regions import region_key
from rosterlake.sources.league import League
from rosterlake.sources.schemas import TEAM_HOME


def with_variants(df: DataFrame, league: League, variants: BuildVariants) -> DataFrame:
    """Apply the enabled variants. Must run before the scope filter, which depends on the region."""
    if variants.one_week_brackets:
        df = collapse_bracket_weeks(df)
    return (
        assign_home_regions(df, league[TEAM_HOME]) if variants.region_from_team else df
    )


def collapse_bracket_weeks(df: DataFrame) -> DataFrame:
    """Assign all playoff bracket rows to week 1, including rows without a date."""
    week = F.when(F.col("stage_type") == "bracket", 1).otherwise(F.col("week_number"))
    return df.withColumn("week_number", week)


def assign_home_regions(df: DataFrame, team_homes: DataFrame) -> DataFrame:
    """Assign global tournament rows to their team's home region and flag them as ``is_global``."""
    home_regions = team_homes.selectExpr("id AS fk_team", "region AS home")
    is_global = F.col("region").eqNullSafe(GLOBAL_REGION)
    region = F.when(is_global, F.col("home")).otherwise(F.col("region"))
    return (
        df.join(home_regions, "fk_team", "left")
        .withColumns(
            {"is_global": is_global, "region": region, "fk_region": region_key(region)}
        )
        .drop("home")
    )
