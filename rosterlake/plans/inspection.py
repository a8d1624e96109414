"""Summary queries over the stored tables of a warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.results import total
from rosterlake.operators.frames import union_by_name
from rosterlake.sinks.warehouse import Warehouse
from rosterlake.sources.league import League
from rosterlake.star.aggregates import rollup_totals, aggregate_match_totals, row_totals
from rosterlake.star.fact import build_wide_stats
from rosterlake.star.hierarchy import matches, played_maps, stages
from rosterlake.star.schemas import (
    FACT,
    FACT_PARTITIONING,
    PRICE_FACT,
    TEAM_MATCH_FACT,
    WEEK,
)

STAGE_SUMMARY_SQL = """
    SELECT fact.tournament_id, week.stage_id, week.stage_name,
           count(*) AS n_rows,
           count(DISTINCT fact.match_id) AS n_matches,
           count(DISTINCT fact.fk_player) AS n_players,
           sum(fact.fantasy_score) AS total_score
    FROM fact_player_map_stats AS fact
    LEFT JOIN dim_time AS week ON week.id = fact.fk_time
    WHERE fact.region = :region
    GROUP BY ALL
"""


def summarize_stages(warehouse: Warehouse, region: str) -> DataFrame:
    """Return totals per stage for one region, scanning only that region's fact partitions."""
    warehouse.create_views()
    return warehouse.spark.sql(STAGE_SUMMARY_SQL, args={"region": region})


def with_week(df: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Resolve ``fk_time`` to the stage and week number."""
    weeks = dim_time.selectExpr("id AS fk_time", *WEEK)
    return df.join(weeks, "fk_time", "left").select(*df.columns, *WEEK)


def summarize_weeks(warehouse: Warehouse) -> DataFrame:
    """Count rows and matches and sum scores per tournament and week, including null weeks."""
    group_cols = [*FACT_PARTITIONING, "fk_time"]
    per_match = warehouse.read(FACT).groupBy(*group_cols, "match_id").agg(*row_totals())
    return with_week(
        aggregate_match_totals(per_match, *group_cols), warehouse.read("dim_time")
    ).select(*group_cols, *WEEK, "n_rows", "n_matches", "total_score")


def summarize_partitions(warehouse: Warehouse) -> DataFrame:
    """Return the row count and week id range of each fact partition."""
    return (
        warehouse.read(FACT)
        .groupBy(*FACT_PARTITIONING, "fk_region")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("fk_time").alias("first_fk_time"),
            F.max("fk_time").alias("last_fk_time"),
        )
    )


def check_partition_consistency(warehouse: Warehouse) -> DataFrame:
    """Return totals per fact partition, with a referential integrity check on ``fk_time``.

    ``n_unresolved`` counts rows whose non-null ``fk_time`` matches no week of their tournament.
    """
    weeks = warehouse.read("dim_time").selectExpr(
        "id AS fk_time", "tournament_id", "stage_id"
    )
    is_unresolved = F.col("fk_time").isNotNull() & F.col("stage_id").isNull()
    return (
        warehouse.read(FACT)
        .groupBy(*FACT_PARTITIONING, "fk_time")
        .agg(*row_totals())
        .join(weeks, ["fk_time", "tournament_id"], "left")
        .groupBy(*FACT_PARTITIONING)
        .agg(
            *rollup_totals(),
            F.count("fk_time").alias("n_weeks"),
            F.max("fk_time").alias("last_fk_time"),
            total("n_rows", where=is_unresolved).alias("n_unresolved"),
        )
    )


def summarize_match_weeks(warehouse: Warehouse) -> DataFrame:
    """Count fact rows per match, team and week, and join the week dimension's attributes."""
    weeks = warehouse.read("dim_time").selectExpr(
        "id AS fk_time",
        *WEEK,
        "stage_name",
        "stage_type",
        "tournament_id AS week_tournament_id",
        "fk_region AS week_region",
    )
    row_counts = (
        warehouse.read(FACT)
        .groupBy(
            "match_id",
            "fk_team",
            "fk_time",
            *FACT_PARTITIONING,
            "fk_opponent",
            "match_win",
        )
        .agg(F.count("*").alias("n_rows"))
    )
    return row_counts.join(weeks, "fk_time", "left").select(
        *row_counts.columns, *weeks.columns[1:]
    )


def union_derived_facts(warehouse: Warehouse) -> DataFrame:
    """Union the team-match and price facts, tagging each row with its ``fact_name``."""
    team_cols = [
        "fk_team",
        "match_id",
        "match_win",
        "maps_played",
        "maps_won",
        "fantasy_score",
    ]
    weeks = warehouse.read("dim_time").withColumnRenamed("id", "fk_time")
    prices = (
        warehouse.read(PRICE_FACT)
        .drop(*FACT_PARTITIONING)
        .join(weeks, "fk_time", "left")
    )
    facts = {
        TEAM_MATCH_FACT: warehouse.read(TEAM_MATCH_FACT).select(
            "tournament_id", *team_cols
        ),
        PRICE_FACT: prices.select("tournament_id", "fk_player", *WEEK, "price"),
    }
    return union_by_name(
        df.select(F.lit(name).alias("fact_name"), "*") for name, df in facts.items()
    )


def summarize_refresh(
    warehouse: Warehouse, tournaments: DataFrame, staged: League
) -> DataFrame:
    """Report whether each tournament was staged, with its staged row counts and fact totals."""
    staged_dfs = {
        "listed": staged["tournament"].withColumnRenamed("id", "tournament_id"),
        "staged_phases": stages(staged),
        "staged_matches": matches(staged),
        "staged_maps": played_maps(staged),
        "staged_stats": build_wide_stats(staged),
    }
    indicators = [
        df.selectExpr("tournament_id", f"1 AS {name}")
        for name, df in staged_dfs.items()
    ]
    fact = warehouse.read(FACT).selectExpr(
        "tournament_id", "1 AS fact_rows", "fantasy_score"
    )
    count_exprs = [F.count(name).alias(name) for name in [*staged_dfs, "fact_rows"]]
    return (
        union_by_name(
            [tournaments.selectExpr("id AS tournament_id"), *indicators, fact]
        )
        .groupBy("tournament_id")
        .agg(*count_exprs, F.sum("fantasy_score").alias("total_score"))
        .withColumn("listed", F.col("listed") > 0)
    )
