"""Referential integrity audits: null, dangling and unused keys in the sources and star schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.results import total
from rosterlake.operators.frames import create_literal_df, union_by_name
from rosterlake.sources.league import League
from rosterlake.star.schemas import LOOKUP_KEYS

# Source table -> {foreign key column: referenced table}.
SOURCE_FOREIGN_KEYS = {
    "tournament_phase": {"tournament_id": "tournament"},
    "tournament_match": {
        "tournament_phase_id": "tournament_phase",
        "team1_id": "team",
        "team2_id": "team",
        "winning_team_id": "team",
    },
    "match_map": {
        "match_id": "tournament_match",
        "map_id": "game_map",
        "team1_ban_id": "game_hero",
        "team2_ban_id": "game_hero",
        "winning_team_id": "team",
    },
    "player_map_stats": {
        "match_map_id": "match_map",
        "person_id": "person",
        "team_id": "team",
    },
}


def audit_foreign_keys(
    df: DataFrame,
    foreign_keys: Mapping[str, str],
    parents: League | Mapping[str, DataFrame],
) -> DataFrame:
    """Count null, resolved and dangling values and unused parent ids for each foreign key.

    ``foreign_keys`` maps columns of ``df`` to parent table names. A single aggregation replaces one
    join per key, so ``df`` is scanned once and skewed or null keys are combined before the shuffle.
    """
    references = df.unpivot([], list(foreign_keys), "key_name", "id").withColumn(
        "uses", F.lit(1)
    )
    parent_ids = [
        parents[parent].select(
            F.lit(key).alias("key_name"), "id", F.lit(1).alias("listed")
        )
        for key, parent in foreign_keys.items()
    ]
    key_names = create_literal_df(
        df.sparkSession, [(key,) for key in foreign_keys], "key_name string"
    )
    id_counts = (
        union_by_name([references, *parent_ids, key_names])
        .groupBy("key_name", "id")
        .agg(F.count("uses").alias("uses"), (F.count("listed") > 0).alias("is_member"))
    )
    in_parent = F.col("is_member")
    is_dangling = F.col("id").isNotNull() & ~in_parent
    return id_counts.groupBy("key_name").agg(
        F.sum("uses").alias("n_rows"),
        total("uses", where=F.col("id").isNull()).alias("n_null"),
        total("uses", where=in_parent).alias("n_resolved"),
        total("uses", where=is_dangling).alias("n_dangling"),
        F.count_if(is_dangling).alias("n_missing_ids"),
        F.count_if(in_parent & (F.col("uses") == 0)).alias("n_unused_members"),
    )


def audit_source_keys(league: League) -> DataFrame:
    """Count null and dangling values for every foreign key in the source tables."""
    return union_by_name(
        audit_foreign_keys(league[table], foreign_keys, league).select(
            F.lit(table).alias("table_name"),
            F.col("key_name").alias("column_name"),
            "n_rows",
            "n_null",
            "n_dangling",
            "n_missing_ids",
        )
        for table, foreign_keys in SOURCE_FOREIGN_KEYS.items()
    )


def audit_star_keys(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Check each of the fact table's six lookup keys against its dimension."""
    return audit_foreign_keys(fact, LOOKUP_KEYS, dimensions).selectExpr(
        "key_name",
        "n_null",
        "n_resolved",
        "n_dangling AS n_unresolved",
        "n_unused_members",
    )
