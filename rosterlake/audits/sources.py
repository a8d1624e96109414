"""Data quality checks on the source tables, before scope filters are applied."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.config import GLOBAL_REGION, SCORED_PHASE_TYPES, UNSCORED_PHASE_TYPES
from rosterlake.functions.predicates import all_not_null
from rosterlake.functions.results import total
from rosterlake.operators.frames import create_literal_df, union_by_name
from rosterlake.operators.joins import broadcast_if_small, join_null_safe
from rosterlake.operators.ranking import compute_distribution, percentile_value
from rosterlake.sources.league import League
from rosterlake.sources.schemas import SOURCE_COUNTERS
from rosterlake.star.hierarchy import has_distinct_teams
from rosterlake.storage import materialize


def phase_profile(phases: DataFrame) -> DataFrame:
    """Count phases by type and name, adding a zero-count row for each unused known type."""
    phase_counts = (
        phases.selectExpr("type AS phase_type", "name AS phase_name")
        .groupBy("phase_type", "phase_name")
        .agg(F.count("*").alias("n_phases"))
    )
    zero_rows = [
        (phase_type, 0) for phase_type in SCORED_PHASE_TYPES + UNSCORED_PHASE_TYPES
    ]
    unused_types = create_literal_df(
        phases.sparkSession, zero_rows, "phase_type string, n_phases bigint"
    ).join(phase_counts, "phase_type", "left_anti")
    is_scored = F.col("phase_type").isin(*SCORED_PHASE_TYPES).eqNullSafe(True)
    return union_by_name([phase_counts, unused_types]).withColumn("in_scope", is_scored)


def check_scope_assumptions(league: League) -> DataFrame:
    """Count unexpected rows that the scope filters could drop. A check passes if it finds none."""
    checks = {
        "global_tournaments": ("tournament", F.col("region") == GLOBAL_REGION),
        "excluded_phases": (
            "tournament_phase",
            F.col("type").isin(*UNSCORED_PHASE_TYPES),
        ),
        "null_person_rows": ("player_map_stats", F.col("person_id").isNull()),
        "incomplete_maps": ("match_map", ~F.col("complete").eqNullSafe(True)),
    }
    counts = union_by_name(
        league[table].agg(
            F.lit(name).alias("check_name"),
            F.count_if(is_violation).alias("n_found"),
            F.count("*").alias("n_checked"),
        )
        for name, (table, is_violation) in checks.items()
    )
    return counts.withColumn("passed", F.col("n_found") == 0)


def audit_match_results(league: League) -> DataFrame:
    """Find matches whose winner is missing, is neither team, or won fewer maps than the loser."""
    map_counts = (
        league["match_map"]
        .groupBy("match_id", F.col("winning_team_id").alias("map_winner_id"))
        .agg(F.count("*").alias("maps"), F.count_if("complete").alias("complete_maps"))
    )
    map_winner = F.col("map_winner_id")
    winner = F.col("winning_team_id")
    map_diff = F.col("team1_maps") - F.col("team2_maps")
    winner_margin = F.when(winner == F.col("team1_id"), map_diff).when(
        winner == F.col("team2_id"), -map_diff
    )
    finding = (
        F.when(winner.isNotNull() & winner_margin.isNull(), "winner_not_in_match")
        .when(winner_margin < 0, "winner_contradicted")
        .when(
            winner.isNull() & (map_diff != 0) & F.col("all_complete"), "winner_missing"
        )
    )
    return (
        league["tournament_match"]
        .filter(has_distinct_teams())
        .withColumnRenamed("id", "match_id")
        .join(map_counts, "match_id", "left")
        .groupBy("match_id", "team1_id", "team2_id", "winning_team_id")
        .agg(
            total("maps").alias("n_maps"),
            total("maps", where=map_winner == F.col("team1_id")).alias("team1_maps"),
            total("maps", where=map_winner == F.col("team2_id")).alias("team2_maps"),
            (F.sum("maps") == F.sum("complete_maps")).alias("all_complete"),
        )
        .withColumn("finding", finding)
        .filter(all_not_null("finding"))
        .select(
            "match_id",
            "winning_team_id",
            "n_maps",
            "team1_maps",
            "team2_maps",
            "finding",
        )
    )


def find_counter_outliers(stats: DataFrame, factor: int = 3) -> DataFrame:
    """Find counter values that are negative or above ``factor`` times their role's p99."""
    values = stats.select(
        "role", F.posexplode(F.array(*SOURCE_COUNTERS)).alias("counter", "value")
    )
    p99_by_role = materialize(
        compute_distribution(values, ["role", "counter"], "value")
        .groupBy("role")
        .pivot("counter", list(range(len(SOURCE_COUNTERS))))
        .agg(percentile_value("value", 99))
        .toDF("role", *(f"p99_{name}" for name in SOURCE_COUNTERS))
    )

    def flag_outlier(name: str) -> Column:
        value, p99 = F.col(name), F.col(f"p99_{name}")
        finding = F.struct(
            F.lit(name).alias("counter_name"),
            value.alias("counter_value"),
            p99.alias("p99"),
        )
        return F.when(
            (value < 0) | (value > F.try_multiply(p99, F.lit(factor))), finding
        )

    findings = [flag_outlier(name) for name in SOURCE_COUNTERS]
    return (
        join_null_safe(stats, broadcast_if_small(p99_by_role), ["role"], "inner")
        .filter(F.coalesce(*findings).isNotNull())
        .select(
            F.col("id").alias("pms_id"),
            "role",
            F.inline(F.array_compact(F.array(*findings))),
        )
        .select("pms_id", "counter_name", "role", "counter_value", "p99")
    )
