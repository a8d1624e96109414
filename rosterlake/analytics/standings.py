"""Team records and strength ratings by region, and standings by stage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.results import STRONG_WIN_RATE, strength_tier, total, win_rate
from rosterlake.operators.ordering import OrderedGroups
from rosterlake.operators.ranking import dense_rank_desc, with_rankings
from rosterlake.star.hierarchy import explode_team_sides
from rosterlake.storage import materialize

_COUNT_COLUMNS = ("n_matches", "wins", "losses", "undecided")


def team_record(team_matches: DataFrame) -> DataFrame:
    """Return match result counts and the win rate over decided matches, per region and team."""
    return _aggregate_team_records(_count_match_results(team_matches))


def team_strength(
    records: DataFrame, strong_threshold: float = STRONG_WIN_RATE
) -> DataFrame:
    """Dense-rank teams by win rate within each region (unrated teams last) and assign tiers."""
    ranked = with_rankings(
        records.withColumn("merit", F.coalesce("win_rate", F.lit(-1.0))),
        ["region"],
        "merit",
        strength_rank=dense_rank_desc(),
    )
    tier = strength_tier(F.col("win_rate"), strong_threshold)
    return ranked.select(
        "region", "fk_team", "win_rate", "strength_rank", tier.alias("tier")
    )


def strength_of_schedule(team_matches: DataFrame) -> DataFrame:
    """Return the mean win rate of each team's opponents, weighted by matches against each."""
    head_to_head = materialize(_count_match_results(team_matches, "fk_opponent"))
    opponents = _aggregate_team_records(head_to_head).selectExpr(
        "region", "fk_team AS fk_opponent", "win_rate"
    )
    n_matches = F.col("n_matches")
    rate = F.col("win_rate")
    rated_matches = total("n_matches", where=rate.isNotNull())
    return (
        head_to_head.join(opponents, ["region", "fk_opponent"], "left")
        .groupBy("region", "fk_team")
        .agg(
            F.sum(n_matches).alias("n_matches"),
            rated_matches.alias("rated_matches"),
            F.try_divide(F.sum(n_matches * rate), rated_matches).alias(
                "schedule_strength"
            ),
        )
    )


def stage_standings(matches: DataFrame, match_maps: DataFrame) -> DataFrame:
    """Rank each stage's teams by match wins, then map difference, and flag playoff teams.

    Only maps from decided matches count. Teams tied on both criteria share a ``standing``. A team
    is ``in_playoffs`` if it appears in any bracket match of the stage's tournament.
    """
    won = F.col("won")
    team_keys = ["tournament_id", "stage_id", "stage_type", "fk_team"]

    def count_maps_won(side: str) -> Column:
        return total(
            "count", where=won.isNotNull() & (F.col("winning_team_id") == F.col(side))
        )

    sides = explode_team_sides(matches)
    records = (
        sides.join(
            match_maps.groupBy("match_id", "winning_team_id").count(),
            "match_id",
            "left",
        )
        .groupBy(*team_keys, "match_id", "won")
        .agg(
            count_maps_won("fk_team").alias("maps_won"),
            count_maps_won("fk_opponent").alias("maps_lost"),
        )
        .groupBy(*team_keys)
        .agg(
            F.count_if(won).alias("wins"),
            F.count_if(~won).alias("losses"),
            F.count_if(won.isNull()).alias("undecided"),
            *(F.sum(name).alias(name) for name in ("maps_won", "maps_lost")),
        )
        .withColumn("map_diff", F.col("maps_won") - F.col("maps_lost"))
    )
    with_sort_key = records.withColumn(
        "behind", F.struct(-F.col("wins"), -F.col("map_diff"))
    )
    ranked = OrderedGroups.of(
        with_sort_key, ["stage_id"], ["behind", "fk_team"]
    ).with_rank("standing")
    qualified = sides.filter(F.col("stage_type") == "bracket").groupBy(
        "tournament_id", "fk_team"
    )
    return (
        ranked.rows()
        .join(qualified.count(), ["tournament_id", "fk_team"], "left")
        .select(*records.columns, "standing", F.isnotnull("count").alias("in_playoffs"))
    )


def _count_match_results(team_matches: DataFrame, *extra_keys: str) -> DataFrame:
    won = F.col("match_win")
    return team_matches.groupBy("region", "fk_team", *extra_keys).agg(
        F.count("*").alias("n_matches"),
        F.count_if(won).alias("wins"),
        F.count_if(~won).alias("losses"),
        F.count_if(won.isNull()).alias("undecided"),
    )


def _aggregate_team_records(result_counts: DataFrame) -> DataFrame:
    return (
        result_counts.groupBy("region", "fk_team")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .withColumn("win_rate", win_rate(F.col("wins"), F.col("losses")))
    )
