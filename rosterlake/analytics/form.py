"""Recent player form, score trends and consistency."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.predicates import all_not_null
from rosterlake.functions.results import score_summary_aggs
from rosterlake.operators.joins import broadcast_if_small
from rosterlake.operators.ordering import (
    OrderedGroups,
    descending_order,
    top_n_per_group,
)
from rosterlake.operators.ranking import compute_distribution, percentile_value
from rosterlake.star.dimensions import assign_week_ids, with_player_name
from rosterlake.star.fact import has_week, with_week_key
from rosterlake.star.schemas import PLAY_ORDER, WEEK
from rosterlake.storage import materialize


def weekly_scores(fact: DataFrame) -> DataFrame:
    """Aggregate map count, total score and mean score per region, player and week."""
    return (
        fact.filter(has_week())
        .groupBy("region", "fk_player", *WEEK)
        .agg(*score_summary_aggs())
    )


def player_weekly(
    fact: DataFrame, players: DataFrame, weeks: DataFrame | None = None
) -> DataFrame:
    """Add player names and week ids to ``weekly_scores``. Ids default to those of a full build."""
    weekly = weekly_scores(fact)
    if weeks is None:
        weekly = materialize(weekly)
        weeks = broadcast_if_small(assign_week_ids(weekly))
    return with_player_name(with_week_key(weekly, weeks), players).select(
        "region",
        "fk_player",
        "player_name",
        "fk_time",
        *WEEK,
        "maps",
        "total_score",
        "avg_score",
    )


def latest_maps(fact: DataFrame, n: int) -> DataFrame:
    """Return each player's latest ``n`` fact rows; ``place`` 1 is the most recent."""
    return top_n_per_group(fact, ["fk_player"], descending_order(PLAY_ORDER), n)


def recent_maps(fact: DataFrame, n: int = 5) -> DataFrame:
    """Summarize each player's scores over their last ``n`` maps, including unscored maps."""
    return (
        latest_maps(fact, n)
        .groupBy("fk_player")
        .agg(*score_summary_aggs(), F.max("match_start").alias("last_start"))
    )


def recent_matches(fact: DataFrame, n: int = 3) -> DataFrame:
    """Summarize each player's per-map scores over their last ``n`` matches."""
    return (
        _get_latest_periods(fact, ["fk_player"], ["match_id"], n)
        .groupBy("fk_player")
        .agg(
            F.count("*").alias("n_matches"),
            *_score_rollup_aggs(),
            F.min_by("match_id", "place").alias("last_match_id"),
        )
    )


def recent_weeks(
    fact: DataFrame, n: int = 3, group: Sequence[str] = ("region", "fk_player")
) -> DataFrame:
    """Summarize scores over each group's last ``n`` played weeks.

    The default grouping includes region because regional calendars differ.
    """
    return (
        _get_latest_periods(fact.filter(has_week()), group, WEEK, n)
        .groupBy(*group)
        .agg(F.count("*").alias("n_weeks"), *_score_rollup_aggs())
    )


def _get_latest_periods(
    fact: DataFrame, group: Sequence[str], period_cols: Sequence[str], n: int
) -> DataFrame:
    period_totals = fact.groupBy(*group, *period_cols).agg(
        F.min("match_start").alias("first_start"),
        F.count("*").alias("n_rows"),
        F.count("fantasy_score").alias("n_scored"),
        F.sum("fantasy_score").alias("points"),
    )
    return top_n_per_group(
        period_totals, group, descending_order(["first_start", *period_cols]), n
    )


def _score_rollup_aggs() -> list[Column]:
    return [
        F.sum("n_rows").alias("maps"),
        F.sum("points").alias("total_score"),
        F.try_divide(F.sum("points"), F.sum("n_scored")).alias("avg_score"),
    ]


def rolling_form(fact: DataFrame, n: int = 5) -> DataFrame:
    """Compute each row's ``n``-map rolling mean and score change from the player's previous map."""
    if n < 2:
        raise ValueError("a moving average needs at least two maps")
    scores = fact.select("fk_player", *PLAY_ORDER, "fantasy_score")
    player_groups = OrderedGroups.of(scores, ["fk_player"], PLAY_ORDER)
    history = player_groups.with_history("fantasy_score", n - 1).rows()
    window_scores = [
        F.col("fantasy_score"),
        *(F.col("previous")[i] for i in range(n - 1)),
    ]
    points = sum(F.coalesce(score, F.lit(0.0)) for score in window_scores)
    n_scored = sum(score.isNotNull().cast("int") for score in window_scores)
    return history.select(
        "pms_id",
        "fk_player",
        F.col("position").alias("map_seq"),
        "fantasy_score",
        F.try_divide(points, n_scored).alias("rolling_avg"),
        (window_scores[0] - window_scores[1]).alias("score_change"),
    )


def player_trend(fact: DataFrame, n: int = 10) -> DataFrame:
    """Compute the least-squares slope of each player's last ``n`` scores, in points per map."""
    slope_agg = F.round(F.regr_slope("fantasy_score", -F.col("place")), 6)
    slope = F.col("slope")
    trend = F.when(slope > 0, "up").when(slope < 0, "down").when(slope == 0, "flat")
    return (
        latest_maps(fact.filter(all_not_null("fantasy_score")), n)
        .groupBy("fk_player")
        .agg(F.count("*").alias("maps"), slope_agg.alias("slope"))
        .withColumn("trend", trend)
    )


def player_consistency(fact: DataFrame) -> DataFrame:
    """Compute the mean, sample standard deviation and exact p10/p50/p90 of each player's scores."""
    squared_deviations = (
        F.col("occurrences") * (F.col("fantasy_score") - F.col("group_mean")) ** 2
    )
    n_maps = F.sum("occurrences")
    return (
        compute_distribution(fact, ["fk_player"], "fantasy_score")
        .groupBy("fk_player")
        .agg(
            n_maps.alias("maps"),
            F.max("group_mean").alias("avg_score"),
            F.sqrt(F.try_divide(F.sum(squared_deviations), n_maps - 1)).alias(
                "score_stddev"
            ),
            percentile_value("fantasy_score", 10).alias("floor_score"),
            percentile_value("fantasy_score", 50).alias("median_score"),
            percentile_value("fantasy_score", 90).alias("ceiling_score"),
        )
    )
