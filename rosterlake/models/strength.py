"""Schedule-adjusted team strength and the connected components within which it is comparable."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.components import connected_components
from rosterlake.operators.joins import with_group_aggregates
from rosterlake.operators.linear import (
    ConvergenceError,
    prepartition_matrix,
    solve_symmetric,
)
from rosterlake.star.hierarchy import explode_team_sides, filter_decided
from rosterlake.storage import ScratchSpace, materialize

_MAX_NEWTON_STEPS = 100

# Inexact Newton: each linear solve stops once the residual falls to this fraction of its start.
_STEP_TOLERANCE = 0.02


def fit_team_strengths(contests: DataFrame, tolerance: float = 5e-4) -> DataFrame:
    """Fit Bradley-Terry strengths per region, each within a relative ``tolerance``.

    A team's win probability is strength / (strength + opponent strength). At the solution, its
    log strength equals its wins minus its expected wins. This is the MAP estimate under a
    standard normal prior, which keeps strengths finite for unbeaten and winless teams.
    """
    pairs = (
        explode_team_sides(filter_decided(contests))
        .groupBy(
            F.struct("region", "fk_team").alias("unknown"),
            F.struct("region", F.col("fk_opponent").alias("fk_team")).alias("other"),
        )
        .agg(F.count("*").alias("n_matches"), F.count_if("won").alias("wins"))
    )
    with ScratchSpace(contests.sparkSession) as scratch:
        teams = _fit_log_strengths(scratch.store(pairs), tolerance, scratch)
        return materialize(
            teams.selectExpr(
                "unknown.*", "n_matches", "wins", "exp(rating) AS strength"
            )
        )


def _fit_log_strengths(
    pairs: DataFrame, tolerance: float, scratch: ScratchSpace
) -> DataFrame:
    """Fit log strengths using Newton's method with a backtracking line search.

    The prior makes the Hessian diagonally dominant with margin 1, so the maximum absolute
    residual bounds the error of every rating.
    """
    initial_rating = F.expr(
        "ln((sum(wins) + 2) / (sum(n_matches - wins) + 2)) AS origin"
    )
    search_state = pairs.groupBy("unknown").agg(
        initial_rating, F.lit(0.0).alias("value")
    )
    step_size, best_residual = 1.0, float("inf")
    for _ in range(_MAX_NEWTON_STEPS):
        rating = F.col("origin") + step_size * F.col("value")
        ratings = search_state.select("unknown", rating.alias("rating"))
        teams, couplings = _build_newton_system(pairs, ratings, scratch)
        max_residual = teams.agg(F.max(F.abs("target"))).first()[0]
        if max_residual is None or max_residual <= tolerance:
            return teams
        if max_residual >= best_residual:
            step_size /= 2
            continue
        inner_tolerance = max(max_residual * _STEP_TOLERANCE, tolerance / 2)
        with prepartition_matrix(
            couplings.select("unknown", "other", "weight"), "other"
        ) as by_other:
            step = solve_symmetric(
                teams, partial(_multiply_off_diagonal, by_other), inner_tolerance
            )
        origin = teams.selectExpr("unknown", "rating AS origin")
        search_state = scratch.store(origin.join(step, "unknown"))
        step_size = 1.0
        best_residual = max_residual
    raise ConvergenceError(
        f"strengths not within {tolerance} after {_MAX_NEWTON_STEPS} steps"
    )


def _multiply_off_diagonal(couplings: DataFrame, vector: DataFrame) -> DataFrame:
    opponent_values = vector.withColumnRenamed("unknown", "other")
    return couplings.join(opponent_values, "other").selectExpr(
        "unknown", "weight * value AS product"
    )


def _build_newton_system(
    pairs: DataFrame, ratings: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Build the equations and off-diagonal Hessian entries for the Newton step at ``ratings``."""
    win_prob = 1 / (1 + F.exp(F.col("other_rating") - F.col("rating")))
    expected_wins = F.col("n_matches") * win_prob
    couplings = scratch.store(
        pairs.join(ratings.toDF("other", "other_rating"), "other")
        .join(ratings, "unknown")
        .withColumns(
            {"expected": expected_wins, "weight": expected_wins * (win_prob - 1)}
        )
    )
    teams = couplings.groupBy("unknown", "rating").agg(
        F.sum("n_matches").alias("n_matches"),
        F.sum("wins").alias("wins"),
        (1 - F.sum("weight")).alias("diagonal"),
        (F.sum(F.col("wins") - F.col("expected")) - F.col("rating")).alias("target"),
    )
    return materialize(teams), couplings


def find_schedule_components(contests: DataFrame) -> DataFrame:
    """Find each team's connected component in its region's graph of decided matches."""
    pairs = materialize(
        filter_decided(contests)
        .groupBy(
            "region",
            F.least("team1_id", "team2_id").alias("a"),
            F.greatest("team1_id", "team2_id").alias("b"),
        )
        .count()
    )
    counts_by_lower_id = pairs.groupBy("region", F.col("a").alias("node")).agg(
        F.sum("count").alias("own")
    )
    teams = connected_components(pairs, "region").join(
        counts_by_lower_id, ["region", "node"], "left"
    )
    return with_group_aggregates(
        teams,
        ["region", "component"],
        F.min("node").alias("component_id"),
        F.count("*").alias("n_teams"),
        F.sum("own").alias("n_matches"),
    ).selectExpr("region", "node AS fk_team", "component_id", "n_teams", "n_matches")
