"""Elo rating history per tournament.

A match depends on earlier matches in its connected component of the match graph (``circuit``), so
each component is replayed in order. Large tournaments are split into components that run in
parallel. Large components are further split into bounded batches (``leg``), with ratings carried
forward through a table. Only the batches within a component must run sequentially.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.predicates import all_not_null
from rosterlake.operators.components import connected_components
from rosterlake.operators.frames import union_by_name
from rosterlake.operators.ordering import OrderedGroups
from rosterlake.operators.tasks import apply_per_group
from rosterlake.star.hierarchy import filter_decided
from rosterlake.storage import ScratchSpace, materialize

INITIAL_RATING = 1500.0
K_FACTOR = 32.0

# Rating difference that corresponds to 10:1 odds of winning.
_RATING_SCALE = 400.0

_CIRCUIT_KEY = ["tournament_id", "circuit"]
_HISTORY_SCHEMA = """match_id bigint, fk_team bigint, tournament_id bigint, won boolean,
    rating_before double, rating_after double, turn bigint"""


def elo_history(
    contests: DataFrame, k_factor: float = K_FACTOR, matches_per_leg: int = 250_000
) -> DataFrame:
    """Return both teams' ratings before and after each decided match that has a start time."""
    results = (
        filter_decided(contests)
        .where(all_not_null("scheduled_start"))
        .selectExpr(
            "tournament_id",
            "scheduled_start",
            "match_id",
            "match_winner_id AS winner",
            "if(team1_won, team2_id, team1_id) AS loser",
        )
    )
    with ScratchSpace(contests.sparkSession) as scratch:
        results = with_match_components(scratch.store(results), matches_per_leg)
        ordered_groups = OrderedGroups.of(
            results, _CIRCUIT_KEY, ["scheduled_start", "match_id"]
        )
        matches = (
            ordered_groups.with_running_sums(turn=F.lit(1))
            .rows()
            .drop("scheduled_start")
        )
        batch_id = F.expr(f"(turn - 1) DIV {matches_per_leg:d}")
        history = _replay_batches(
            scratch.store(matches.withColumn("leg", batch_id), "leg"), k_factor, scratch
        )
        return materialize(history.drop("turn"))


def with_match_components(results: DataFrame, most_unsplit: int) -> DataFrame:
    """Add a ``circuit`` column with each match's connected component.

    Tournaments with at most ``most_unsplit`` matches are not split and get component 0.
    """
    large_tournaments = (
        results.groupBy("tournament_id").count().where(F.col("count") > most_unsplit)
    )
    if large_tournaments.isEmpty():
        return results.withColumn("circuit", F.lit(0))
    matches_to_split = results.join(large_tournaments, "tournament_id", "left_semi")
    teams = connected_components(
        matches_to_split.selectExpr("tournament_id", "winner AS a", "loser AS b"),
        "tournament_id",
    )
    components = teams.selectExpr(
        "tournament_id", "node AS winner", "component AS circuit"
    )
    return results.join(components, ["tournament_id", "winner"], "left").fillna(
        {"circuit": 0}
    )


def _replay_batches(
    matches: DataFrame, k_factor: float, scratch: ScratchSpace
) -> DataFrame:
    histories, ratings = [], None
    for batch_id in range((matches.agg(F.max("leg")).first()[0] or 0) + 1):
        batch = matches.where(F.col("leg") == batch_id)
        if histories:
            ratings = scratch.store(
                _latest_ratings(histories[-1], ratings, going_on=batch)
            )
        histories.append(scratch.store(_replay_batch(batch, k_factor, ratings)))
    return union_by_name(histories)


def _latest_ratings(
    leg: DataFrame, prior_ratings: DataFrame | None, going_on: DataFrame
) -> DataFrame:
    return (
        (leg if prior_ratings is None else union_by_name([leg, prior_ratings]))
        .join(going_on.select("tournament_id").distinct(), "tournament_id", "left_semi")
        .groupBy("tournament_id", "fk_team")
        .agg(
            F.max_by("rating_after", "turn").alias("rating_after"),
            F.max("turn").alias("turn"),
        )
    )


def _replay_batch(
    leg: DataFrame, k_factor: float, prior_ratings: DataFrame | None
) -> DataFrame:
    for side in ("winner", "loser"):
        start_rating = F.lit(INITIAL_RATING)
        if prior_ratings is not None:
            side_ratings = prior_ratings.selectExpr(
                "tournament_id", f"fk_team AS {side}", "rating_after"
            )
            leg = leg.join(side_ratings, ["tournament_id", side], "left")
            start_rating = F.coalesce("rating_after", start_rating)
        leg = leg.withColumn(f"{side}_entering", start_rating).drop("rating_after")
    return apply_per_group(
        leg, _CIRCUIT_KEY, _compute_elo_history, _HISTORY_SCHEMA, k_factor=k_factor
    )


def _compute_elo_history(leg: pd.DataFrame, k_factor: float) -> pd.DataFrame:
    """Apply Elo updates in match order. Arrays have two entries per match, winner first."""
    leg = leg.sort_values("turn")
    teams = leg[["winner", "loser"]].to_numpy().ravel()
    _, first_indices, team_indices = np.unique(
        teams, return_index=True, return_inverse=True
    )
    ratings = (
        leg[["winner_entering", "loser_entering"]]
        .to_numpy()
        .ravel()[first_indices]
        .tolist()
    )
    before, after = [], []
    for winner, loser in team_indices.reshape(-1, 2).tolist():
        before += ratings[winner], ratings[loser]
        delta = k_factor / (
            1 + 10 ** ((ratings[winner] - ratings[loser]) / _RATING_SCALE)
        )
        ratings[winner] += delta
        ratings[loser] -= delta
        after += ratings[winner], ratings[loser]
    sides = leg.loc[leg.index.repeat(2), ["match_id", "tournament_id", "turn"]]
    won = np.tile([True, False], len(leg))
    return sides.assign(
        fk_team=teams, won=won, rating_before=before, rating_after=after
    )
