"""Weekly lineup optimization under a budget constraint.

Spark first prunes dominated candidates, leaving at most two per week, role and price with the
default formation. An exact knapsack solver then runs on the remaining candidates.
"""

import heapq
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.predicates import all_not_null
from rosterlake.operators.ordering import top_n_per_group
from rosterlake.operators.tasks import apply_per_group
from rosterlake.star.prices import holding_prices
from rosterlake.star.schemas import WEEK
from rosterlake.storage import materialize

BUDGET = 50.0
FORMATION = {"TANK": 1, "DAMAGE": 2, "SUPPORT": 2}

# Round sums to this many decimals so that floating-point summation order cannot break a tie.
_DECIMALS = 9
_PRICE_BANDS = 1000

_RESULT_SCHEMA = (
    "stage_id bigint, week_number bigint, best_points double, lineup_price double, "
    "player_ids array<bigint>"
)


class _ParetoFrontier(NamedTuple):
    """Partial lineups sorted by ascending cost, each scoring more than all cheaper ones."""

    cost: np.ndarray
    points: np.ndarray
    members: np.ndarray


def get_lineup_candidates(fact: DataFrame, price_feed: DataFrame) -> DataFrame:
    """Return each week's priced and scored players, with the role from their latest scored row."""
    weekly_scores = (
        fact.where(all_not_null("fantasy_score"))
        .groupBy("fk_player", *WEEK, "role")
        .agg(F.sum("fantasy_score").alias("points"), F.max("pms_id").alias("newest"))
        .groupBy("fk_player", *WEEK)
        .agg(F.sum("points").alias("points"), F.max_by("role", "newest").alias("role"))
    )
    prices = holding_prices(price_feed).where(F.col("price") > 0)
    return weekly_scores.join(prices, ["fk_player", *WEEK]).select(
        *weekly_scores.columns, "price"
    )


def find_best_lineups(
    candidates: DataFrame,
    budget: float = BUDGET,
    formation: Mapping[str, int] = FORMATION,
) -> DataFrame:
    """Return each week's highest-scoring feasible lineup, if any, breaking ties by lowest cost."""
    pruned = _prune_dominated_candidates(candidates, budget, formation)
    return apply_per_group(
        pruned,
        WEEK,
        _solve_week,
        _RESULT_SCHEMA,
        budget=budget,
        formation=dict(formation),
    )


def _prune_dominated_candidates(
    candidates: DataFrame, budget: float, formation: Mapping[str, int]
) -> DataFrame:
    """Drop a candidate if the role can be filled by others who cost no more and score no less.

    Candidates are compared with those at the same price and in each cheaper price band.
    """
    keys = [*WEEK, "role"]
    max_slots = max(formation.values())
    rank_order = [F.desc("points"), F.asc("fk_player")]
    eligible = candidates.where(
        F.col("role").isin(*formation) & (F.col("price") <= budget)
    )
    banded = materialize(
        top_n_per_group(eligible, [*keys, "price"], rank_order, max_slots).withColumn(
            "band", F.floor(F.col("price") * (_PRICE_BANDS / budget))
        )
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    thresholds = (
        top_n_per_group(banded, [*keys, "band"], rank_order, max_slots)
        .groupBy(*keys, "band")
        .agg(F.max(F.when(F.col("place") == max_slots, F.col("points"))).alias("bar"))
        .withColumn("bar", F.max("bar").over(window))
    )
    pruned = banded.join(thresholds, [*keys, "band"]).where(
        "bar IS NULL OR points > bar"
    )
    return pruned.select(*candidates.columns)


def _solve_week(
    week: pd.DataFrame, budget: float, formation: dict[str, int]
) -> pd.DataFrame:
    sorted_rows = sorted(
        zip(
            *(
                week[column].tolist()
                for column in ("role", "price", "points", "fk_player")
            )
        )
    )
    frontier = _ParetoFrontier(
        np.zeros(1), np.zeros(1), np.empty((1, 0), dtype=np.int64)
    )
    for role, n_slots in formation.items():
        candidates = [
            candidate for player_role, *candidate in sorted_rows if player_role == role
        ]
        frontier = _extend_frontier(frontier, candidates, n_slots, budget)
    if not len(frontier.cost):
        return pd.DataFrame()
    best_lineup = (
        frontier.points[-1],
        frontier.cost[-1],
        np.sort(frontier.members[-1]),
    )
    return pd.DataFrame(
        [(week["stage_id"].iat[0], week["week_number"].iat[0], *best_lineup)]
    )


def _extend_frontier(
    frontier: _ParetoFrontier, candidates: list[list], n_slots: int, budget: float
) -> _ParetoFrontier:
    """Extend lineups by ``n_slots`` distinct candidates, which must be in ascending price order."""
    lineup_size = frontier.members.shape[1]
    frontiers = [frontier] + [
        _ParetoFrontier(
            np.empty(0), np.empty(0), np.empty((0, lineup_size + slot), dtype=np.int64)
        )
        for slot in range(1, n_slots + 1)
    ]
    top_scores = [-np.inf] * n_slots
    for price, points, player_id in candidates:
        if not points > top_scores[0]:
            continue
        heapq.heapreplace(top_scores, points)
        for slot in range(n_slots, 0, -1):
            previous = frontiers[slot - 1]
            current = frontiers[slot]
            extended = np.column_stack(
                [previous.members, np.full(len(previous.cost), player_id)]
            )
            frontiers[slot] = _build_pareto_frontier(
                np.concatenate([current.cost, previous.cost + price]).round(_DECIMALS),
                np.concatenate([current.points, previous.points + points]).round(
                    _DECIMALS
                ),
                np.concatenate([current.members, extended]),
                budget,
            )
    return frontiers[n_slots]


def _build_pareto_frontier(
    cost: np.ndarray, points: np.ndarray, members: np.ndarray, budget: float
) -> _ParetoFrontier:
    order = np.lexsort((-points, cost))
    order = order[cost[order] <= budget]
    is_pareto_optimal = np.ones(len(order), dtype=bool)
    is_pareto_optimal[1:] = (
        points[order][1:] > np.maximum.accumulate(points[order])[:-1]
    )
    indices = order[is_pareto_optimal]
    return _ParetoFrontier(cost[indices], points[indices], members[indices])
