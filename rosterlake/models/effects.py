"""Opponent-adjusted scores, modelled as global mean + player effect + opponent effect."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.predicates import all_not_null
from rosterlake.operators.joins import with_group_aggregates
from rosterlake.operators.linear import prepartition_matrix, solve_symmetric
from rosterlake.storage import ScratchSpace, materialize


def opponent_adjusted_scores(
    fact: DataFrame, shrinkage: float = 10.0, tolerance: float = 5e-4
) -> DataFrame:
    """Estimate each player's score against an average opponent, within ``tolerance`` points.

    All effects are fitted jointly by ridge regression: each is shrunk toward zero as if it had
    ``shrinkage`` extra maps at the global mean. Player effects have a closed form given the
    opponent effects, so only the much smaller opponent system is solved.
    """
    if shrinkage <= 0:
        raise ValueError("shrinkage must be positive")
    with ScratchSpace(fact.sparkSession) as scratch:
        matchups = scratch.store(
            fact.filter(all_not_null("fk_opponent", "fantasy_score"))
            .groupBy("fk_player", F.col("fk_opponent").alias("unknown"))
            .agg(F.count("*").alias("maps"), F.sum("fantasy_score").alias("points"))
        )
        mean = matchups.agg(F.sum("points") / F.sum("maps")).first()[0] or 0.0
        maps = F.col("maps")
        residual = F.col("points") - mean * maps
        weight = F.sum(maps) + float(shrinkage)
        matchups = scratch.store(
            with_group_aggregates(
                matchups,
                ["fk_player"],
                weight.alias("player_weight"),
                (F.sum(residual) / weight).alias("unadjusted"),
            )
        )
        equations = matchups.groupBy("unknown").agg(
            weight.alias("diagonal"),
            F.sum(residual - maps * F.col("unadjusted")).alias("target"),
        )
        entries = matchups.select("fk_player", "unknown", "maps", "player_weight")
        # The system is diagonally dominant with margin `shrinkage`, which bounds the solution error.
        with prepartition_matrix(
            entries, "unknown"
        ) as by_opponent, prepartition_matrix(entries, "fk_player") as by_player:
            matvec = partial(_propagate_opponent_effects, by_opponent, by_player)
            opponent_effects = solve_symmetric(
                materialize(equations), matvec, tolerance * shrinkage
            )
        player_effect = F.sum(residual - maps * F.col("value")) / weight
        return materialize(
            matchups.join(opponent_effects, "unknown")
            .groupBy("fk_player")
            .agg(
                F.sum(maps).alias("maps"),
                (mean + player_effect).alias("adjusted_score"),
            )
        )


def _propagate_opponent_effects(
    by_opponent: DataFrame, by_player: DataFrame, opponents: DataFrame
) -> DataFrame:
    """Compute the matrix-vector product by propagating opponent effects to players and back."""
    player_shifts = (
        by_opponent.join(opponents, "unknown")
        .groupBy("fk_player")
        .agg(F.expr("-sum(maps * value / player_weight) AS shift"))
    )
    return by_player.join(player_shifts, "fk_player").selectExpr(
        "unknown", "maps * shift AS product"
    )
