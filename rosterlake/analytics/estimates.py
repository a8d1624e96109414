"""Approximate aggregations using sketches, with bounded memory regardless of group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.predicates import all_not_null
from rosterlake.functions.regions import roster_pool
from rosterlake.functions.results import total
from rosterlake.operators.frames import union_by_name

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# Rollup levels from coarsest to finest, mapped to the grouping column each one adds.
_LEVELS = {"pool": "roster_pool", "region": "region", "tournament": "tournament_id"}


def score_quantiles(
    fact: DataFrame, game_maps: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate score quantiles per region, role and game mode within a relative ``rank_error``."""
    keys = ["region", "role", "map_type"]
    sketch = F.percentile_approx(
        "fantasy_score", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        fact.filter(all_not_null("fantasy_score"))
        .join(game_maps.selectExpr("id AS fk_map", "map_type"), "fk_map", "left")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            *(sketch[i].alias(q) for i, q in enumerate(QUANTILES))
        )
    )


def distinct_players(fact: DataFrame, precision: int = 15) -> DataFrame:
    """Estimate distinct players and matches per tournament, region, roster pool and overall.

    HyperLogLog sketches are built per tournament and merged for the higher levels. The
    standard error is about 1.04 / sqrt(2 ** precision), 0.6% by default.
    """
    columns = list(_LEVELS.values())
    sketches = (
        fact.groupBy("region", "tournament_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("fk_player", precision).alias("players"),
            F.hll_sketch_agg("match_id", precision).alias("matches"),
        )
        .withColumn("roster_pool", roster_pool(F.col("region")))
    )
    aggs = [
        total("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("players")).alias("approx_players"),
        F.hll_sketch_estimate(F.hll_union_agg("matches")).alias("approx_matches"),
    ]
    level = F.element_at(
        F.lit(list(_LEVELS)), len(columns) - F.bit_count(F.grouping_id())
    )
    grouping_sets = [columns[: i + 1] for i in range(len(columns))]
    subtotals = sketches.groupingSets(grouping_sets, *columns).agg(
        level.alias("level"), *aggs
    )
    grand_total = sketches.agg(F.lit("all").alias("level"), *aggs)
    return union_by_name([subtotals, grand_total]).select(
        "level", *columns, "n_rows", "approx_players", "approx_matches"
    )
