"""Player profiles built from counter medians, which are robust to data entry errors."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.predicates import all_not_null
from rosterlake.operators.joins import with_group_aggregates
from rosterlake.operators.neighbors import find_nearest_neighbors
from rosterlake.operators.ranking import compute_group_medians
from rosterlake.star.schemas import COUNTERS
from rosterlake.storage import materialize

MIN_MAPS = 10


def compute_median_profiles(
    fact: DataFrame, group_keys: Sequence[str], min_maps: int = MIN_MAPS
) -> DataFrame:
    """Compute ``maps`` and exact counter medians per group, using rows with all six counters."""
    medians = compute_group_medians(
        fact.filter(all_not_null(*COUNTERS)), group_keys, COUNTERS
    )
    return medians.withColumnRenamed("group_size", "maps").filter(
        F.col("maps") >= min_maps
    )


def find_similar_players(
    fact: DataFrame, k: int = 5, min_maps: int = MIN_MAPS
) -> DataFrame:
    """Find the exact ``k`` nearest neighbors of each player's profile within each role."""
    profiles = materialize(
        compute_median_profiles(
            fact.filter(all_not_null("role")), ["role", "fk_player"], min_maps
        )
    )
    stddevs = [_spread(name).alias(f"{name}_spread") for name in COUNTERS]
    scaled = [
        _scale_by_spread(F.col(name), F.col(f"{name}_spread")) for name in COUNTERS
    ]
    vectors = with_group_aggregates(profiles, ["role"], *stddevs).select(
        F.col("role").alias("group"),
        F.col("fk_player").alias("id"),
        F.array(*scaled).alias("vector"),
    )
    return find_nearest_neighbors(vectors, len(COUNTERS), k).toDF(
        "role", "fk_player", "neighbor_rank", "neighbor_id", "distance"
    )


def cluster_player_styles(
    fact: DataFrame, n_clusters: int = 6, min_maps: int = MIN_MAPS, seed: int = 0
) -> DataFrame:
    """Assign each player a ``cluster_id`` using k-means on the standardised profiles."""
    profiles = materialize(compute_median_profiles(fact, ["fk_player"], min_maps))
    moments = profiles.agg(
        *(F.struct(F.avg(name), _spread(name)) for name in COUNTERS)
    ).first()
    if all(stddev is None for _, stddev in moments):
        return profiles.selectExpr("fk_player", "maps", "0L AS cluster_id")
    standardised = [
        _scale_by_spread(F.col(name) - mean, F.lit(stddev).cast("double"))
        for name, (mean, stddev) in zip(COUNTERS, moments)
    ]
    features = profiles.withColumn("features", array_to_vector(F.array(*standardised)))
    model = KMeans(k=n_clusters, seed=seed, initSteps=5, tol=1e-2).fit(features)
    return model.transform(features).selectExpr(
        "fk_player", "maps", "CAST(prediction AS BIGINT) AS cluster_id"
    )


def _spread(counter: str) -> Column:
    """Return an aggregate for the counter's standard deviation, null if the counter is constant."""
    return F.when(F.max(counter) > F.min(counter), F.stddev_pop(counter))


def _scale_by_spread(value: Column, stddev: Column) -> Column:
    """Divide ``value`` by ``stddev``. Constant counters carry no information and become 0."""
    return F.coalesce(F.try_divide(value, stddev), F.lit(0.0))
