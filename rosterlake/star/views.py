"""Star schema views that resolve foreign keys to names or remap them to dense surrogate keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from rosterlake.operators.joins import broadcast_dimension
from rosterlake.operators.ordering import with_dense_ids
from rosterlake.parallel import run_concurrently
from rosterlake.star.schemas import LOOKUP_KEYS

# Maps each foreign key to its dimension and the columns to select from it.
_DIMENSION_LABELS = {
    "fk_time": ("dim_time", ["stage_name", "week_number"]),
    "fk_player": ("dim_player", ["player_name"]),
    "fk_team": ("dim_team", ["team_name"]),
    "fk_opponent": ("dim_team", ["team_name AS opponent_name"]),
    "fk_region": ("dim_region", ["region_name"]),
    "fk_map": ("dim_gamemap", ["map_name", "map_type"]),
    "fk_team_ban": ("dim_hero", ["hero_name AS team_ban_name"]),
    "fk_opponent_ban": ("dim_hero", ["hero_name AS opponent_ban_name"]),
}


def with_dimension_names(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Look up the names for all eight foreign keys. Null or unmatched keys yield null names."""
    joined = fact.drop("week_number")
    for key, (dim_name, labels) in _DIMENSION_LABELS.items():
        joined = joined.join(
            dimensions[dim_name].selectExpr(f"id AS {key}", *labels), key, "left"
        )
    return joined


def assign_surrogate_ids(dimensions: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Assign a dense surrogate ``id`` to the player, team, map and hero dimensions.

    The original id is kept as ``source_id``.
    """

    def assign_ids(name: str) -> DataFrame:
        return with_dense_ids(
            dimensions[name].withColumnRenamed("id", "source_id"), ["source_id"]
        )

    spark = dimensions["dim_player"].sparkSession
    return run_concurrently(spark, dict.fromkeys(LOOKUP_KEYS.values()), assign_ids)


def with_surrogate_keys(
    fact: DataFrame, surrogate_dims: Mapping[str, DataFrame]
) -> DataFrame:
    """Remap foreign keys to the ids from ``assign_surrogate_ids``. Unmatched keys become null."""
    id_lookups = {
        name: broadcast_dimension(surrogate_dims[name].select("source_id", "id"))
        for name in set(LOOKUP_KEYS.values())
    }
    remapped = fact
    for key, name in LOOKUP_KEYS.items():
        remapped = (
            remapped.withColumnRenamed(key, "source_id")
            .join(
                id_lookups[name].selectExpr("source_id", f"id AS {key}"),
                "source_id",
                "left",
            )
            .drop("source_id")
        )
    return remapped.select(*fact.columns)
