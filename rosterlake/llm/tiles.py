"""Tiling for all-pairs comparison within buckets, without materializing pairs or large groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.tasks import get_shuffle_partitions


def required_block_count(total_size: Column, max_tile_size: int) -> Column:
    """Return the block count that keeps a two-block tile within roughly ``max_tile_size``."""
    return F.ceil(2 * total_size / max_tile_size)


def assign_tiles(members: DataFrame, n_blocks: Column) -> DataFrame:
    """Replicate members (``bucket``, ``node``) so that every pair in a bucket shares a ``tile``.

    Each bucket is hashed into ``n_blocks`` blocks (at least two). Each pair of blocks forms a tile.
    """
    return assign_tiles_around_core(
        members, F.lit(False), F.greatest(n_blocks, F.lit(2)), F.lit(0)
    )


def assign_tiles_around_core(
    members: DataFrame, in_core: Column, n_outer_blocks: Column, n_core_blocks: Column
) -> DataFrame:
    """Assign tiles like ``assign_tiles``, but pair core blocks only with outer blocks.

    With a single outer block, each core member is shuffled only once, regardless of core size.
    """
    node_hash = F.xxhash64("node")
    block = F.when(in_core, n_outer_blocks + F.pmod(node_hash, n_core_blocks))
    block = block.otherwise(F.pmod(node_hash, n_outer_blocks))
    n_candidate_blocks = n_outer_blocks + F.when(in_core, 0).otherwise(n_core_blocks)
    partner = F.explode(
        F.array_remove(F.sequence(F.lit(0), n_candidate_blocks - 1), block)
    )
    tile = F.xxhash64("bucket", F.least(block, "partner"), F.greatest(block, "partner"))
    return (
        members.withColumn("partner", partner).withColumn("tile", tile).drop("partner")
    )


def repartition_by_tile(members: DataFrame) -> DataFrame:
    """Distribute tiles across all shuffle partitions, keeping each tile's rows contiguous.

    The partition count is explicit because a tile's size in bytes understates its compute cost.
    """
    return members.repartition(
        get_shuffle_partitions(members), "tile"
    ).sortWithinPartitions("tile")
