"""Join helpers and size-aware broadcast hints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.storage import materialize

_BYTES_PER_FIELD = 8

# Dimension keys may exceed the broadcast threshold by this factor to avoid a fact table shuffle.
_DIMENSION_BROADCAST_FACTOR = 6

# Maximum on-disk bytes per task on the build side of a hash join, as hash tables cannot spill.
_MAX_HASH_TABLE_BYTES = 16 << 20

_STORED_BYTES_PER_TASK = 8 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate for ``df``, which for a scan is based on file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_scan_partitions(scan: DataFrame) -> int:
    """Estimate a partition count that bounds input size per task, with at least one per core."""
    spark = scan.sparkSession
    if not scan.inputFiles():
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(scan) // _STORED_BYTES_PER_TASK,
    )


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the session's auto-broadcast threshold in bytes; negative means disabled."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def broadcast_if_small(df: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the session's broadcast threshold.

    The planner overestimates join and checkpoint sizes, and would shuffle the fact table before
    detecting that the other side is small. If ``size_bytes`` is omitted, it is estimated from a
    row count, which suits materialized, fixed-width data. Larger inputs use a shuffle join.
    """
    if size_bytes is None:
        size_bytes = df.count() * (len(df.columns) + 1) * _BYTES_PER_FIELD
    return F.broadcast(df) if size_bytes <= get_broadcast_threshold(df) else df


def broadcast_dimension(keys: DataFrame) -> DataFrame:
    """Broadcast materialized dimension keys for a full fact table join, up to a higher threshold."""
    size_bytes = keys.count() * (len(keys.columns) + 1) * _BYTES_PER_FIELD
    return broadcast_if_small(keys, size_bytes // _DIMENSION_BROADCAST_FACTOR)


def hint_hash_join_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast or shuffle hash join if ``df`` fits, to avoid sorting the other side."""
    if size_bytes <= get_broadcast_threshold(df):
        return F.broadcast(df)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.hint("shuffle_hash")
        if size_bytes <= n_partitions * _MAX_HASH_TABLE_BYTES
        else df
    )


def pruning_semi_join(scan: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Semi-join a partitioned table with ``values`` on its partition ``column``.

    A min/max range filter enables static partition pruning. Applying it to the values also
    enables dynamic partition pruning, provided they are small enough to broadcast.
    """
    keys_df = materialize(values.select(column).distinct())
    low, high, n_values = keys_df.agg(
        F.min(column), F.max(column), F.count("*")
    ).first()
    in_range = F.col(column).between(low, high)
    keys_df = broadcast_if_small(
        keys_df.filter(in_range), 2 * n_values * _BYTES_PER_FIELD
    )
    return (
        scan.filter(in_range).join(keys_df, column, "left_semi").select(*scan.columns)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def with_group_aggregates(
    df: DataFrame, group_keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row.

    A window would send a whole group to one task. A groupBy uses map-side partial aggregation,
    and adaptive query execution can split skewed partitions when the result is joined back.
    """
    return join_null_safe(
        df, df.groupBy(*group_keys).agg(*aggregates), group_keys, "left"
    )
