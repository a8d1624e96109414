"""Salted joins for skewed data, where one key (such as a source, line or fingerprint) dominates."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.columns import unique_column_name
from rosterlake.llm.tasks import get_shuffle_partitions
from rosterlake.operators.joins import get_broadcast_threshold, estimate_size_bytes

SALTS_PER_PARTITION = 8


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join ``df`` to a materialized ``lookup_df`` that has few rows per key.

    The lookup table is broadcast if it fits the broadcast threshold. Otherwise, each join key gets
    salts in proportion to its row count, and lookup rows are replicated to every salt of their key.
    Salts are assigned by row hash, so task retries are deterministic. Adaptive query execution is
    not enough: it detects skew by byte size, and the rows of a hot key compress extremely well.

    ``counted`` is an optional DataFrame for counting keys, with the same key distribution as ``df``
    but cheaper to scan. It affects only partition balance, never the result.
    """
    if estimate_size_bytes(lookup_df) <= get_broadcast_threshold(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)
    unsalted = df.join(lookup_df, list(on), how)
    hot_keys = _find_hot_keys(df if counted is None else counted, on).toArrow()
    if not hot_keys.num_rows:
        return unsalted
    hash_col, n_salts_col, salt_col = (
        unique_column_name(unsalted, name) for name in ("hot_key", "n_salts", "salt")
    )
    hot_keys = F.broadcast(
        df.sparkSession.createDataFrame(hot_keys).toDF(hash_col, n_salts_col)
    )
    n_salts = F.coalesce(n_salts_col, F.lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined = side_df.withColumn(hash_col, F.xxhash64(*on)).join(
            hot_keys, hash_col, "left"
        )
        return joined.withColumn(salt_col, salt).drop(hash_col, n_salts_col)

    salted_df = add_salt(df, F.pmod(_row_hash(df), n_salts))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*on, salt_col], how).drop(salt_col)


def _find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the hash and salt count of each key that needs more than one salt.

    Each hot key exceeds the target rows per salt, so there are fewer than ``SALTS_PER_PARTITION``
    hot keys per shuffle partition, regardless of data size.
    """
    rows_per_salt = max(
        1.0, df.count() / (SALTS_PER_PARTITION * get_shuffle_partitions(df))
    )
    counts = df.groupBy(F.xxhash64(*on).alias("key")).count()
    n_salts = F.ceil(F.col("count") / rows_per_salt)
    return counts.filter(n_salts > 1).select("key", n_salts.alias("n_salts"))


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns except those containing maps or variants, which Spark cannot hash."""
    hashable = (
        name for name, dtype in df.dtypes if not re.search(r"\b(map<|variant\b)", dtype)
    )
    return F.xxhash64(*("`" + name.replace("`", "``") + "`" for name in hashable))
