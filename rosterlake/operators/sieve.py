"""Exact semi and anti joins that use a Bloom filter to reduce shuffle.

When the keys are too large to broadcast, a size-bounded Bloom filter is built from them. Rows that
the filter rejects are handled map-side, and a regular join resolves the remaining candidates.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.joins import get_broadcast_threshold, estimate_size_bytes

# A key sets one bit in each 64-bit word of its block.
_BLOOM_WORDS = 8
_KEYS_PER_BLOCK = 64

# Caps the filter at 32 MB. Additional keys only increase the false positive rate.
_MOST_BLOCKS = 1 << 19


def bloom_semi_join(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows that have a match in ``keys`` on the join columns ``on``."""
    candidates, _ = _split_by_bloom_filter(rows, keys.select(*on), on)
    return candidates.join(keys.select(*on), list(on), "left_semi")


def bloom_anti_join(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows that have no match in ``keys``. ``rows`` may be scanned twice."""
    candidates, rejected = _split_by_bloom_filter(rows, keys.select(*on), on)
    unmatched = candidates.join(keys.select(*on), list(on), "left_anti")
    return unmatched if rejected is None else unmatched.unionByName(rejected)


def _split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into possible matches and definite non-matches.

    Return ``(rows, None)`` if a Bloom filter cannot be used or would not help.
    """
    if (
        not 0
        <= get_broadcast_threshold(rows)
        < min(estimate_size_bytes(keys), estimate_size_bytes(rows))
    ):
        return rows, None
    # Equal values of different types hash differently.
    if keys.dtypes != rows.select(*on).dtypes:
        return rows, None
    n_blocks = min(keys.count() // _KEYS_PER_BLOCK + 1, _MOST_BLOCKS)
    block_id = F.pmod(F.hash(*on), F.lit(n_blocks))
    masks = {f"_word{i}": _bloom_bit_mask(on, i) for i in range(_BLOOM_WORDS)}
    words = [F.bit_or(mask).alias(word_col) for word_col, mask in masks.items()]
    bloom_filter = F.broadcast(keys.groupBy(block_id.alias("_block")).agg(*words))
    bit_checks = [
        F.col(word_col).bitwiseAND(mask) != 0 for word_col, mask in masks.items()
    ]
    might_contain = reduce(operator.and_, bit_checks, block_id == F.col("_block"))
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def _bloom_bit_mask(on: Sequence[str], word_idx: int) -> Column:
    key_sql = ", ".join(f"`{column}`" for column in on)
    return F.expr(
        f"shiftleft(1L, int(shiftright(xxhash64({key_sql}), {6 * word_idx}) & 63))"
    )
