"""Match records that share a hash key, optimized for data in which nearly all keys are unique.

A posting is a NumPy record whose ``key`` is a uniform, unsigned 64-bit hash. There can be one per
word in the corpus, so postings are shuffled in blocks packed by key range instead of one per row.
"""

import math
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.arrays import to_binary_array, to_byte_buffer, find_run_offsets
from rosterlake.llm.tasks import Batches, Columns, map_batches, get_shuffle_partitions

POSTINGS_PER_SHARD = 500_000


class Matcher(NamedTuple):
    """Record dtypes and callbacks for extracting and matching postings.

    ``extract`` converts batches of rows into chunks of ``posting`` records. ``settle`` is a
    combiner over postings sorted by key. It returns the postings that must still be compared with
    others of the same key (at least one per key, in input order) and the ``match`` records found.
    """

    posting: np.dtype
    match: np.dtype
    extract: Callable[[Batches], Iterator[np.ndarray]]
    settle: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def match_postings(rows: DataFrame, matcher: Matcher, expected: int) -> DataFrame:
    """Return all matches among the postings of ``rows``, with one long column per match field.

    The result may contain duplicates. Postings are combined per chunk before the shuffle and per
    key range after it, so a hot key is shuffled once per chunk rather than once per occurrence.
    The ``expected`` posting count determines the number of ranges, and thus the memory per range.
    """
    n_partitions = get_shuffle_partitions(rows)
    n_shards = n_partitions * max(
        1, math.ceil(expected / POSTINGS_PER_SHARD / n_partitions)
    )
    block_schema = "shard long, postings binary, matches binary"
    blocks = map_batches(
        rows, _map_postings, block_schema, matcher=matcher, n_shards=n_shards
    )
    shuffled = blocks.repartitionById(
        n_partitions, (F.col("shard") % n_partitions).cast("int")
    )
    schema = ", ".join(f"{name} long" for name in matcher.match.names)
    return map_batches(
        shuffled.sortWithinPartitions("shard"), _reduce_shards, schema, matcher=matcher
    )


def make_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field."""
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def _map_postings(
    batches: Batches, matcher: Matcher, n_shards: int
) -> Iterator[Columns]:
    for postings in filter(len, matcher.extract(batches)):
        pending, matches = matcher.settle(_sort_by_key(postings))
        shard_ids = ((pending["key"] >> 32) * n_shards >> 32).astype(np.int64)
        offsets = find_run_offsets(shard_ids)
        # Pass map-side matches through the shuffle, distributed evenly across the blocks.
        match_offsets = np.arange(len(offsets)) * len(matches) // (len(offsets) - 1)
        yield {
            "shard": shard_ids[offsets[:-1]],
            "postings": to_binary_array(pending, offsets),
            "matches": to_binary_array(matches, match_offsets),
        }


def _reduce_shards(batches: Batches, matcher: Matcher) -> Iterator[Columns]:
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(find_run_offsets(batch["shard"].to_numpy()).tolist())
    )
    for _, shard in groupby(runs, key=lambda run: run["shard"][0].as_py()):
        for matches in _find_shard_matches(shard, matcher):
            yield {name: matches[name].astype(np.int64) for name in matcher.match.names}


def _find_shard_matches(shard: Batches, matcher: Matcher) -> Iterator[np.ndarray]:
    """Yield a shard's matches, compacting the buffer as needed so hot keys can't exhaust memory."""
    buffer = bytearray()
    max_bytes = 2 * POSTINGS_PER_SHARD * matcher.posting.itemsize
    for batch in shard:
        yield to_byte_buffer(batch["matches"])[0].view(matcher.match)
        buffer += to_byte_buffer(batch["postings"])[0].data
        if len(buffer) > max_bytes:
            pending, matches = matcher.settle(
                _sort_by_key(np.frombuffer(buffer, matcher.posting))
            )
            buffer = bytearray(pending)
            max_bytes = max(max_bytes, 2 * pending.nbytes)
            yield matches
    yield matcher.settle(_sort_by_key(np.frombuffer(buffer, matcher.posting)))[1]


def _sort_by_key(postings: np.ndarray) -> np.ndarray:
    return postings.take(np.argsort(postings["key"]))
