"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Pieces of equal length are interchangeable, as are sequences with equal remaining capacity. The
packing is therefore planned from a histogram of piece lengths with at most ``capacity`` entries,
and each piece is assigned a position by its rank within its length. The result is identical to a
single global best-fit pass, without the underfilled sequences that per-shard packing would leave.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from rosterlake.llm.columns import uniform, sanitize_text
from rosterlake.llm.encoding import broadcast_tokenizer, get_worker_encoder
from rosterlake.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    chunk_batches,
    get_shuffle_partitions,
)
from rosterlake.llm.workspace import materialize_result

SEQUENCE_LENGTH = 2048

_SALTS_PER_PARTITION = 4


class Placement(NamedTuple):
    """Maps a rank range of equal-length pieces to consecutive sequences, ``each`` per sequence."""

    length: int
    first_rank: int
    end_rank: int
    each: int
    first_sequence: int
    first_offset: int


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split documents longer than ``capacity``.

    Only the first piece of a split document can be shorter than ``capacity``. Output rows contain
    ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the document, ``length``,
    and ``token_ids`` as little-endian 32-bit integers. A null or empty text yields only ``end_id``.
    Every row is encoded, including duplicates and rows with a null id. Other columns are ignored.
    """
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text")),
        _tokenize_and_split,
        "doc_id long, piece int, start long, length long, token_ids binary",
        tokenizer=broadcast_tokenizer(docs.sparkSession, tokenizer_file),
        end_id=end_id,
        capacity=capacity,
    )


def pack_best_fit(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece (``doc_id``, ``piece``, ``length``).

    Both are zero-based, leave no gaps, and replace columns of the same name; other columns are
    preserved. Equal-length pieces are ordered by a hash of their ids, so the result does not depend
    on partitioning. Duplicate rows are placed separately, and empty input gives empty output.
    Raises ``ValueError`` if any length is null or outside 1 to ``capacity``.
    """
    pieces = materialize_result(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}"
        )
    plan = _create_lookup_df(pieces, plan_best_fit(counts, capacity), Placement._fields)
    local_rank = F.col("rank") - F.col("first_rank")
    return (
        _rank_within_length(pieces, counts)
        .join(F.broadcast(plan), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .select(
            "given.*",
            F.expr("first_sequence + (rank - first_rank) DIV each").alias(
                "sequence_id"
            ),
            (
                F.col("first_offset") + local_rank % F.col("each") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids``, ``doc_ids`` and ``lengths``.

    The piece lengths let a trainer mask attention across document boundaries.
    """
    piece = F.struct("offset", "doc_id", "length", "token_ids")
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("all")
    )
    return grouped.select(
        "sequence_id",
        F.col("all.doc_id").alias("doc_ids"),
        F.col("all.length").alias("lengths"),
        F.aggregate("all.token_ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias(
            "token_ids"
        ),
    )


def plan_best_fit(counts: Mapping[int, int], capacity: int) -> Iterator[Placement]:
    """Place each piece, longest first, in the open sequence with the least free space that fits.

    Each length splits at most two runs of equivalent sequences, and a sequence contains fewer than
    ``sqrt(2 * capacity)`` distinct lengths. The product of the run count and this limit bounds the
    number of placements, regardless of the number of pieces.
    """
    sequences = _OpenSequences(capacity)
    sequences.add(capacity, range(sum(counts.values())))
    for length, count in sorted(counts.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, run = sequences.take_tightest(length)
            per_seq = min(free_space // length, count - rank)
            used = run[: (count - rank) // per_seq]
            yield Placement(
                length,
                rank,
                rank + per_seq * len(used),
                per_seq,
                run[0],
                capacity - free_space,
            )
            sequences.add(free_space, run[len(used) :])
            sequences.add(free_space - per_seq * length, used)
            rank += per_seq * len(used)


class _OpenSequences:
    """Runs of sequence ids indexed by free space, with a max segment tree for best-fit lookup."""

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._first_leaf)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, run: range) -> None:
        if free_space and run:
            self._runs[free_space].append(run)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range]:
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        free_space = node - self._first_leaf
        run = self._runs[free_space].pop()
        self._update(free_space)
        return free_space, run

    def _update(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def _rank_within_length(pieces: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Add a zero-based rank within each length, salting common lengths by hash range.

    Each length gets salts in proportion to its piece count, so the salted counts table has at most
    one row per length plus a few per shuffle partition.
    """
    rows_per_salt = sum(counts.values()) / (
        _SALTS_PER_PARTITION * get_shuffle_partitions(pieces)
    )
    salt_counts = [
        (length, math.ceil(count / rows_per_salt)) for length, count in counts.items()
    ]
    salted = (
        pieces.select("length", F.struct("*").alias("given"))
        .join(
            F.broadcast(_create_lookup_df(pieces, salt_counts, ["length", "n_salts"])),
            "length",
        )
        .withColumn("lot", uniform("given.doc_id", "given.piece"))
        .withColumn("salt", F.floor(F.col("lot") * F.col("n_salts")))
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    offsets = salted.groupBy("length", "salt").count()
    offsets = offsets.select(
        "length", "salt", (running_count - F.col("count")).alias("earlier")
    )
    salt_window = Window.partitionBy("length", "salt").orderBy(
        "lot", "given.doc_id", "given.piece"
    )
    rank = F.col("earlier") + F.row_number().over(salt_window) - 1
    return salted.join(offsets, ["length", "salt"]).withColumn("rank", rank)


def _create_lookup_df(
    df: DataFrame, rows: Iterable[tuple], names: Sequence[str]
) -> DataFrame:
    columns = np.array(list(rows), np.int64).reshape(-1, len(names)).T
    return df.sparkSession.createDataFrame(pa.table(list(columns), names))


def _tokenize_and_split(
    batches: Batches, tokenizer: Broadcast, end_id: int, capacity: int
) -> Iterator[Columns]:
    for docs in chunk_batches(batches, "text"):
        tokens = get_worker_encoder(tokenizer).encode(docs["text"]).ended_by(end_id)
        n_full, first_piece_last_idx = np.divmod(np.diff(tokens.bounds) - 1, capacity)
        doc_idx = np.repeat(np.arange(len(docs)), n_full + 1)
        piece = concat_ranges(0, n_full + 1)
        end = first_piece_last_idx[doc_idx] + 1 + piece * capacity
        length = np.minimum(end, capacity)
        yield {
            "doc_id": docs["doc_id"].take(doc_idx),
            "piece": piece,
            "start": end - length,
            "length": length,
            "token_ids": to_binary_array(tokens.ids, lengths_to_offsets(length)),
        }
