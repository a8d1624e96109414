"""SimHash near-duplicate detection using an inverted index of fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The
index has one posting list per (position, byte). Pairs that share enough posting lists become
candidates and are verified by their exact Hamming distance.

A single posting list would hold 1/256 of the corpus, so the index is sharded by the bytes at a few
positions. Several shard layouts are used, chosen so that every qualifying pair shares a shard.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rosterlake.llm.arrays import to_list, concat_ranges, find_run_offsets
from rosterlake.llm.columns import unique_column_name, sanitize_text
from rosterlake.llm.components import (
    EDGE_SCHEMA,
    find_roots,
    find_connected_components,
    with_component_minimum,
)
from rosterlake.llm.salting import salted_join
from rosterlake.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    chunk_batches,
    rebatch_by_key,
)
from rosterlake.llm.tiles import assign_tiles, required_block_count, repartition_by_tile
from rosterlake.llm.workspace import Workspace, materialize_result

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_ROWS = 1024

_SEED = 42
_FINGERPRINT_BYTES = 8


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each ``doc_id`` with its 64-bit ``fingerprint`` and its group's ``component_id``.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's word
    shingles, after ASCII lowercasing. Text shorter than a shingle counts as one shingle. Text with
    no words, including null or empty text, has fingerprint zero and is matched like any other.
    Fingerprints within Hamming distance ``max_distance`` are always connected. Each group is a
    connected component, and its ``component_id`` is its minimum ``doc_id``.

    Returns one row per input row, including duplicates. Rows with a null id are grouped but never
    supply the ``component_id``, so it is null if a group has only such rows. Other columns are
    ignored.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BYTES - 1}")
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text().cast("binary").alias("text")
    )
    with Workspace(docs.sparkSession) as workspace:
        fingerprints = map_batches(
            texts, _fingerprint_batches, "doc_id long, node long", width=shingle_words
        )
        fingerprints = workspace.store(fingerprints)
        nodes = workspace.store(
            fingerprints.groupBy("node").agg(F.min("doc_id").alias("component_id"))
        )
        labels = find_connected_components(
            find_near_duplicate_edges(nodes, max_distance, tile_rows, workspace),
            workspace,
        )
        groups = workspace.store(
            with_component_minimum(nodes, labels, "component_id", workspace)
        )
        doc_groups = salted_join(fingerprints, groups, ["node"])
        return materialize_result(
            doc_groups.selectExpr("doc_id", "node AS fingerprint", "component_id")
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the lowest ``doc_id`` in each group from ``simhash_groups``.

    All columns are preserved. Rows with a null id are dropped. If several rows share an id, the one
    whose text sorts first is kept.
    """
    groups = simhash_groups(docs, shingle_words, max_distance)
    canonical_ids = groups.filter("doc_id = component_id").select("doc_id")
    rank_col = unique_column_name(docs, "place")
    window = Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
    ranked = docs.join(canonical_ids, "doc_id", "left_semi").withColumn(
        rank_col, F.row_number().over(window)
    )
    return ranked.filter(F.col(rank_col) == 1).drop(rank_col)


def find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, tile_rows: int, workspace: Workspace
) -> DataFrame:
    """Return edges ``a``-``b`` connecting distinct ``node`` fingerprints within ``max_distance``."""
    min_matches = _FINGERPRINT_BYTES - max_distance
    n_nodes = nodes.count()
    # Widen the shard key when uniformly distributed fingerprints would exceed one tile per shard,
    # but leave at least one matching byte outside the key for the index to find.
    sufficient_widths = (
        n for n in range(2, min_matches) if n_nodes <= 256**n * tile_rows
    )
    n_keyed = next(sufficient_widths, min_matches - 1)
    masks = [
        sum(0xFF << 8 * p for p in layout)
        for layout in shard_layouts(min_matches, n_keyed)
    ]
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    sharded = nodes.select(
        "node", F.explode(F.lit(signed_masks).cast("array<long>")).alias("keyed")
    )
    shard_key = F.xxhash64("keyed", F.col("node").bitwiseAND(F.col("keyed")))
    members = sharded.withColumn("bucket", shard_key)
    large_buckets = members.groupBy("bucket").agg(
        required_block_count(F.count("*"), tile_rows).alias("n_blocks")
    )
    large_buckets = workspace.store(large_buckets.filter("n_blocks > 2"))
    tiles = assign_tiles(
        salted_join(members, large_buckets, ["bucket"], "left"), F.col("n_blocks")
    )
    tiles = repartition_by_tile(tiles.select("tile", "node", "keyed"))
    return map_batches(
        tiles, _find_tile_edges, EDGE_SCHEMA, n_keyed=n_keyed, max_distance=max_distance
    ).distinct()


def shard_layouts(min_matches: int, n_keyed: int) -> list[tuple[int, ...]]:
    """Choose shard key layouts of ``n_keyed`` byte positions by greedy set cover.

    Every set of ``min_matches`` positions contains at least one of the layouts.
    """
    uncovered = [
        set(positions)
        for positions in combinations(range(_FINGERPRINT_BYTES), min_matches)
    ]
    layouts = []
    while uncovered:
        candidates = combinations(range(_FINGERPRINT_BYTES), n_keyed)
        layouts.append(
            max(candidates, key=lambda c: sum(m.issuperset(c) for m in uncovered))
        )
        uncovered = [
            positions
            for positions in uncovered
            if not positions.issuperset(layouts[-1])
        ]
    return layouts


def _fingerprint_batches(batches: Batches, width: int) -> Iterator[Columns]:
    for docs in chunk_batches(batches, "text"):
        fingerprints = b"".join(
            _compute_fingerprint(text, width) for text in to_list(docs["text"])
        )
        yield {"doc_id": docs["doc_id"], "node": np.frombuffer(fingerprints, "<i8")}


def _compute_fingerprint(text: bytes, width: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(min(width, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _find_tile_edges(
    batches: Batches, n_keyed: int, max_distance: int
) -> Iterator[Columns]:
    """Count-filter and verify candidate pairs per tile, emitting only spanning forest edges."""
    for tiles in rebatch_by_key(batches, "tile", TILE_ROWS):
        nodes = tiles["node"].to_numpy()
        candidates = np.concatenate(list(_find_candidate_pairs(tiles)))
        pairs, match_counts = np.unique(candidates, return_counts=True)
        required_matches = _FINGERPRINT_BYTES - max_distance - n_keyed
        a, b = np.divmod(pairs[match_counts >= required_matches], len(nodes))
        within_distance = (
            np.bitwise_count((nodes[a] ^ nodes[b]).view(np.uint64)) <= max_distance
        )
        roots = nodes[find_roots(len(nodes), a[within_distance], b[within_distance])]
        if (non_root := roots != nodes).any():
            yield {"a": roots[non_root], "b": nodes[non_root]}


def _find_candidate_pairs(tiles: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the row pairs sharing a posting list at each byte position outside the shard key."""
    offsets = find_run_offsets(tiles["tile"].to_numpy())
    tile_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    nodes = tiles["node"].to_numpy()
    key_masks = tiles["keyed"].to_numpy()
    for shift in range(0, 64, 8):
        rows = np.flatnonzero((key_masks >> shift) & 0xFF == 0)
        posting_keys = tile_idx[rows] * 256 + ((nodes[rows] >> shift) & 0xFF)
        order = np.argsort(posting_keys, kind="stable")
        rows = rows[order]
        run_offsets = find_run_offsets(posting_keys[order])
        next_idx = np.arange(1, len(rows) + 1)
        n_pairs = np.repeat(run_offsets[1:], np.diff(run_offsets)) - next_idx
        yield np.repeat(rows * len(nodes), n_pairs) + rows[
            concat_ranges(next_idx, n_pairs)
        ]
