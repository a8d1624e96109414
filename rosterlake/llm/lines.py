"""Corpus-wide removal of exact and near-duplicate lines.

MinHash banding puts similar lines in the same bucket. Each bucket member is first compared with a
single pivot, which connects a cluster of near-duplicates in linear time. If a bucket still spans
several components, its members are compared in bounded tiles, so no match within it is missed.
"""

import string
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rosterlake.llm.arrays import to_list, concat_ranges, find_run_offsets
from rosterlake.llm.columns import (
    evaluate_once,
    seniority,
    unique_column_name,
    text_version_hash,
    sanitize_text,
    join_doc_results,
)
from rosterlake.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    with_component_minimum,
)
from rosterlake.llm.minhash import ShingleSets, SimilarityConfig, compute_band_keys
from rosterlake.llm.postings import Matcher, match_postings, make_records
from rosterlake.llm.salting import salted_join
from rosterlake.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    chunk_batches,
    rebatch_by_key,
)
from rosterlake.llm.tiles import (
    assign_tiles_around_core,
    required_block_count,
    repartition_by_tile,
)
from rosterlake.llm.workspace import Workspace, materialize_result

DEFAULT_SIMILARITY = SimilarityConfig()
TILE_CHARS = 1 << 18

_POSTING_DTYPE = np.dtype([("key", "<u8"), ("node", "<i8"), ("log_length", "u1")])
_MEMBER_DTYPE = np.dtype(
    [("bucket", "<u8"), ("node", "<i8"), ("log_length", "u1"), ("pivot", "<i8")]
)
_PAIR_CHUNK_BYTES = 1 << 16
_BYTES_PER_LINE = 200

# Matches the seed of Spark's xxhash64, so a line has the same hash in Python and SQL.
_SPARK_SEED = 42


def dedup_lines(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    tile_chars: int = TILE_CHARS,
) -> DataFrame:
    """Deduplicate lines, keeping the first of each cluster by ``doc_id`` and position.

    Lines are split on ``\\n``. Two lines share an edge if the Jaccard similarity of their character
    shingles meets the threshold, and clusters are the connected components. Blank lines are kept.

    Every row is returned with its deduplicated ``text`` and the zero-based line numbers in
    ``removed_lines``, which overwrites any column of that name. Null or empty text is unchanged,
    and a text with all lines removed becomes empty. Rows with a null id rank last. Rows with the
    same id and text count as one document and get the same result.
    """
    with Workspace(docs.sparkSession) as workspace:
        members = workspace.store(_find_bucket_members(docs, similarity))
        occurrences = workspace.store(
            _extract_line_occurrences(docs, members, workspace)
        )
        lines = workspace.store(_find_candidate_lines(occurrences))
        labels = _cluster_similar_lines(
            lines, members, similarity, tile_chars, workspace
        )
        first_occurrences = with_component_minimum(
            lines.drop("line"), labels, "first", workspace
        )
        removals = materialize_result(
            salted_join(
                occurrences, workspace.store(first_occurrences), ["node", "second_hash"]
            )
            .filter("place != first")
            .groupBy("place.seniority", "place.version")
            .agg(F.sort_array(F.collect_set("place.number")).alias("found"))
        )
    removed_col = unique_column_name(docs, "found")
    removed_indices = F.col(removed_col)

    def drop_duplicate_lines(all_lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), removed_indices
        )
        return F.array_join(F.transform(retained_indices, lambda i: all_lines[i]), "\n")

    deduped_text = evaluate_once(F.split(sanitize_text(), "\n"), drop_duplicate_lines)
    output_columns = {
        "text": F.when(removed_indices.isNull(), F.col("text")).otherwise(deduped_text),
        "removed_lines": F.coalesce(removed_indices, F.array()),
    }
    return (
        join_doc_results(docs, removals, removed_col)
        .withColumns(output_columns)
        .drop(removed_col)
    )


def _find_bucket_members(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return members of each ``bucket`` with multiple distinct lines. ``node`` is the line hash."""
    (n_bytes,) = docs.agg(F.sum(F.octet_length("text"))).first()
    matcher = Matcher(
        _POSTING_DTYPE,
        _MEMBER_DTYPE,
        partial(_emit_band_postings, similarity=similarity),
        _reduce_postings,
    )
    estimated_postings = (n_bytes or 0) // _BYTES_PER_LINE * similarity.bands
    return match_postings(
        docs.select(sanitize_text().cast("binary").alias("text")),
        matcher,
        estimated_postings,
    )


def _extract_line_occurrences(
    docs: DataFrame, members: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return each line's location (``place``), two hashes, and its text if it shares a bucket."""
    candidates = workspace.store(members.select("node").distinct()).withColumn(
        "wanted", F.lit(True)
    )
    keyed_docs = docs.select(
        seniority().alias("seniority"), text_version_hash().alias("version"), "text"
    )
    exploded_lines = F.posexplode(F.split(sanitize_text(), "\n")).alias(
        "number", "line"
    )
    lines = (
        keyed_docs.select("seniority", "version", exploded_lines)
        .filter(F.ltrim("line", F.lit(string.whitespace)) != "")
        .withColumn("node", F.xxhash64("line"))
    )
    nodes = workspace.store(lines.select("node"))
    return salted_join(lines, candidates, ["node"], "left", counted=nodes).select(
        F.struct("seniority", "version", "number").alias("place"),
        "node",
        F.xxhash64(F.lit(1), "line").alias("second_hash"),
        F.when(F.col("wanted"), F.col("line")).alias("line"),
    )


def _find_candidate_lines(occurrences: DataFrame) -> DataFrame:
    """Return the ``first`` occurrence of each node that has duplicates or shares a bucket.

    On a hash collision, the other line has a different ``second_hash`` and is not removed.
    """
    occurrence = F.struct(F.col("place").alias("first"), "second_hash", "line")
    return (
        occurrences.groupBy("node")
        .agg(F.min(occurrence).alias("earliest"), F.count("*").alias("copies"))
        .filter("copies > 1 OR earliest.line IS NOT NULL")
        .select("node", "earliest.*")
    )


def _cluster_similar_lines(
    lines: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    tile_chars: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has a near-duplicate."""
    texts = lines.filter("line IS NOT NULL").select("node", "line")
    pivot_pairs = members.filter("node != pivot").selectExpr("pivot AS a", "node AS b")
    pairs = pivot_pairs.distinct().join(texts.toDF("b", "line_b"), "b")
    pairs = salted_join(pairs, texts.toDF("a", "line_a"), ["a"], counted=pivot_pairs)
    labels = find_connected_components(
        map_batches(pairs, _verify_pairs, EDGE_SCHEMA, similarity=similarity), workspace
    )
    tiles = repartition_by_tile(
        _build_unresolved_tiles(members, labels, tile_chars, workspace).join(
            texts, "node"
        )
    )
    cross_edges = map_batches(tiles, _verify_tiles, EDGE_SCHEMA, similarity=similarity)
    return find_connected_components(
        labels.selectExpr("component AS a", "node AS b").union(cross_edges), workspace
    )


def _build_unresolved_tiles(
    members: DataFrame, labels: DataFrame, tile_chars: int, workspace: Workspace
) -> DataFrame:
    """Tile each bucket that spans several components, using its largest component as the core."""
    labelled = members.drop("pivot").join(labels, "node", "left")
    labelled = workspace.store(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    unresolved_buckets = workspace.store(
        labelled.groupBy("bucket", "component")
        .agg(F.count("*").alias("lines"), F.sum(F.pow(2, "log_length")).alias("chars"))
        .groupBy("bucket")
        .agg(
            F.sum("lines").alias("lines"),
            F.max_by("component", "chars").alias("core"),
            required_block_count(F.max("chars"), tile_chars).alias("core_blocks"),
            required_block_count(F.sum("chars") - F.max("chars"), tile_chars).alias(
                "outer_blocks"
            ),
        )
        # Two-line buckets were already fully checked by the pivot comparison.
        .filter("outer_blocks > 0 AND lines > 2")
    )
    tiling_args = (
        F.col("component") == F.col("core"),
        F.col("outer_blocks"),
        F.col("core_blocks"),
    )
    tiles = assign_tiles_around_core(
        salted_join(labelled, unresolved_buckets, ["bucket"]), *tiling_args
    )
    return tiles.select("tile", "node", "component").distinct()


def _emit_band_postings(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[np.ndarray]:
    for docs in chunk_batches(batches, "text"):
        distinct_lines = set(b"\n".join(to_list(docs["text"])).split(b"\n"))
        lines = [line for line in distinct_lines if line.strip()]
        if lines:
            texts = [line.decode() for line in lines]
            nodes = np.fromiter(
                map(xxh64_intdigest, lines, repeat(_SPARK_SEED)), np.uint64
            )
            log_lengths = np.log2(list(map(len, texts))).round()
            line_fields = (
                np.repeat(field, similarity.bands) for field in (nodes, log_lengths)
            )
            yield make_records(
                _POSTING_DTYPE,
                compute_band_keys(texts, similarity).ravel(),
                *line_fields,
            )


def _reduce_postings(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return bucket pivots (minimum nodes) for the next reduce, and multi-line bucket members."""
    offsets = find_run_offsets(postings["key"])
    nodes = postings["node"]
    sizes = np.diff(offsets)
    shared_buckets = np.flatnonzero(sizes > 1)
    rows = concat_ranges(offsets[shared_buckets], sizes[shared_buckets])
    candidates = postings.take(rows[np.lexsort((nodes[rows], postings["key"][rows]))])
    candidates = candidates.take(find_run_offsets(candidates)[:-1])
    bucket_offsets = find_run_offsets(candidates["key"])
    n_lines = np.diff(bucket_offsets)
    representatives = postings.take(offsets[:-1])
    representatives[shared_buckets] = pivots = candidates.take(bucket_offsets[:-1])
    fields = [
        *(candidates[name] for name in _POSTING_DTYPE.names),
        np.repeat(pivots["node"], n_lines),
    ]
    return representatives, make_records(_MEMBER_DTYPE, *fields).compress(
        np.repeat(n_lines > 1, n_lines)
    )


def _verify_pairs(batches: Batches, similarity: SimilarityConfig) -> Iterator[Columns]:
    for pairs in chunk_batches(batches, "line_a", "line_b", size=_PAIR_CHUNK_BYTES):
        lines = pa.concat_arrays([pairs["line_a"], pairs["line_b"]]).dictionary_encode()
        shingles = ShingleSets(to_list(lines.dictionary), similarity.shingle_chars)
        scores = map(
            shingles.jaccard, *lines.indices.to_numpy().reshape(2, -1).tolist()
        )
        is_similar = np.fromiter(scores, float) >= similarity.threshold
        yield {"a": pairs["a"].filter(is_similar), "b": pairs["b"].filter(is_similar)}


def _verify_tiles(batches: Batches, similarity: SimilarityConfig) -> Iterator[Columns]:
    for tile in rebatch_by_key(batches, "tile"):
        shingles = ShingleSets(to_list(tile["line"]), similarity.shingle_chars)
        if edges := list(
            _find_cross_component_edges(
                shingles, tile["component"].to_numpy().copy(), similarity.threshold
            )
        ):
            yield dict(zip("ab", np.array(edges).T))


def _find_cross_component_edges(
    shingles: ShingleSets, components: np.ndarray, threshold: float
) -> Iterator[tuple]:
    """Yield edges between components. Each must have an endpoint outside the largest component."""
    component_ids, sizes = np.unique(components, return_counts=True)
    unvisited = np.ones(len(components), bool)
    for i in np.flatnonzero(components != component_ids[sizes.argmax()]):
        unvisited[i] = False
        candidates = np.flatnonzero(unvisited & (components != components[i]))
        if not len(candidates):
            continue
        for j in candidates[shingles.upper_bounds(i, candidates) >= threshold]:
            if components[j] != components[i] and shingles.jaccard(i, j) >= threshold:
                yield components[i], components[j]
                components[components == components[j]] = components[i]
