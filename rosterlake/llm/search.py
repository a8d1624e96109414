"""Exact top-k inner product search, using one KD-tree per vector shard.

Shards are searched in rounds of geometrically increasing size. Each round uses the k-th best score
so far as a threshold, so its trees can prune from the root and return only improved results.

Query blocks and vector shards are paired in tiles. On larger inputs, each tile spans several shards
and blocks, which reduces the rows shuffled, trees built and hits emitted by the same factor.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.kdtree import NO_SCORE, KDTree
from rosterlake.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    get_shuffle_partitions,
    rebatch_by_key,
)
from rosterlake.llm.workspace import Workspace, materialize_result
from rosterlake.operators.frames import union_by_name
from rosterlake.operators.ordering import top_n_per_group

TILE_VALUES = 1 << 22

_WAVE_GROWTH = 16
_HIT_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, infinite or NaN."""
    values = vector.cast("array<double>")
    is_finite = F.forall(values, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(values, lambda x: F.floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    shard_rows: int = 4096,
    block_rows: int = 2048,
    leaf_rows: int = 128,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return the top ``k`` vectors by inner product for each query, breaking ties by smaller id.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query
    never matches its own id. The result has ``query_id``, a one-based ``rank``, ``vec_id`` and
    ``score``, with fewer than ``k`` rows per query if there are too few candidates. Each tree
    indexes about ``shard_rows`` vectors and is searched by about ``block_rows`` queries at a time.
    A task holds one tile in memory: as many shards and blocks as fit in ``tile_values`` components,
    and at least one of each.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and
    scores saturate at the 64-bit limit. Duplicate candidates can be returned more than once.
    Queries are deduplicated by id, keeping the vector that sorts first.
    """
    with Workspace(vectors.sparkSession) as workspace:
        vectors = workspace.store(_filter_valid_vectors(vectors))
        queries = (
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
        )
        queries = workspace.store(queries)
        vectors, n_shards, vector_dim = _partition_vectors(vectors, shard_rows)
        queries, n_blocks, query_dim = _partition_vectors(queries, block_rows)
        max_span = tile_values // (
            (shard_rows + block_rows) * max(vector_dim, query_dim)
        )
        top_k = vectors.sparkSession.createDataFrame(
            [], f"{_HIT_SCHEMA}, place long"
        ).limit(0)
        shards = range(1)
        while shards:
            thresholds = top_k.filter(F.col("place") == k)
            thresholds = thresholds.selectExpr(
                "query_id AS vec_id", "score", "vec_id AS rival"
            )
            bounded_queries = queries.join(thresholds, "vec_id", "left")
            tiles = _build_tiles(bounded_queries, vectors, shards, n_blocks, max_span)
            hits = map_batches(
                tiles, _search_tiles, _HIT_SCHEMA, k=k, leaf_rows=leaf_rows
            )
            hits = hits.unionByName(top_k.drop("place"))
            top_k = workspace.store(
                top_n_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
            )
            shards = range(shards.stop, min(shards.stop * _WAVE_GROWTH, n_shards))
        return materialize_result(
            top_k.selectExpr(
                "query_id", "CAST(place AS int) AS rank", "vec_id", "score"
            )
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed_df.filter(
        F.isnotnull("vec_id") & F.forall("vector", lambda x: x.isNotNull())
    )


def _partition_vectors(df: DataFrame, rows_per_part: int) -> tuple[DataFrame, int, int]:
    """Return ``df`` with a shard or block id as ``part``, the part count and the max dimension."""
    n_rows, max_dim = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_parts = max(1, math.ceil(n_rows / rows_per_part))
    part_id = F.pmod(F.xxhash64("vec_id"), F.lit(n_parts))
    return df.withColumn("part", part_id), n_parts, max_dim or 1


def tile_span(n_shards: int, n_blocks: int, max_span: int, n_cores: int) -> int:
    """Return the largest span (shards and blocks per tile) that gives every core a tile, or 1."""
    spans = range(2, min(max_span, max(n_shards, n_blocks)) + 1)
    valid_spans = (
        s for s in spans if math.ceil(n_shards / s) * math.ceil(n_blocks / s) >= n_cores
    )
    return max(valid_spans, default=1)


def _build_tiles(
    queries: DataFrame, vectors: DataFrame, shards: range, n_blocks: int, max_span: int
) -> DataFrame:
    """Replicate rows over a tile grid to co-locate every query block with each given shard."""
    n_cores = min(
        get_shuffle_partitions(vectors),
        vectors.sparkSession.sparkContext.defaultParallelism,
    )
    span = tile_span(len(shards), n_blocks, max_span, n_cores)
    n_grid_cols = math.ceil(len(shards) / span)
    n_grid_rows = math.ceil(n_blocks / span)

    def explode_range(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1).cast("long")))

    query_df = queries.withColumns(
        {"asks": F.lit(True), "down": F.col("part") % n_grid_rows}
    )
    shard_df = vectors.filter(F.col("part").between(shards[0], shards[-1]))
    shard_df = shard_df.withColumns(
        {"asks": F.lit(False), "across": F.col("part") % n_grid_cols}
    )
    query_df = query_df.withColumn("across", explode_range(n_grid_cols))
    shard_df = shard_df.withColumn("down", explode_range(n_grid_rows))
    n_partitions = min(get_shuffle_partitions(vectors), n_grid_cols * n_grid_rows)
    return (
        union_by_name([query_df, shard_df])
        .withColumn("tile", F.col("across") * n_grid_rows + F.col("down"))
        .drop("across", "down")
        .repartitionById(n_partitions, (F.col("tile") % n_partitions).cast("int"))
        .sortWithinPartitions("tile")
    )


def _search_tiles(batches: Batches, k: int, leaf_rows: int) -> Iterator[Columns]:
    """Search each tile's trees for each query block, carrying score thresholds between trees."""
    for tile in rebatch_by_key(batches, "tile"):
        is_query, parts = (
            tile["asks"].to_numpy(zero_copy_only=False),
            tile["part"].to_numpy(),
        )
        row_ids, matrix = tile["vec_id"].to_numpy(), _to_padded_matrix(tile["vector"])
        kth_scores = tile["score"].fill_null(NO_SCORE).to_numpy()
        kth_ids = tile["rival"].fill_null(0).to_numpy()
        trees = [
            KDTree(row_ids[rows], matrix[rows], leaf_rows)
            for rows in _group_indices_by_part(parts, ~is_query)
        ]
        for block in _group_indices_by_part(parts, is_query):
            kth_score = kth_scores[block, None]
            kth_id = kth_ids[block, None]
            scores = np.repeat(kth_score, k, axis=1)
            ids = np.repeat(kth_id, k, axis=1)
            for tree in trees:
                tree.improve(row_ids[block], matrix[block], scores, ids)
            is_new = (scores > NO_SCORE) & ((scores > kth_score) | (ids < kth_id))
            query_ids = np.repeat(row_ids[block], is_new.sum(axis=1))
            yield {
                "query_id": query_ids,
                "vec_id": ids[is_new],
                "score": scores[is_new],
            }


def _group_indices_by_part(parts: np.ndarray, mask: np.ndarray) -> Iterator[np.ndarray]:
    return (np.flatnonzero(mask & (parts == part)) for part in np.unique(parts[mask]))


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten()
    return matrix
