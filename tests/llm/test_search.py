import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterlake.llm.kdtree import NO_SCORE, KDTree
from rosterlake.llm.queries import nearest_embeddings
from rosterlake.llm.search import quantize, tile_span, top_inner_products
from tests.llm.corpora import run_sql_specification, with_extra_columns
from tests.support import assert_same_table, create_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_search(queries, rows, k):
    for query_id, query in sorted(queries):
        candidates = [
            (-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(candidates)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


def test_nearest_embeddings_match_sql_specification(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    expected = run_sql_specification(data_dir, "embeddings", "nearest_embeddings")
    assert expected.num_rows
    assert_same_table(nearest_embeddings(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize(
    ("dimensions", "reach", "k"), [(3, 2, 25), (16, 40, 4), (2, 2**30, 3)]
)
def test_multi_round_sharded_search_with_ties_matches_brute_force(
    spark, like_a_cluster, dimensions, reach, k
):
    rng = random.Random(1)
    vectors = [
        [rng.randint(-reach, reach) for _ in range(dimensions)] for _ in range(400)
    ]
    rows = list(
        zip(rng.sample(range(-(2**61), 2**61), 600), vectors + vectors[:1] * 200)
    )
    input_dfs = create_df(spark, rows[::20], VECTORS_SCHEMA), create_df(
        spark, rows, VECTORS_SCHEMA
    )
    result_df = top_inner_products(
        *input_dfs, k, shard_rows=20, block_rows=12, leaf_rows=3
    )
    assert collect_sorted_rows(result_df) == list(
        brute_force_search(rows[::20], rows, k)
    )


def test_single_shard_tiles_match_brute_force(spark, like_a_cluster):
    rng = random.Random(2)
    rows = [(vec_id, [rng.randint(-3, 3) for _ in range(4)]) for vec_id in range(200)]
    input_dfs = create_df(spark, rows[::10], VECTORS_SCHEMA), create_df(
        spark, rows, VECTORS_SCHEMA
    )
    result_df = top_inner_products(
        *input_dfs, 5, shard_rows=20, block_rows=6, tile_values=1
    )
    assert collect_sorted_rows(result_df) == list(
        brute_force_search(rows[::10], rows, 5)
    )


def test_tile_span_is_bounded_by_memory_and_parallelism():
    assert tile_span(n_shards=3, n_blocks=2, max_span=10, n_cores=8) == 1
    assert tile_span(n_shards=16, n_blocks=4, max_span=10, n_cores=8) == 3
    assert tile_span(n_shards=30_000, n_blocks=3000, max_span=10, n_cores=4000) == 10


def test_bounding_box_pruning_improves_with_known_kth_score():
    rng = np.random.default_rng(1)
    tree = KDTree(np.arange(4096), rng.integers(-1000, 1000, (4096, 3)), leaf_rows=16)
    queries = rng.integers(-1000, 1000, (50, 3))

    def count_leaves_scanned(score_threshold):
        top_k = np.full((50, 5), score_threshold), np.zeros((50, 5), np.int64)
        return tree.improve(np.full(50, -1), queries, *top_k)

    assert (
        count_leaves_scanned(1_500_000)
        < count_leaves_scanned(NO_SCORE)
        < 0.05 * 50 * 256
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [2, 1]), (2, [3]), (2, [3]), (3, []), (4, [-1, 0, 9])]
    df = create_df(
        spark, [*valid_rows, (5, None), (6, [1, None]), (None, [9, 9])], VECTORS_SCHEMA
    )
    df = with_extra_columns(df, "score", "shard", "tile", "rank")
    expected = brute_force_search(dict(valid_rows).items(), valid_rows, 20)
    assert collect_sorted_rows(top_inner_products(df, df, 20)) == list(expected)
    assert collect_sorted_rows(top_inner_products(df, df.limit(0), 20)) == []
    assert collect_sorted_rows(top_inner_products(df.limit(0), df, 20)) == []


def test_scores_saturate_on_long_overflow(spark):
    df = create_df(
        spark, [(1, [2**62, 2**62]), (2, [4, 4]), (3, [-4, -4])], VECTORS_SCHEMA
    )
    result_df = top_inner_products(df.filter("vec_id = 1"), df, 2)
    assert collect_sorted_rows(result_df) == [
        (1, 1, 2, 2**63 - 1),
        (1, 2, 3, 1 - 2**63),
    ]


def test_only_finite_vectors_are_quantized(spark):
    vectors = [[0.5, -0.001, 0.0], [1.0, None], [math.nan], [-math.inf], None]
    result_df = create_df(spark, zip(vectors), "v array<float>").select(
        quantize(F.col("v"), 64)
    )
    assert [row[0] for row in result_df.collect()] == [
        [32, -1, 0],
        None,
        None,
        None,
        None,
    ]
