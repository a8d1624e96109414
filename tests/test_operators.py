"""Tests for generic operators against Python reference results, on skewed data with one hot key."""

import random
import statistics
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterlake.operators.components import connected_components
from rosterlake.operators.linear import ConvergenceError, solve_symmetric
from rosterlake.operators.neighbors import find_nearest_neighbors
from rosterlake.operators.ordering import OrderedGroups, with_dense_ids
from rosterlake.operators.ranking import compute_group_medians, with_rank_desc
from tests.support import (
    assert_same_rows,
    create_df,
    sort_rows,
    collect_sorted_rows,
    override_spark_conf,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def generate_skewed_rows(n_rows):
    rng = random.Random(n_rows)
    groups = [rng.choice([7, 7, 7, None, rng.randrange(20)]) for _ in range(n_rows)]
    return [
        (group, turn, rng.choice([None, *range(-3, 9)]))
        for turn, group in enumerate(groups)
    ]


def create_ordered_groups(spark, rows):
    df = create_df(spark, rows, "player bigint, turn bigint, score bigint")
    return OrderedGroups.of(df, ["player"], ["turn"])


def test_dense_ids_are_consecutive_across_partitions(spark):
    keys = random.Random(0).sample(range(-(1 << 61), 1 << 61), 500)
    numbered_df = with_dense_ids(
        create_df(spark, zip(keys), "key bigint"), ["key"], after=1 << 40
    )
    assert collect_sorted_rows(numbered_df) == list(
        enumerate(sorted(keys), start=(1 << 40) + 1)
    )


@pytest.mark.parametrize(("n_rows", "n_slices"), [(400, 1), (400, 5), (40, 25)])
def test_history_and_running_sums_span_partition_boundaries(spark, n_rows, n_slices):
    rows = generate_skewed_rows(n_rows)
    expected, scores_by_player = [], defaultdict(list)
    for player, turn, score in rows:
        previous_scores = (scores_by_player[player][::-1] + [None] * 4)[:4]
        scores_by_player[player].append(score)
        running_sum = sum(filter(None, scores_by_player[player]))
        total = sum(row[2] or 0 for row in rows if row[0] == player)
        expected.append(
            (
                player,
                turn,
                score,
                len(scores_by_player[player]),
                previous_scores,
                running_sum,
                total,
            )
        )

    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": str(n_slices)}):
        groups = create_ordered_groups(spark, rows).with_history("score", 4)
        actual_df = groups.with_running_sums(
            points=F.coalesce("score", F.lit(0))
        ).rows()
        assert collect_sorted_rows(actual_df) == sort_rows(expected)


@pytest.mark.parametrize("n_slices", [1, 4, 40])
def test_ties_share_rank_across_partitions(spark, n_slices):
    rows = generate_skewed_rows(300)

    def compute_rank(player, score):
        return 1 + sum(
            row[0] == player and row[2] is not None and row[2] > score for row in rows
        )

    expected = [
        (*row, None if row[2] is None else compute_rank(row[0], row[2])) for row in rows
    ]
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": str(n_slices)}):
        df = create_df(spark, rows, "player bigint, turn bigint, score double")
        ranked_df = with_rank_desc(df, ["player"], "score", "turn", "rank")
        assert collect_sorted_rows(ranked_df) == sort_rows(expected)


def test_hot_key_is_distributed_across_partitions(spark):
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "10"}):
        history_df = (
            create_ordered_groups(spark, generate_skewed_rows(5000))
            .with_history("score", 1)
            .rows()
        )
        partition_counts_df = history_df.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.col("position") > 0)
        )
        assert max(n for _, n in collect_sorted_rows(partition_counts_df)) < 800


@pytest.mark.parametrize("most_sorted", [0, 10, 1000])
def test_sort_based_and_count_based_medians_match(spark, most_sorted):
    rows = [row for row in generate_skewed_rows(300) if row[2] is not None]
    values_by_player = defaultdict(list)
    for player, *values in rows:
        values_by_player[player].append(values)
    expected = [
        (player, len(values), *map(statistics.median, zip(*values)))
        for player, values in values_by_player.items()
    ]
    df = create_df(spark, rows, "player bigint, turn bigint, score bigint")
    actual_df = compute_group_medians(df, ["player"], ["turn", "score"], most_sorted)
    assert collect_sorted_rows(actual_df) == sort_rows(expected)


def test_connected_components_on_long_chain_star_and_separate_groups(spark):
    chain = random.Random(0).sample(range(1000, 9000), 200)
    edges = [("x", a, b) for a, b in pairwise(chain)] + [
        ("x", 0, leaf) for leaf in range(1, 60)
    ]
    edges += [("y", 0, chain[0]), ("y", 0, chain[0]), ("y", 5, 5)]
    labels_df = connected_components(
        create_df(spark, edges, "area string, a bigint, b bigint"), "area"
    )
    nodes_by_component = defaultdict(set)
    for area, node, component in collect_sorted_rows(labels_df):
        nodes_by_component[area, component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {5},
        {0, chain[0]},
        set(range(60)),
        set(chain),
    ]


def solve(spark, matrix, targets, **options):
    entries = [(i, j, w) for (i, j), w in np.ndenumerate(matrix) if i != j and w]
    off_diagonal_df = create_df(
        spark, entries, "receiver bigint, unknown bigint, weight double"
    )
    equations_df = create_df(
        spark,
        zip(range(len(targets)), matrix.diagonal(), targets),
        "unknown bigint, diagonal double, target double",
    )

    def multiply_off_diagonal(vector_df):
        joined_df = off_diagonal_df.join(vector_df, "unknown")
        return joined_df.selectExpr("receiver AS unknown", "weight * value AS product")

    return [
        value
        for _, value in collect_sorted_rows(
            solve_symmetric(equations_df, multiply_off_diagonal, 1e-6, **options)
        )
    ]


@pytest.fixture
def lopsided_system():
    weights = np.triu(np.random.default_rng(0).integers(0, 3, (8, 8)), 1).astype(float)
    weights[0, 1] = 1e6
    weights += weights.T
    return np.diag(1 + weights.sum(axis=0)) - weights, np.arange(8.0) - 3


def test_solver_converges_quickly_on_ill_conditioned_system(spark, lopsided_system):
    actual = solve(spark, *lopsided_system, max_iterations=15)
    assert actual == pytest.approx(np.linalg.solve(*lopsided_system), abs=1e-6)


def test_solver_raises_when_not_converged(spark, lopsided_system):
    with pytest.raises(ConvergenceError):
        solve(spark, *lopsided_system, max_iterations=2)


def generate_edge_case_groups():
    rng = np.random.default_rng(0)
    gaussian_points = rng.normal(size=(150, 3))
    grid_points = rng.integers(0, 3, (80, 3))
    return {
        "mixed": np.vstack(
            [
                gaussian_points,
                grid_points,
                np.ones((100, 3)),
                [[500, 0, 0], [0, -90, 7]],
            ]
        ),
        "few": rng.normal(size=(3, 3)),
        "alone": np.zeros((1, 3)),
        # Each split separates only the largest point, producing a deep tree of cells.
        "ever_sparser": np.outer(100.0 ** np.arange(36), [1, 0, 0]),
    }


def test_nearest_neighbors_are_exact_with_duplicates_ties_and_outliers(spark):
    groups = generate_edge_case_groups()
    points, expected = [], []
    for group, vectors in groups.items():
        for i, vector in enumerate(vectors):
            points.append((group, i, vector.tolist()))
            distances = np.linalg.norm(vectors - vector, axis=1)
            neighbors = sorted(
                (distance, j) for j, distance in enumerate(distances) if j != i
            )
            expected += [
                (group, i, k, j, d) for k, (d, j) in enumerate(neighbors[:4], start=1)
            ]

    df = create_df(spark, points, "group string, id bigint, vector array<double>")
    assert_same_rows(
        collect_sorted_rows(find_nearest_neighbors(df, 3, k=4, cell_size=20)), expected
    )
