"""Check ratings and profiles of the dirty league against single-machine reference results."""

from collections import defaultdict

import numpy as np
import pytest

from rosterlake.models import queries
from rosterlake.models.elo import elo_history, with_match_components
from rosterlake.models.profiles import find_similar_players, cluster_player_styles
from rosterlake.sources.league import read_league
from rosterlake.star.fact import fact_rows
from rosterlake.star.hierarchy import get_contests
from rosterlake.star.schemas import COUNTERS
from tests.support import query_rows, assert_same_rows, create_df, collect_sorted_rows

COUNTER_MEDIANS_SQL = ", ".join(f"median({counter})" for counter in COUNTERS)
COUNTERS_NOT_NULL_SQL = " AND ".join(f"{counter} IS NOT NULL" for counter in COUNTERS)


def test_log_strength_equals_wins_minus_expected_wins(spark, dirty_dir):
    strengths = queries.schedule_adjusted_strength(spark, dirty_dir)
    actual = {row[:2]: row[2:] for row in collect_sorted_rows(strengths)}
    totals = defaultdict(lambda: np.zeros(3))
    results_sql = (
        "SELECT region, team1_id, team2_id, winning_team_id FROM decided_contests"
    )
    for region, team1, team2, winner in query_rows(dirty_dir, results_sql):
        total_strength = actual[region, team1][2] + actual[region, team2][2]
        for team in (team1, team2):
            totals[region, team] += (
                1,
                team == winner,
                actual[region, team][2] / total_strength,
            )

    assert set(actual) == set(totals)
    for team, (played, wins, expected_wins) in totals.items():
        assert actual[team][:2] == (played, wins)
        assert np.log(actual[team][2]) == pytest.approx(wins - expected_wins, abs=1e-3)


def test_adjusted_scores_match_dense_ridge_regression(spark, dirty_dir):
    rows = query_rows(
        dirty_dir,
        """SELECT fk_player, fk_opponent, fantasy_score FROM fact
           WHERE fk_opponent IS NOT NULL AND fantasy_score IS NOT NULL""",
    )
    players, opponents, scores = map(np.array, zip(*rows))
    design = (
        np.hstack([ids[:, None] == np.unique(ids) for ids in (players, opponents)])
        * 1.0
    )
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]),
        design.T @ (scores - scores.mean()),
    )
    expected = list(
        zip(np.unique(players), design.sum(axis=0), scores.mean() + effects)
    )
    assert_same_rows(
        collect_sorted_rows(queries.opponent_adjusted_score(spark, dirty_dir)),
        expected,
        5e-4,
    )


@pytest.mark.parametrize("matches_per_leg", [1000, 9])
def test_elo_is_independent_of_batch_size(spark, dirty_dir, matches_per_leg):
    results = query_rows(
        dirty_dir,
        """SELECT start_date, id, tournament_id, winning_team_id,
                  if(winning_team_id = team1_id, team2_id, team1_id)
           FROM decided_contests WHERE start_date IS NOT NULL""",
    )
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for _, match, tournament, winner, loser in sorted(results):
        winner_elo = ratings[tournament, winner]
        loser_elo = ratings[tournament, loser]
        gain = 32 / (1 + 10 ** ((winner_elo - loser_elo) / 400))
        ratings[tournament, winner], ratings[tournament, loser] = (
            winner_elo + gain,
            loser_elo - gain,
        )
        expected.append(
            (match, winner, tournament, True, winner_elo, winner_elo + gain)
        )
        expected.append((match, loser, tournament, False, loser_elo, loser_elo - gain))

    history = elo_history(
        get_contests(read_league(spark, dirty_dir)), matches_per_leg=matches_per_leg
    )
    assert_same_rows(collect_sorted_rows(history), expected)


def test_large_tournament_is_split_into_connected_components(spark):
    results = [(1, 1, 2), (1, 3, 2), (1, 4, 5), (2, 1, 2), (2, 4, 5)]
    df = create_df(spark, results, "tournament_id bigint, winner bigint, loser bigint")
    components = [
        row[-1]
        for row in collect_sorted_rows(with_match_components(df, most_unsplit=2))
    ]
    assert components[0] == components[1] != components[2]
    assert components[3] == components[4]


def test_similar_players_are_exact_nearest_neighbors(spark, dirty_dir):
    by_role = defaultdict(dict)
    for role, player, *medians in query_rows(
        dirty_dir,
        f"""SELECT role, fk_player, {COUNTER_MEDIANS_SQL} FROM fact
            WHERE role IS NOT NULL AND {COUNTERS_NOT_NULL_SQL} GROUP BY ALL HAVING count(*) >= 10""",
    ):
        by_role[role][player] = medians
    expected = []
    for role, profiles in by_role.items():
        vectors = np.array(list(profiles.values()))
        vectors /= np.where(vectors.std(axis=0) > 0, vectors.std(axis=0), np.inf)
        for player, vector in zip(profiles, vectors):
            by_distance = sorted(
                zip(np.linalg.norm(vectors - vector, axis=1), profiles)
            )
            neighbors = [
                (other, distance) for distance, other in by_distance if other != player
            ]
            expected += [
                (role, player, k, *neighbor)
                for k, neighbor in enumerate(neighbors[:5], start=1)
            ]

    assert expected
    assert_same_rows(
        collect_sorted_rows(queries.similar_players(spark, dirty_dir)), expected
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_six_style_clusters_explain_most_variance(spark, data_root, scale):
    data_dir = str(data_root / scale)
    profiles = sorted(
        query_rows(
            data_dir,
            f"""SELECT fk_player, count(*), {COUNTER_MEDIANS_SQL} FROM fact
                WHERE {COUNTERS_NOT_NULL_SQL} GROUP BY ALL HAVING count(*) >= 10""",
        )
    )
    actual = collect_sorted_rows(queries.player_style_clusters(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in profiles]

    vectors = np.array([row[2:] for row in profiles])
    vectors = (vectors - vectors.mean(axis=0)) / vectors.std(axis=0)
    styles = np.array([row[2] for row in actual])
    clusters = [vectors[styles == style] for style in range(6)]
    assert set(styles) == set(range(6))
    assert (
        sum(len(c) * c.var(axis=0).sum() for c in clusters) <= 0.3 * (vectors**2).sum()
    )


def test_single_player_has_style_but_no_neighbors(sample):
    single_player_df = fact_rows(sample).filter("fk_player = 1")
    assert collect_sorted_rows(cluster_player_styles(single_player_df, min_maps=1)) == [
        (1, 6, 0)
    ]
    assert collect_sorted_rows(find_similar_players(single_player_df, min_maps=1)) == []
