"""Tests for analytics reports that have no single-statement SQL specification."""

import random
from collections import defaultdict
from itertools import combinations, product

import pytest

from rosterlake.analytics import queries
from rosterlake.analytics.estimates import QUANTILES
from rosterlake.analytics.lineup import (
    BUDGET,
    FORMATION,
    find_best_lineups,
    get_lineup_candidates,
)
from rosterlake.sources.league import read_league
from rosterlake.sqlspec import load_specification
from rosterlake.star.fact import fact_rows
from tests.support import query_rows, assert_same_rows, create_df, collect_sorted_rows

OFFER_SCHEMA = (
    "fk_player bigint, stage_id bigint, week_number bigint, points double, role string, "
    "price double"
)


def spec_subquery(query_name):
    return f"({load_specification('analytics', query_name)})"


def brute_force_best_totals(candidates):
    role_combinations = [
        combinations([candidate for candidate in candidates if candidate[4] == role], n)
        for role, n in FORMATION.items()
    ]
    totals = [lineup_totals(sum(picks, ())) for picks in product(*role_combinations)]
    affordable = [(points, price) for points, price in totals if price <= BUDGET]
    return max(affordable, key=lambda total: (total[0], -total[1]), default=None)


def lineup_totals(lineup):
    return round(sum(row[3] for row in lineup), 6), round(
        sum(row[5] for row in lineup), 6
    )


def test_best_lineups_match_brute_force(spark):
    rng = random.Random(0)
    candidates_by_week = defaultdict(dict)
    for week in range(60):
        step = rng.choice([0.01, 0.5, 5.0])
        for player in range(1 << 60, (1 << 60) + rng.randint(4, 30)):
            price = step * round(rng.uniform(4, 18) / step)
            points = rng.choice([price, rng.randint(-20, 40) / 2, -1.0])
            role = rng.choice([*FORMATION, *FORMATION, "tank", None])
            candidates_by_week[week][player] = (player, 1, week, points, role, price)
    rows = [
        candidate
        for players in candidates_by_week.values()
        for candidate in players.values()
    ]
    candidates_df = create_df(spark, rows, OFFER_SCHEMA)

    actual = {
        week: best
        for _, week, *best in collect_sorted_rows(find_best_lineups(candidates_df))
    }
    expected = {
        week: brute_force_best_totals(players.values())
        for week, players in candidates_by_week.items()
    }
    assert set(actual) == {week for week, best in expected.items() if best}
    for week, (points, price, players) in actual.items():
        lineup = [candidates_by_week[week][player] for player in players]
        assert (points, price) == pytest.approx(expected[week])
        assert lineup_totals(lineup) == expected[week]
        assert players == sorted(set(players))
        assert {
            role: [candidate[4] for candidate in lineup].count(role)
            for role in FORMATION
        } == FORMATION


def test_candidates_use_role_from_latest_scored_row(spark, dirty_dir):
    league = read_league(spark, dirty_dir)
    expected = query_rows(
        dirty_dir,
        """SELECT fk_player, stage_id, week_number, sum(fantasy_score),
                  last(role ORDER BY pms_id), price
           FROM fact JOIN holding_prices USING (fk_player, stage_id, week_number)
           WHERE price > 0 AND fantasy_score IS NOT NULL GROUP BY ALL""",
    )
    assert_same_rows(
        collect_sorted_rows(
            get_lineup_candidates(fact_rows(league), league["player_price"])
        ),
        expected,
    )

    candidates_by_week = defaultdict(list)
    for candidate in expected:
        candidates_by_week[candidate[1:3]].append(candidate)
    best_totals = [
        (*week, *totals)
        for week, candidates in candidates_by_week.items()
        if (totals := brute_force_best_totals(candidates))
    ]
    assert best_totals
    assert_same_rows(
        collect_sorted_rows(
            queries.best_budget_lineup(spark, dirty_dir).drop("player_ids")
        ),
        best_totals,
    )


def test_scorecard_matches_individual_reports(spark, dirty_dir):
    scorecard_df = queries.player_scorecard(spark, dirty_dir)
    sql_by_column = {
        "maps": "count(*) FROM fact GROUP BY ALL",
        "recent_maps_avg": f"avg_score FROM {spec_subquery('recent_maps')}",
        "recent_matches_avg": f"avg_score FROM {spec_subquery('recent_matches')}",
        "recent_weeks_avg": """sum(points) / sum(n) FROM (
            SELECT fk_player, sum(fantasy_score) AS points, count(fantasy_score) AS n
            FROM fact WHERE week_number IS NOT NULL GROUP BY fk_player, stage_id, week_number
            QUALIFY 3 >= row_number() OVER (
                PARTITION BY fk_player ORDER BY (min(match_start), stage_id, week_number) DESC
            )) GROUP BY ALL""",
        "trend": f"trend FROM {spec_subquery('player_trend')}",
        "avg_in_wins": f"win_avg FROM {spec_subquery('win_loss_split')} WHERE level = 'map'",
        "avg_in_losses": f"loss_avg FROM {spec_subquery('win_loss_split')} WHERE level = 'map'",
        "avg_vs_strong": """avg(fantasy_score) FROM fact JOIN win_rates r
            ON (r.region, r.fk_team) = (fact.region, fk_opponent) AND win_rate >= 0.5
            GROUP BY ALL""",
        "best_map": """first(fk_map ORDER BY n >= 3 DESC, mean DESC, fk_map) FROM (
            SELECT fk_player, fk_map, count(fantasy_score) AS n, avg(fantasy_score) AS mean
            FROM fact JOIN game_map ON id = fk_map GROUP BY ALL HAVING n > 0) GROUP BY ALL""",
        "points_per_price": f"""sum(total_score) / sum(price) FROM {spec_subquery("value_rating")}
            WHERE price > 0 AND total_score IS NOT NULL GROUP BY ALL""",
    }
    for column, sql in sql_by_column.items():
        expected = [
            row
            for row in query_rows(dirty_dir, f"SELECT fk_player, {sql}")
            if None not in row
        ]
        assert expected
        assert_same_rows(
            collect_sorted_rows(
                scorecard_df.dropna(subset=column), "fk_player", column
            ),
            expected,
        )


def test_approx_quantiles_are_observed_scores_within_rank_tolerance(spark, data_root):
    source_dir = str(data_root / "sf0.01")
    groups = query_rows(
        source_dir,
        """SELECT region, role, mode, list(fantasy_score)
           FROM fact LEFT JOIN game_map ON id = fk_map
           WHERE fantasy_score IS NOT NULL GROUP BY ALL""",
    )
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(
            queries.approx_score_quantiles(spark, source_dir)
        )
    }
    assert len(actual) == len(groups)
    for *group_key, scores in groups:
        n_rows, *estimates = actual[tuple(group_key)]
        assert n_rows == len(scores)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            assert estimate in scores
            assert (
                sum(score < estimate for score in scores) <= (quantile + 0.005) * n_rows
            )
            assert (
                sum(score <= estimate for score in scores)
                >= (quantile - 0.005) * n_rows
            )


def test_approx_distinct_counts_are_within_tolerance_at_every_rollup_level(
    spark, data_root
):
    source_dir = str(data_root / "sf0.1")
    exact_counts = query_rows(
        source_dir,
        """SELECT pool, region, tournament_id,
                  count(*), count(DISTINCT fk_player), count(DISTINCT match_id)
           FROM (SELECT *, if(region = 'korea', 'korea', 'western') AS pool FROM fact)
           GROUP BY ROLLUP (pool, region, tournament_id)""",
    )
    actual = {
        row[1:4]: row[4:]
        for row in collect_sorted_rows(
            queries.approx_distinct_players(spark, source_dir)
        )
    }
    assert len(actual) == len(exact_counts)
    for row in exact_counts:
        assert actual[row[:3]][0] == row[3]
        assert actual[row[:3]][1:] == pytest.approx(row[4:], rel=0.03, abs=1)


def test_empty_league_returns_only_grand_total(spark, empty_dir):
    counts_df = queries.approx_distinct_players(spark, empty_dir)
    assert collect_sorted_rows(counts_df) == [("all", None, None, None, 0, 0, 0)]
    assert collect_sorted_rows(queries.approx_score_quantiles(spark, empty_dir)) == []
    assert collect_sorted_rows(queries.best_budget_lineup(spark, empty_dir)) == []
    assert collect_sorted_rows(queries.player_scorecard(spark, empty_dir)) == []
