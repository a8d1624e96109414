"""Tests that predictions are accurate on holdout data, free of data leakage, and always defined."""

import math
from datetime import date, datetime
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from rosterlake.catalog import get_package_queries
from rosterlake.config import ROLES
from rosterlake.functions.weeks import utc_start_of_day
from rosterlake.models import forecasts, queries, roles
from rosterlake.sources.league import read_league
from rosterlake.star.fact import fact_rows
from rosterlake.star.hierarchy import get_contests
from tests.support import query_rows, assert_same_rows, collect_sorted_rows

CUTOFF = "TIMESTAMP '2025-10-01'"
FUTURE_START = datetime(2025, 10, 4, 6)

HOLDOUT_WEEKS_SQL = f"""
    SELECT fk_player, stage_id, week_number, avg(fantasy_score), min(match_start) AS moment
    FROM fact WHERE week_number IS NOT NULL AND fantasy_score IS NOT NULL
    GROUP BY ALL HAVING moment >= {CUTOFF}"""

PRICES_WITH_HISTORY_SQL = """
    SELECT * FROM holding_prices p WHERE price > 0 AND EXISTS (
        FROM fact f
        WHERE f.fk_player = p.fk_player AND fantasy_score IS NOT NULL AND match_start < published_at
    )"""
HOLDOUT_PRICES_SQL = f"{PRICES_WITH_HISTORY_SQL} AND published_at >= {CUTOFF}"


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def dirty(spark, dirty_dir):
    return read_league(spark, dirty_dir)


def is_future(column):
    return F.col(column) >= utc_start_of_day(FUTURE_START.date()) + F.expr(
        f"INTERVAL {FUTURE_START.hour} HOURS"
    )


def perturb_future_scores(fact_df):
    perturbed_score = F.when(is_future("match_start"), F.col("fantasy_score") * -3 + 1)
    return fact_df.withColumn(
        "fantasy_score", perturbed_score.otherwise(F.col("fantasy_score"))
    )


def assert_beats_constant_baseline(rows, baseline):
    mae = fmean(abs(predicted - actual) for *_, actual, predicted in rows)
    assert mae <= 0.9 * fmean(abs(baseline - actual) for *_, actual, _ in rows)


def assert_no_future_leakage(predictions, perturbed_predictions, timestamps_by_key):
    past_keys = {
        key for key, timestamp in timestamps_by_key.items() if timestamp <= FUTURE_START
    }
    key_length = len(next(iter(past_keys)))

    def get_past_predictions(rows):
        return [
            (*row[:key_length], row[-1])
            for row in rows
            if row[:key_length] in past_keys
        ]

    assert_same_rows(
        get_past_predictions(predictions),
        get_past_predictions(perturbed_predictions),
        1e-6,
    )
    assert [row[-1] for row in predictions] != pytest.approx(
        [row[-1] for row in perturbed_predictions]
    )


def test_score_forecasts_beat_training_mean_baseline(spark, folder):
    training_filter = f"week_number IS NOT NULL AND match_start < {CUTOFF}"
    [(mean_score,)] = query_rows(
        folder, f"SELECT avg(fantasy_score) FROM fact WHERE {training_filter}"
    )
    assert_beats_constant_baseline(
        collect_sorted_rows(queries.player_score_forecast(spark, folder)), mean_score
    )


def test_fair_prices_beat_training_mean_baseline(spark, folder):
    training_sql = f"{PRICES_WITH_HISTORY_SQL} AND published_at < {CUTOFF}"
    [(mean_price,)] = query_rows(folder, f"SELECT avg(price) FROM ({training_sql})")
    assert_beats_constant_baseline(
        collect_sorted_rows(queries.fair_price_model(spark, folder)), mean_price
    )


def test_winner_forecasts_beat_chance_on_brier_score(spark, data_root):
    predictions = collect_sorted_rows(
        queries.match_winner_forecast(spark, str(data_root / "sf0.1"))
    )
    assert (
        fmean(
            (probability - won) ** 2
            for *_, won, probability in predictions
            if won is not None
        )
        <= 0.24
    )


def test_role_imputation_meets_accuracy_threshold(spark, folder):
    predictions = collect_sorted_rows(queries.role_imputation(spark, folder))
    assert (
        fmean(role == predicted for _, role, predicted in predictions if role in ROLES)
        >= 0.93
    )


def test_score_forecasts_cover_holdout_weeks_without_leakage(dirty, dirty_dir):
    fact_df = fact_rows(dirty)
    expected = query_rows(dirty_dir, HOLDOUT_WEEKS_SQL)
    predictions = collect_sorted_rows(forecasts.forecast_scores(fact_df))
    assert_same_rows([row[:4] for row in predictions], [row[:4] for row in expected])
    assert all(math.isfinite(row[4]) for row in predictions)
    perturbed_predictions = collect_sorted_rows(
        forecasts.forecast_scores(perturb_future_scores(fact_df))
    )
    assert_no_future_leakage(
        predictions, perturbed_predictions, {row[:3]: row[4] for row in expected}
    )


def test_fair_price_estimates_cover_holdout_prices_without_leakage(dirty, dirty_dir):
    fact_df = fact_rows(dirty)
    expected = query_rows(dirty_dir, HOLDOUT_PRICES_SQL)
    predictions = collect_sorted_rows(
        forecasts.estimate_fair_prices(fact_df, dirty["player_price"])
    )
    assert_same_rows([row[:4] for row in predictions], [row[:4] for row in expected])
    assert all(0 < row[4] < math.inf for row in predictions)
    perturbed_predictions = collect_sorted_rows(
        forecasts.estimate_fair_prices(
            perturb_future_scores(fact_df), dirty["player_price"]
        )
    )
    assert_no_future_leakage(
        predictions, perturbed_predictions, {row[:3]: row[4] for row in expected}
    )


def test_winner_forecasts_cover_holdout_matches_without_leakage(dirty, dirty_dir):
    expected = query_rows(
        dirty_dir,
        f"""SELECT id, team1_id, team2_id,
                   CASE winning_team_id WHEN team1_id THEN true WHEN team2_id THEN false END,
                   start_date
            FROM contests WHERE start_date >= {CUTOFF}""",
    )
    predictions = collect_sorted_rows(forecasts.forecast_winners(get_contests(dirty)))
    assert_same_rows([row[:4] for row in predictions], [row[:4] for row in expected])
    assert all(0 < row[4] < 1 for row in predictions)
    perturbed_outcome = F.col("team1_won") != is_future("scheduled_start")
    perturbed_predictions = collect_sorted_rows(
        forecasts.forecast_winners(
            get_contests(dirty).withColumn("team1_won", perturbed_outcome)
        )
    )
    assert_no_future_leakage(
        predictions, perturbed_predictions, {row[:1]: row[4] for row in expected}
    )


def test_imputes_role_for_all_non_training_rows_with_complete_stats(dirty, dirty_dir):
    expected = query_rows(
        dirty_dir,
        f"""SELECT id, role FROM player_map_stats
            WHERE COLUMNS('eliminations|assists|deaths|damage|healing') IS NOT NULL
              AND (role IN {ROLES} AND match_start_date < {CUTOFF}) IS NOT TRUE""",
    )
    predictions = collect_sorted_rows(roles.impute_roles(dirty["player_map_stats"]))
    assert_same_rows([row[:2] for row in predictions], expected)
    assert {row[2] for row in predictions} <= set(ROLES)


def test_predictions_are_defined_without_training_data(sample):
    early_cutoff = date(2000, 1, 1)
    scores_df = forecasts.forecast_scores(fact_rows(sample), early_cutoff)
    probabilities_df = forecasts.forecast_winners(get_contests(sample), early_cutoff)
    imputed_roles_df = roles.impute_roles(sample["player_map_stats"], early_cutoff)
    assert set(collect_sorted_rows(scores_df, "predicted_avg")) == {(0.0,)}
    assert set(collect_sorted_rows(probabilities_df, "team1_probability")) == {(0.5,)}
    assert {
        role for (role,) in collect_sorted_rows(imputed_roles_df, "predicted_role")
    } <= set(ROLES)


def test_predictions_are_finite_with_constant_training_features(sample):
    cutoff_after_first_day = date(2026, 3, 2)
    scores = collect_sorted_rows(
        forecasts.forecast_scores(fact_rows(sample), cutoff_after_first_day)
    )
    assert scores
    assert all(math.isfinite(row[-1]) for row in scores)


@pytest.mark.parametrize("query", get_package_queries("models"))
def test_models_return_no_rows_for_empty_league(spark, empty_dir, query):
    assert (
        collect_sorted_rows(get_package_queries("models")[query](spark, empty_dir))
        == []
    )
