from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rosterlake.config import ScoringRules, parse_regions
from rosterlake.functions.scoring import compute_fantasy_score
from rosterlake.functions.weeks import to_utc_ntz, week_number
from rosterlake.operators.frames import create_literal_df


def timestamp_ntz_literal(timestamp):
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def evaluate_score(spark, counters, rules=ScoringRules()):
    schema = (
        "eliminations bigint, deaths bigint, damage_dealt bigint, healing_done bigint"
    )
    return (
        create_literal_df(spark, [counters], schema)
        .select(compute_fantasy_score(rules))
        .first()[0]
    )


@pytest.mark.parametrize(
    ("hours", "week"),
    [(0, 1), (167.5, 1), (168, 2), (-12, 1), (-24, 0), (-180, 0), (-192, -1)],
)
def test_week_number_counts_whole_days_across_dst_transition(
    spark, like_a_cluster, hours, week
):
    stage_start = datetime(2026, 3, 1, 3)
    match_start = stage_start + timedelta(hours=hours)
    week_expr = week_number(
        timestamp_ntz_literal(match_start), timestamp_ntz_literal(stage_start)
    )
    assert spark.range(1).select(week_expr).first()[0] == week


def test_to_utc_ntz_preserves_utc_time_in_ambiguous_dst_hour(spark, like_a_cluster):
    instant = F.expr("TIMESTAMP '2025-11-02 06:30:00.000123Z'")
    actual = spark.range(1).select(to_utc_ntz(instant)).first()[0]
    assert actual == datetime(2025, 11, 2, 6, 30, 0, 123)


@pytest.mark.parametrize(
    ("counters", "score"),
    [
        ((20, 4, 8200, 900), 6.5),
        ((2, 0, 999, 0), 0.0),
        ((-1, 0, -1, 0), -1.5),
        ((0, 0, 1 << 40, 0), 549755813.5),
        ((3, None, 1000, 0), None),
    ],
)
def test_fantasy_score_with_default_rules(spark, counters, score):
    assert evaluate_score(spark, counters) == score


def test_score_weights_are_configurable(spark):
    rules = ScoringRules(
        eliminations_per_point=2, points_per_death=-3, points_per_output_step=2
    )
    assert evaluate_score(spark, (5, 1, 1500, 600), rules) == 2 - 3 + 4


def test_scoring_rules_require_positive_divisor():
    with pytest.raises(ValueError, match="positive"):
        ScoringRules(eliminations_per_point=0)


def test_parse_regions_trims_whitespace_and_preserves_case():
    assert parse_regions(" korea, japan,,emea,korea") == ("korea", "japan", "emea")
    assert parse_regions(" , ") == ()
