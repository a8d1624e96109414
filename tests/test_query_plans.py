"""Physical plan checks that ensure the queries scale."""

import re

import pytest
from pyspark.sql import functions as F

from rosterlake.analytics import queries
from rosterlake.analytics.form import rolling_form
from rosterlake.catalog import get_all_queries
from rosterlake.operators import ordering
from rosterlake.sources.league import read_league
from rosterlake.star.fact import fact_rows
from rosterlake.storage import materialize
from tests.support import get_physical_plan, override_spark_conf


def test_scope_filters_are_pushed_down(sample):
    pushed = " ".join(
        line for line in get_physical_plan(fact_rows(sample)) if "PushedFilters" in line
    )
    assert "In(region, [EMEA,NA,korea])" in pushed
    assert "In(type, [bracket,regular_season])" in pushed
    assert "IsNotNull(person_id)" in pushed


def test_report_prunes_unused_stat_columns(spark, sample_dir):
    expected_schema = "struct<match_map_id:bigint,person_id:bigint,team_id:bigint>"
    assert f"ReadSchema: {expected_schema}" in get_physical_plan(
        queries.team_record(spark, sample_dir)
    )


def test_large_sources_are_not_broadcast_and_stats_are_shuffled_once(
    sample, like_a_cluster
):
    plan = "\n".join(get_physical_plan(fact_rows(sample)))
    assert "Broadcast" not in plan
    assert len(re.findall(r"\) Exchange\nInput .*pms_id", plan)) == 1


def test_hot_map_key_triggers_skew_join(spark, data_root):
    league = read_league(spark, str(data_root / "sf0.1"))
    hot_key = F.when(F.col("id") % 3 == 0, league["match_map"].first().id)
    stats = league["player_map_stats"].withColumn(
        "match_map_id", F.coalesce(hot_key, "match_map_id")
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with override_spark_conf(spark, skew_conf):
        fact = fact_rows(league.replacing(player_map_stats=stats.repartition(4)))
        totals = fact.agg(F.max("pms_id"), F.sum("damage"))
        totals.collect()
    plan = "\n".join(get_physical_plan(totals))
    assert re.search(r"Join\(skew=true\).*\nLeft keys \[1\]: \[match_map_id", plan)


@pytest.mark.parametrize(
    "query", ["recent_maps", "recent_matches", "recent_weeks", "player_trend"]
)
def test_latest_rows_are_limited_before_shuffle(
    spark, sample_dir, like_a_cluster, query
):
    plan = get_physical_plan(get_all_queries()[query](spark, sample_dir))
    assert any(re.search(r"row_number\(\), \d+, Partial", line) for line in plan)


@pytest.mark.parametrize(
    "query",
    [
        "rolling_form",
        "player_team_stints",
        "roster_pool_leaderboard",
        "player_consistency",
    ],
)
def test_windows_are_partitioned_or_ordered_by_slice(
    spark, dirty_dir, like_a_cluster, query
):
    plan = "\n".join(get_physical_plan(get_all_queries()[query](spark, dirty_dir)))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows
    assert all("_slice" in window for window in windows)
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


def test_moving_average_shuffles_rows_once(
    spark, dirty_dir, like_a_cluster, monkeypatch
):
    fact = materialize(fact_rows(read_league(spark, dirty_dir)))
    steps = []

    def spy_materialize(df):
        steps.append(df)
        return materialize(df)

    monkeypatch.setattr(ordering, "materialize", spy_materialize)
    steps.append(rolling_form(fact))
    plan = "\n".join(line for step in steps for line in get_physical_plan(step))
    assert (
        len(re.findall("Arguments: (rangepartitioning|shufflepartitionid)", plan, re.I))
        == 1
    )
