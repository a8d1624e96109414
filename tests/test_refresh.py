"""Tests for incremental refreshes of the sample league's warehouse."""

import uuid

import pytest
from pyspark.sql import functions as F

from rosterlake.config import COMPLETE_MAPS
from rosterlake.plans.build import build_warehouse
from rosterlake.plans.inspection import summarize_partitions
from rosterlake.plans.merge import merge_changes
from rosterlake.plans.reconcile import compare_tournaments, find_outdated_tournaments
from rosterlake.plans.refresh import (
    get_indexed_stats,
    ingest_changes,
    refresh_tournaments,
)
from rosterlake.plans.team_matches import (
    build_team_matches,
    refresh_team_matches,
    team_match_table,
)
from rosterlake.sinks.keyed import VersionedTable
from rosterlake.sinks.table import ParquetTable
from rosterlake.sinks.warehouse import Warehouse, WarehouseNotReadyError
from rosterlake.sources.league import read_league
from rosterlake.sqlspec import load_specification
from rosterlake.star.schemas import FACT
from tests.leagues import make_change, sample_league
from tests.support import (
    append_rows,
    assert_same_table,
    list_data_files,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    stop,
    write_league,
)

STATS = {row["id"]: row for row in sample_league()["player_map_stats"]}
MAPS = {row["id"]: row for row in sample_league()["match_map"]}

# Move the EMEA tournament's only stat row to a Korean map and mark that map complete.
CHANGES = {
    "stat_change": [make_change(1, "update", STATS[10] | {"match_map_id": 1050})],
    "match_map_change": [make_change(1, "update", MAPS[1050] | {"complete": True})],
}
EXPECTED_PARTITIONS = [("NA", 1, 1, 9, 1, 2), ("korea", 3, 3, 3, 3, 4)]
EXPECTED_WEEKS = [(1, 10, 1), (2, 10, 2), (3, 30, -1), (4, 30, 1)]


@pytest.fixture
def source_dir(tmp_path):
    return write_league(tmp_path / "sources", sample_league() | CHANGES)


@pytest.fixture
def warehouse(spark, sample, tmp_path):
    build_warehouse(spark, sample, str(tmp_path / "warehouse"), COMPLETE_MAPS)
    return Warehouse(spark, str(tmp_path / "warehouse"))


def assert_refreshed(warehouse):
    assert collect_sorted_rows(summarize_partitions(warehouse)) == EXPECTED_PARTITIONS
    assert (
        collect_sorted_rows(warehouse.read("dim_time"), "id", "stage_id", "week_number")
        == EXPECTED_WEEKS
    )


def test_ingest_rewrites_only_affected_tournaments_and_is_idempotent(
    spark, warehouse, source_dir
):
    unaffected_files = list_data_files(f"{warehouse.folder}/{FACT}/region=NA")
    for _ in range(2):
        assert collect_sorted_rows(
            ingest_changes(warehouse, read_league(spark, source_dir))
        ) == [(2,), (3,)]
        assert_refreshed(warehouse)
    assert list_data_files(f"{warehouse.folder}/{FACT}/region=NA") == unaffected_files
    assert not list_data_files(f"{warehouse.folder}/{FACT}/region=EMEA")


def test_later_ingest_prunes_partitions_and_preserves_earlier_changes(
    spark, warehouse, source_dir
):
    ingest_changes(warehouse, read_league(spark, source_dir))
    renamed_phase = sample_league()["tournament_phase"][4] | {"name": "Spring"}
    append_rows(
        source_dir, "tournament_phase_change", [make_change(1, "update", renamed_phase)]
    )
    snapshot = read_league(spark, source_dir)
    unreadable_stats = snapshot["player_map_stats"].filter(
        F.raise_error("scanned").cast("boolean")
    )
    snapshot = snapshot.replacing(player_map_stats=unreadable_stats)

    ingest_changes(warehouse, snapshot, ["tournament_phase"])
    assert_refreshed(warehouse)
    assert collect_sorted_rows(
        warehouse.read("dim_time").filter("id = 4"), "stage_name"
    ) == [("Spring",)]
    korea_stats = get_indexed_stats(warehouse, snapshot).on_maps(
        spark.range(1050, 1051)
    )
    assert collect_sorted_rows(korea_stats, "id") == [(11,), (12,)]
    (filters,) = {
        line
        for line in get_physical_plan(korea_stats)
        if line.startswith("PartitionFilters")
    }
    assert ">= 3" in filters and "<= 3" in filters and "dynamicpruning" in filters


def test_checksums_detect_stage_name_or_type_change(sample, warehouse):
    for column, value in [("name", "Spring"), ("type", "bracket")]:
        phases = (
            sample["tournament_phase"]
            .filter("id != 12")
            .withColumn(column, F.lit(value))
        )
        corrected = sample.replacing(tournament_phase=phases)
        assert collect_sorted_rows(find_outdated_tournaments(warehouse, corrected)) == [
            (1,)
        ]


def test_interrupted_ingest_completes_on_retry(
    spark, warehouse, source_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ParquetTable, "overwrite_where", stop)
        ingest_changes(warehouse, read_league(spark, source_dir))
    with pytest.raises(WarehouseNotReadyError, match="still refreshing"):
        warehouse.read(FACT)

    ingest_changes(warehouse, read_league(spark, source_dir))
    assert_refreshed(warehouse)


def test_region_corrections_update_partitions_and_weeks(sample, warehouse):
    corrections = {"NA": "EMEA", "EMEA": "asia", "japan": "korea"}
    corrected = sample.replacing(tournament=sample["tournament"].replace(corrections))
    assert collect_sorted_rows(compare_tournaments(warehouse, corrected)) == [
        (1, 9, 9, "stale"),
        (2, 1, 0, "obsolete"),
        (4, 0, 1, "missing"),
    ]
    refresh_tournaments(
        warehouse, corrected, find_outdated_tournaments(warehouse, corrected)
    )
    assert collect_sorted_rows(find_outdated_tournaments(warehouse, corrected)) == []
    assert collect_sorted_rows(summarize_partitions(warehouse)) == [
        ("EMEA", 1, 2, 9, 1, 2),
        ("korea", 4, 3, 1, 3, 3),
    ]
    weeks = collect_sorted_rows(
        warehouse.read("dim_time"), "id", "stage_id", "fk_region"
    )
    assert weeks == [(1, 10, 2), (2, 10, 2), (3, 41, 3)]


def test_checksums_detect_incomplete_refresh(sample, warehouse, monkeypatch):
    corrected = sample.replacing(
        tournament=sample["tournament"].replace({"NA": "korea"})
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ParquetTable, "overwrite_where", stop)
        refresh_tournaments(warehouse, corrected, [1])
    assert collect_sorted_rows(find_outdated_tournaments(warehouse, corrected)) == [
        (1,)
    ]


def test_refresh_before_build_raises(spark, sample, tmp_path):
    with pytest.raises(WarehouseNotReadyError, match="build it first"):
        refresh_tournaments(Warehouse(spark, str(tmp_path)), sample, [1])
    with pytest.raises(WarehouseNotReadyError, match="must be built"):
        refresh_team_matches(team_match_table(spark, str(tmp_path)), sample)


def test_row_moved_twice_is_removed_from_previous_match(spark, source_dir, tmp_path):
    table = team_match_table(spark, str(tmp_path))
    build_team_matches(table, read_league(spark, source_dir))

    def refresh_and_get_scores():
        refresh_team_matches(table, read_league(spark, source_dir))
        team_df = table.read().filter("fk_team = 1 AND match_id > 101")
        return collect_sorted_rows(team_df, "match_id", "fantasy_score")

    assert refresh_and_get_scores() == [(102, 1.0), (105, 0.0)]
    append_rows(
        source_dir,
        "stat_change",
        [make_change(2, "update", STATS[10] | {"match_map_id": 1020})],
    )
    assert refresh_and_get_scores() == [(102, 4.5), (105, -3.5)]


def test_merge_handles_out_of_order_and_duplicate_batches(spark, dirty_dir, tmp_path):
    league = read_league(spark, dirty_dir)
    table = VersionedTable(spark, str(tmp_path / "stats"), "player_map_stats")
    table.load(league["player_map_stats"])
    is_later_change = F.col("change_id") > 1 << 39
    for batch_filter in (is_later_change, ~is_later_change, ~is_later_change):
        merge_changes(table, league["stat_change"].filter(batch_filter))
    expected = run_sql(dirty_dir, load_specification("plans", "stat_change_merge"))
    assert_same_table(table.current().toArrow(), expected)
