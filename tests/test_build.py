"""Tests for a full refresh of the sample league against hand-computed results."""

import logging

import pytest
from pyspark.sql import functions as F

from rosterlake.config import COMPLETE_MAPS, DEFAULT_SCOPE, Scope
from rosterlake.plans.build import StarPlan, build_warehouse
from rosterlake.plans.inspection import summarize_stages
from rosterlake.plans.prices import load_prices
from rosterlake.sinks.table import ForeignTableError, ParquetTable
from rosterlake.sinks.warehouse import STAR_TABLES, Warehouse, WarehouseNotReadyError
from rosterlake.sources.league import read_league
from rosterlake.star.schemas import FACT, PRICE_FACT_SCHEMA
from rosterlake.storage import ScratchSpace
from tests.leagues import at, make_records
from tests.support import (
    append_rows,
    list_data_files,
    list_leaf_dirs,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
)

DIMENSION_KEYS = [
    "fk_player",
    "fk_team",
    "fk_opponent",
    "fk_map",
    "fk_time",
    "fk_region",
]
CONTEXT_COLUMNS = [
    "fk_team_ban",
    "fk_opponent_ban",
    "match_id",
    "map_win",
    "match_win",
    "fantasy_score",
]

SAMPLE_FACT = [
    (1, 1, 2, 1, 1, 1, 1, 2, 100, True, True, 6.5),
    (2, 2, 1, 1, 1, 1, 2, 1, 100, False, False, 2.0),
    (1, 1, 2, 2, 1, 1, None, 3, 100, None, True, -5.0),
    (3, 3, 1, 1, 1, 1, 2, 1, 100, False, False, 1.5),
    (3, None, 1, 2, 1, 1, 3, None, 100, None, None, 1.5),
    (1, 1, 2, 1, 2, 1, 2, 1, 101, False, False, 3.0),
    (2, 2, 1, 1, 1, 1, 1, 2, 101, True, True, 5.0),
    (1, 1, 2, 1, 3, 1, None, None, 102, None, None, 1.0),
    (1, 1, 2, 2, None, 2, 1, 2, 104, False, True, 3.5),
    (1, 1, 2, 1, 5, 3, 3, 1, 105, False, False, -3.5),
    (2, 2, 1, 1, 4, 3, 1, 3, 105, True, True, 5.0),
    (4, 1, 2, 1, 2, 1, 2, 1, 101, False, False, 9.0),
    (2, 2, 1, 2, 1, 1, 3, None, 100, None, False, None),
]


@pytest.fixture(scope="module")
def built(spark, sample, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    return Warehouse(spark, warehouse_dir), build_warehouse(
        spark, sample, warehouse_dir
    )


def list_fact_partitions(warehouse_dir):
    return list_leaf_dirs(f"{warehouse_dir}/{FACT}")


def test_fact_rows_and_partitions(built):
    warehouse, _ = built
    assert collect_sorted_rows(
        warehouse.read(FACT), *DIMENSION_KEYS, *CONTEXT_COLUMNS
    ) == sort_rows(SAMPLE_FACT)
    assert list_fact_partitions(warehouse.folder) == {
        "region=NA/tournament_id=1",
        "region=EMEA/tournament_id=2",
        "region=korea/tournament_id=3",
    }


def test_dimensions(built):
    warehouse, _ = built
    assert collect_sorted_rows(warehouse.read("dim_region")) == [
        (1, "NA"),
        (2, "EMEA"),
        (3, "korea"),
    ]
    assert collect_sorted_rows(warehouse.read("dim_player")) == [
        (1, "Ash"),
        (2, "Birch"),
        (3, "Cedar"),
    ]
    assert collect_sorted_rows(warehouse.read("dim_time")) == [
        (1, 1, 10, "Regular Season", "regular_season", 1, 1),
        (2, 2, 10, "Regular Season", "regular_season", 1, 1),
        (3, 2, 11, "Playoffs", "bracket", 1, 1),
        (4, -1, 30, "Regular Season", "regular_season", 3, 3),
        (5, 1, 30, "Regular Season", "regular_season", 3, 3),
    ]


def test_report_row_counts_match_written_tables(built):
    warehouse, report = built
    assert report.table_rows == {
        name: warehouse.read(name).count() for name in STAR_TABLES
    }
    assert list(report.dropped_rows.values()) == [3, 1, 1]
    assert (report.fact_partitions, report.rows_without_week, report.non_players) == (
        3,
        1,
        2,
    )


@pytest.mark.parametrize(
    ("scope", "dropped", "fact_rows", "weeks", "partitions"),
    [
        (COMPLETE_MAPS, [3, 1, 1, 3], 10, 2, 2),
        (Scope(regions=("korea", "japan")), [14, 1, 0], 3, 3, 2),
        (Scope(regions=()), [18, 0, 0], 0, 0, 0),
    ],
)
def test_scope_options_filter_rows(
    spark, sample, scope, dropped, fact_rows, weeks, partitions
):
    report = StarPlan(spark, sample, scope).report()
    assert list(report.dropped_rows.values()) == dropped
    assert (report.table_rows[FACT], report.table_rows["dim_time"]) == (
        fact_rows,
        weeks,
    )
    assert report.fact_partitions == partitions


def test_region_filter_uses_partition_pruning(built):
    warehouse, _ = built
    summary_df = summarize_stages(warehouse, "korea")
    assert collect_sorted_rows(summary_df) == [(3, 30, "Regular Season", 2, 1, 2, 1.5)]
    assert any(
        "PartitionFilters" in line and "korea" in line
        for line in get_physical_plan(summary_df)
    )


def test_load_prices_reports_outcome_for_every_feed_row(spark, built, tmp_path):
    warehouse, _ = built
    revisions = [
        (1, 10, 1, 9.0, at(2, 1)),
        (1, 10, 1, 7.0, at(2, 2)),
        (1, 10, 1, 12.0, None),
    ]
    coach = (4, 10, 1, 5.0)
    unplayed_week = (2, 10, 9, 5.0)
    null_price = (2, 10, 1, None)
    price_records = make_records(
        "player_price", *revisions, coach, unplayed_week, null_price
    )
    append_rows(tmp_path, "player_price", price_records)
    feed_df = read_league(spark, str(tmp_path))["player_price"]
    table = ParquetTable(spark, str(tmp_path / "prices"), PRICE_FACT_SCHEMA)
    outcomes = load_prices(
        table, feed_df, warehouse.read("dim_player"), warehouse.read("dim_time")
    )
    assert collect_sorted_rows(table.read()) == [(1, 1, 7.0)]
    assert outcomes == {"priced": 3, "no_player": 1, "no_week": 1, "incomplete": 1}


def test_dry_run_reports_and_warns_without_writing(
    spark, sample, built, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, logger="rosterlake"):
        report = build_warehouse(spark, sample, str(tmp_path / "out"), dry_run=True)
    assert report == built[1]
    assert not list(tmp_path.iterdir())
    assert "would write dim_time.parquet: 5 rows" in caplog.messages
    assert "1 fact rows have no week and keep a null fk_time" in caplog.messages


def test_rebuild_removes_stale_partitions_and_preserves_unrelated_files(
    spark, sample, tmp_path
):
    (tmp_path / "notes.txt").write_text("kept")
    build_warehouse(spark, sample, str(tmp_path))
    build_warehouse(spark, sample, str(tmp_path), Scope(regions=("japan",)))
    warehouse = Warehouse(spark, str(tmp_path))
    assert list_fact_partitions(tmp_path) == {"region=japan/tournament_id=4"}
    assert collect_sorted_rows(
        warehouse.read("dim_time"), "id", "stage_id", "fk_region"
    ) == [(1, 41, None)]
    assert warehouse.read("dim_region").count() == 3
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_rebuild_writes_fact_table_without_staging(spark, sample, built, monkeypatch):
    warehouse = built[0]
    staged_columns = []
    original_store = ScratchSpace.store

    def spy_store(scratch, df):
        staged_columns.extend(df.columns)
        return original_store(scratch, df)

    monkeypatch.setattr(ScratchSpace, "store", spy_store)
    files_before = list_data_files(warehouse.folder)
    build_warehouse(spark, sample, warehouse.folder)
    assert "fantasy_score" not in staged_columns
    assert not files_before & list_data_files(warehouse.folder)
    assert collect_sorted_rows(
        warehouse.read(FACT), *DIMENSION_KEYS, *CONTEXT_COLUMNS
    ) == sort_rows(SAMPLE_FACT)


def test_failed_transform_leaves_existing_warehouse_unchanged(spark, sample, built):
    warehouse, _ = built
    files_before = list_data_files(warehouse.folder)
    failing_expr = F.raise_error(F.lit("bad counter")).cast("long")
    stats_df = sample["player_map_stats"].withColumn("deaths", failing_expr)
    with pytest.raises(Exception, match="bad counter"):
        build_warehouse(
            spark, sample.replacing(player_map_stats=stats_df), warehouse.folder
        )
    assert list_data_files(warehouse.folder) == files_before
    assert warehouse.read(FACT).count() == len(SAMPLE_FACT)


@pytest.mark.parametrize(
    ("earlier_scope", "last_table"),
    [(COMPLETE_MAPS, "dim_time"), (Scope(regions=("japan",)), FACT)],
)
def test_interrupted_build_rejects_reads_until_rerun(
    spark, sample, tmp_path, monkeypatch, earlier_scope, last_table
):
    warehouse = Warehouse(spark, str(tmp_path))
    build_warehouse(spark, sample, warehouse.folder, earlier_scope)
    original_overwrite = ParquetTable.overwrite

    def failing_overwrite(table, df):
        if table == warehouse.table(last_table):
            raise OSError("stopped")
        original_overwrite(table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ParquetTable, "overwrite", failing_overwrite)
        build_warehouse(spark, sample, warehouse.folder)
    with pytest.raises(WarehouseNotReadyError, match="still building"):
        warehouse.read(FACT)

    build_warehouse(spark, sample, warehouse.folder)
    assert warehouse.scope() == DEFAULT_SCOPE
    assert collect_sorted_rows(
        warehouse.read(FACT), *DIMENSION_KEYS, *CONTEXT_COLUMNS
    ) == sort_rows(SAMPLE_FACT)


def test_build_does_not_overwrite_foreign_tables(spark, sample, tmp_path):
    (tmp_path / "dim_team.parquet").write_text("kept")
    with pytest.raises(
        ForeignTableError, match="dim_team.parquet was not written by rosterlake"
    ):
        build_warehouse(spark, sample, str(tmp_path))
    assert (tmp_path / "dim_team.parquet").read_text() == "kept"
    assert not list_data_files(tmp_path)
