"""Tests for derived tables and stored reports.

Derived tables must stay in sync with the fact table or reject reads, and reports
must read only from the warehouse.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rosterlake.analytics.stored import REPORTS, player_headlines, stored_report
from rosterlake.config import Scope, BuildVariants
from rosterlake.plans.build import build_warehouse
from rosterlake.plans.derived import write_derived_tables
from rosterlake.plans.inspection import with_week
from rosterlake.plans.queries import warehouse_reports
from rosterlake.plans.refresh import ingest_changes, refresh_tournaments
from rosterlake.sinks.table import ParquetTable
from rosterlake.sinks.warehouse import Warehouse, WarehouseNotReadyError
from rosterlake.sources.league import read_checked_league
from rosterlake.sqlspec import load_specification, with_shared_views
from rosterlake.star.schemas import (
    DERIVED_SCHEMAS,
    PRICE_FACT,
    TEAM_MATCH_FACT,
    TIMELINE,
    WEEK,
)
from tests.leagues import at, make_change, dirty_league, make_records, sample_league
from tests.support import (
    assert_same_table,
    collect_sorted_rows,
    run_sql,
    stop,
    write_league,
)

# Ash has prices for four weeks. The change log moves the only stat row in the second
# listed week to the last listed week.
PRICES = make_records(
    "player_price", (1, 10, 1, 5.0), (1, 11, 2, 6.0), (1, 30, 1, 7.0), (1, 11, 1, 8.0)
)


@pytest.fixture(scope="module")
def priced_dir(tmp_path_factory):
    league = sample_league()
    updated_row = league["player_map_stats"][7] | {"match_start_date": at(4, 2)}
    league |= {
        "player_price": PRICES,
        "stat_change": [make_change(1, "update", updated_row)],
    }
    return write_league(tmp_path_factory.mktemp("priced"), league)


def collect_prices(warehouse):
    prices_df = with_week(warehouse.read(PRICE_FACT), warehouse.read("dim_time"))
    return collect_sorted_rows(prices_df, *WEEK, "price")


def test_prices_reference_correct_weeks_after_ingest_and_rebuild(
    spark, priced_dir, tmp_path, monkeypatch
):
    league = read_checked_league(spark, priced_dir)
    warehouse = Warehouse(spark, str(tmp_path))
    build_warehouse(
        spark, league, warehouse.folder, derived=[PRICE_FACT, TEAM_MATCH_FACT]
    )
    assert collect_prices(warehouse) == [(10, 1, 5.0), (11, 2, 6.0), (30, 1, 7.0)]

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ParquetTable, "overwrite_where", stop)
        ingest_changes(warehouse, league)
    with pytest.raises(WarehouseNotReadyError, match="still refreshing"):
        warehouse.read(PRICE_FACT)
    ingest_changes(warehouse, league)
    assert collect_prices(warehouse) == [(10, 1, 5.0), (11, 1, 8.0), (30, 1, 7.0)]
    write_derived_tables(warehouse, league, [TIMELINE])
    assert collect_sorted_rows(
        warehouse.read(TIMELINE).filter("pms_id = 8"), *WEEK
    ) == [(11, 1)]

    build_warehouse(spark, league, warehouse.folder, Scope(regions=("korea",)))
    assert collect_prices(warehouse) == [(30, 1, 7.0)]
    assert collect_sorted_rows(
        warehouse.read(TEAM_MATCH_FACT), "match_id", "fk_team"
    ) == [(105, 1), (105, 2)]


def test_surrogate_key_build_preserves_source_ids_and_rejects_refresh(
    spark, sample, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    league = sample.replacing(team=sample["team"].filter("id > 1"))
    build_warehouse(
        spark, league, warehouse.folder, variants=BuildVariants(surrogate_keys=True)
    )
    assert collect_sorted_rows(warehouse.read("dim_team")) == [
        (1, "Blue", 2),
        (2, "Green", 3),
    ]
    assert collect_sorted_rows(
        warehouse.read("dim_time").filter("stage_id = 11"), "week_number"
    ) == [(2,)]
    with pytest.raises(WarehouseNotReadyError, match="built with surrogate_keys"):
        refresh_tournaments(warehouse, league, [1])
    with pytest.raises(WarehouseNotReadyError, match="built with surrogate_keys"):
        ingest_changes(warehouse, league)


def test_reports_after_ingest_match_sql_specs_on_updated_sources(
    spark, dirty_dir, tmp_path
):
    warehouse = Warehouse(spark, f"{tmp_path}/w")
    snapshot = read_checked_league(spark, dirty_dir)
    build_warehouse(spark, snapshot, warehouse.folder, derived=DERIVED_SCHEMAS)
    ingest_changes(warehouse, snapshot)
    updated_tables = {
        table: run_sql(dirty_dir, with_shared_views(f"FROM {view}")).to_pylist()
        for table, view in [
            ("player_map_stats", "changed_stats"),
            ("match_map", "changed_maps"),
        ]
    }
    updated_dir = write_league(tmp_path / "changed", dirty_league() | updated_tables)

    def verify_report(name):
        report_df = stored_report(warehouse, name).drop("fk_time")
        assert all(warehouse.folder in path for path in report_df.inputFiles())
        expected = run_sql(updated_dir, load_specification("analytics", name))
        assert len(report_df.columns) == len({*expected.schema.names} - {"fk_time"})
        assert_same_table(report_df.toArrow(), expected.select(report_df.columns))
        return name, expected.num_rows

    with ThreadPoolExecutor(6) as pool:
        report_counts = dict(pool.map(verify_report, REPORTS))
    headline_counts = dict(
        collect_sorted_rows(player_headlines(warehouse).groupBy("report").count())
    )
    assert len(headline_counts) == 8
    assert headline_counts.items() <= report_counts.items()


def test_headline_metrics_for_single_player(spark, priced_dir):
    assert collect_sorted_rows(
        warehouse_reports(spark, priced_dir).filter("fk_player = 4")
    ) == [
        ("player_by_map", 4, None, None, "map", "control", 1, None, None, 1, 9.0),
        ("player_by_map", 4, None, None, "mode", "control", None, None, None, 1, 9.0),
        ("player_trend", 4, None, None, None, None, None, None, None, 1, None),
        ("recent_maps", 4, None, None, None, None, None, None, None, 1, 9.0),
        ("recent_matches", 4, None, None, None, None, None, None, None, 1, 9.0),
        ("recent_weeks", 4, "NA", None, None, None, None, None, None, 1, 9.0),
        ("value_rating", 4, None, None, None, None, None, 10, 2, None, None),
        (
            "vs_opponent_strength",
            4,
            "NA",
            "strong",
            None,
            None,
            None,
            None,
            None,
            1,
            9.0,
        ),
        ("win_loss_split", 4, None, None, "map", None, None, None, None, 1, None),
        ("win_loss_split", 4, None, None, "match", None, None, None, None, 1, None),
    ]
