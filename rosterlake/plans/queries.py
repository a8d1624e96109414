"""Batch jobs exposed as queries over a directory of source tables.

Each query runs its job in a new directory on shared storage and reads the result from its output.
"""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.analytics.stored import player_headlines
from rosterlake.config import (
    COMPLETE_MAPS,
    DEFAULT_SCOPE,
    Scope,
    BuildVariants,
    parse_regions,
)
from rosterlake.operators.frames import create_literal_df
from rosterlake.operators.joins import broadcast_if_small
from rosterlake.plans import inspection
from rosterlake.plans.build import StarPlan, build_warehouse
from rosterlake.plans.impact import compute_change_impact
from rosterlake.plans.merge import merge_changes
from rosterlake.plans.prices import load_prices
from rosterlake.plans.reconcile import compare_tournaments
from rosterlake.plans.refresh import ingest_changes
from rosterlake.plans.restatements import find_restated_scores
from rosterlake.plans.team_matches import (
    build_team_matches,
    refresh_team_matches,
    team_match_table,
)
from rosterlake.sinks.keyed import VersionedTable
from rosterlake.sinks.table import ParquetTable
from rosterlake.sinks.warehouse import Warehouse, relative_path
from rosterlake.sources.league import League, read_checked_league
from rosterlake.sources.schemas import SCHEDULE_TABLES
from rosterlake.star.aggregates import team_matches
from rosterlake.star.dimensions import dim_player, assign_week_ids
from rosterlake.star.fact import kept, count_stat_rows
from rosterlake.star.schemas import (
    DERIVED_SCHEMAS,
    FACT,
    FACT_PARTITIONING,
    PRICE_FACT,
    PRICE_FACT_SCHEMA,
    TEAM_MATCH_FACT,
    TEAM_MATCH_SCHEMA,
)
from rosterlake.storage import ScratchSpace, materialize, new_temp_path


def build_temp_warehouse(
    spark: SparkSession, league: League, scope: Scope = DEFAULT_SCOPE, **options: object
) -> Warehouse:
    """Build a temporary warehouse on shared storage, passing ``options`` to ``build_warehouse``."""
    warehouse_dir = new_temp_path(spark, "warehouse")
    build_warehouse(spark, league, warehouse_dir, scope, **options)
    return Warehouse(spark, warehouse_dir)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and return its stored fact table."""
    return build_temp_warehouse(spark, read_checked_league(spark, data_dir)).read(FACT)


def warehouse_build_complete_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from the maps whose stats are final, and aggregate the fact table by week."""
    league = read_checked_league(spark, data_dir)
    return inspection.summarize_weeks(
        build_temp_warehouse(spark, league, COMPLETE_MAPS)
    )


def warehouse_build_as_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table built with surrogate keys, one-week brackets and team-based regions."""
    variants = BuildVariants(
        surrogate_keys=True, one_week_brackets=True, region_from_team=True
    )
    return build_temp_warehouse(
        spark, read_checked_league(spark, data_dir), variants=variants
    ).read(FACT)


def warehouse_rebuild_regions(
    spark: SparkSession, data_dir: str, regions: str = " korea, japan,,emea"
) -> DataFrame:
    """Build, rebuild in place for the given regions, and summarize the remaining partitions."""
    league = read_checked_league(spark, data_dir)
    warehouse = build_temp_warehouse(spark, league)
    build_warehouse(
        spark, league, warehouse.folder, Scope(regions=parse_regions(regions))
    )
    return inspection.summarize_partitions(warehouse)


def warehouse_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the build without writing, and list the tables that it would write."""
    league = read_checked_league(spark, data_dir)
    report = build_warehouse(
        spark, league, new_temp_path(spark, "warehouse"), dry_run=True
    )
    manifest = [
        (
            table,
            relative_path(table),
            n_rows,
            report.fact_partitions if table == FACT else None,
        )
        for table, n_rows in report.table_rows.items()
    ]
    return create_literal_df(
        spark,
        manifest,
        "table_name string, path string, n_rows bigint, n_partitions bigint",
    )


def warehouse_build_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a rebuild that fails after writing its dimensions, rerun it and check the result.

    The initial build includes only complete maps, so its week ids differ and any mix of output
    from the two runs is detectable.
    """
    league = read_checked_league(spark, data_dir)
    warehouse = build_temp_warehouse(spark, league, COMPLETE_MAPS)
    rebuild_tables = StarPlan(spark, league).tables()
    warehouse.begin_build(DEFAULT_SCOPE)
    warehouse.write({name: df for name, df in rebuild_tables.items() if name != FACT})
    build_warehouse(spark, league, warehouse.folder)
    return inspection.check_partition_consistency(warehouse)


def warehouse_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a default build's row counts per source, output table and data quality notice."""
    report = StarPlan(spark, read_checked_league(spark, data_dir)).report()
    sections = {
        "source": report.source_rows,
        "output": report.table_rows,
        "notice": {
            "non_players": report.non_players,
            "null_week": report.rows_without_week,
        },
    }
    rows = [
        (section, *entry)
        for section, counts in sections.items()
        for entry in counts.items()
    ]
    return create_literal_df(spark, rows, "section string, item string, n_rows bigint")


def warehouse_region_read(
    spark: SparkSession, data_dir: str, region: str = "korea"
) -> DataFrame:
    """Build, then summarize one region's stages with a SQL query over the stored tables."""
    warehouse = build_temp_warehouse(spark, read_checked_league(spark, data_dir))
    return inspection.summarize_stages(warehouse, region)


def fact_team_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table with one row per team and match."""
    path = f"{new_temp_path(spark, 'facts')}/{TEAM_MATCH_FACT}"
    table = ParquetTable(spark, path, TEAM_MATCH_SCHEMA)
    table.overwrite(team_matches(read_checked_league(spark, data_dir)))
    return table.read()


def fact_player_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table with one price per player and week."""
    league = read_checked_league(spark, data_dir)
    weeks = broadcast_if_small(assign_week_ids(kept(count_stat_rows(league))))
    table = ParquetTable(
        spark, f"{new_temp_path(spark, 'facts')}/{PRICE_FACT}", PRICE_FACT_SCHEMA
    )
    load_prices(table, league["player_price"], dim_player(league), weeks)
    return table.read()


def recurring_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from complete maps, ingest the change logs, and return fact rows with week columns."""
    snapshot = read_checked_league(spark, data_dir)
    warehouse = build_temp_warehouse(spark, snapshot, COMPLETE_MAPS)
    ingest_changes(warehouse, snapshot)
    fact = warehouse.read(FACT).select(
        "fk_player",
        "fk_team",
        "fk_map",
        "match_id",
        "fantasy_score",
        *FACT_PARTITIONING,
        "fk_time",
    )
    return inspection.with_week(fact, warehouse.read("dim_time"))


def schedule_correction_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, ingest schedule corrections, and return each match's resulting partition and week."""
    snapshot = read_checked_league(spark, data_dir)
    warehouse = build_temp_warehouse(spark, snapshot)
    ingest_changes(warehouse, snapshot, SCHEDULE_TABLES)
    return inspection.summarize_match_weeks(warehouse)


def derived_fact_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team-match and price facts after an NA/EMEA rebuild and a change log ingest."""
    snapshot = read_checked_league(spark, data_dir)
    warehouse = build_temp_warehouse(
        spark, snapshot, derived=[TEAM_MATCH_FACT, PRICE_FACT]
    )
    western_scope = Scope(regions=("NA", "EMEA"), complete_only=True)
    build_warehouse(spark, snapshot, warehouse.folder, western_scope)
    ingest_changes(warehouse, snapshot)
    return inspection.union_derived_facts(warehouse)


def warehouse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, ingest the change logs, and compute the player reports from the stored tables."""
    snapshot = read_checked_league(spark, data_dir)
    warehouse = build_temp_warehouse(spark, snapshot, derived=DERIVED_SCHEMAS)
    ingest_changes(warehouse, snapshot)
    return player_headlines(warehouse)


def stat_change_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a copy of the stat table, merge its change log into it, and return the result."""
    league = read_checked_league(spark, data_dir)
    path = f"{new_temp_path(spark, 'copy')}/player_map_stats"
    table = VersionedTable(spark, path, "player_map_stats")
    table.load(league["player_map_stats"])
    merge_changes(table, league["stat_change"])
    return table.current()


def team_match_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the team-match fact from complete maps, then refresh the matches that changed."""
    snapshot = read_checked_league(spark, data_dir)
    table = team_match_table(spark, new_temp_path(spark, "facts"))
    build_team_matches(table, snapshot, COMPLETE_MAPS)
    refresh_team_matches(table, snapshot, COMPLETE_MAPS)
    measures = ["maps_played", "maps_won", "fantasy_score", "eliminations", "deaths"]
    return table.read().select("fk_team", "match_id", *FACT_PARTITIONING, *measures)


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from complete maps, then reconcile against the updated sources using checksums."""
    snapshot = read_checked_league(spark, data_dir)
    warehouse = build_temp_warehouse(spark, snapshot, COMPLETE_MAPS)
    with ScratchSpace(spark) as scratch:
        updated_league = compute_change_impact(snapshot, scratch).after()
        return materialize(compare_tournaments(warehouse, updated_league))


def score_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly player totals that are restated by the change logs."""
    with ScratchSpace(spark) as scratch:
        return materialize(
            find_restated_scores(read_checked_league(spark, data_dir), scratch)
        )
