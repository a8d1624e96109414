"""Incrementally refresh a warehouse by tournament, keeping existing week ids stable."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.frames import create_id_df
from rosterlake.operators.ordering import with_dense_ids
from rosterlake.plans.derived import refresh_derived
from rosterlake.plans.impact import (
    ChangeImpact,
    compute_change_impact,
    filter_to_matches,
)
from rosterlake.plans.stat_access import IndexedStats, ScannedStats
from rosterlake.sinks.table import ParquetTable
from rosterlake.sinks.warehouse import Warehouse
from rosterlake.sources.conform import SourceError
from rosterlake.sources.database import Database, read_database
from rosterlake.sources.league import League, read_checked_league
from rosterlake.sources.schemas import PLAY_TABLES
from rosterlake.sources.staging import stage_tournaments
from rosterlake.star.dimensions import (
    build_week_dimension_rows,
    get_distinct_weeks,
    build_static_dimensions,
)
from rosterlake.star.fact import fact_rows, to_published_fact
from rosterlake.star.hierarchy import matches, stages
from rosterlake.star.schemas import FACT, FACT_DETAIL, WEEK
from rosterlake.storage import ScratchSpace, materialize, is_same_location

log = logging.getLogger(__name__)


def refresh_tournaments(
    warehouse: Warehouse, league: League, tournaments: Collection[int] | DataFrame
) -> None:
    """Refresh the lookup dimensions and the given tournaments from ``league``.

    ``tournaments`` is a collection of ids or a DataFrame with a ``tournament_id`` column. The
    options of the last build apply. A partition moves if its tournament changes region, and its
    files are deleted if it becomes empty. Files of other tournaments are left unchanged.
    """
    tournaments = materialize(
        create_id_df(warehouse.spark, tournaments, "tournament_id")
    )
    with warehouse.refreshing(new_sources=True), ScratchSpace(
        warehouse.spark
    ) as scratch:
        warehouse.write(build_static_dimensions(warehouse.spark, league))
        filtered_league = filter_to_matches(
            league, _get_tournament_matches(league, tournaments), scratch
        )
        stats = ScannedStats(league["player_map_stats"]).on_maps(
            filtered_league["match_map"].select("id")
        )
        filtered_league = filtered_league.replacing(player_map_stats=stats)
        _replace_tournaments(warehouse, filtered_league, tournaments, scratch)


def refresh_from_source(
    warehouse: Warehouse,
    source: str | Database,
    tournaments: Collection[int] | DataFrame,
    staging_dir: str,
) -> League:
    """Stage ``tournaments`` from a directory or database, refresh them and return the staged data.

    For a database source the filter is pushed down, so the ids must be passed as integers.
    """
    spark = warehouse.spark
    warehouse.require_refreshable()
    if isinstance(source, Database):
        source_league = read_database(spark, source, tournaments)
    elif is_same_location(spark, source, staging_dir):
        raise SourceError(
            "the staged copy would overwrite its sources: choose another folder"
        )
    else:
        source_league = read_checked_league(spark, source)
    staged = stage_tournaments(spark, source_league, staging_dir, tournaments)
    refresh_tournaments(warehouse, staged, tournaments)
    return staged


def ingest_changes(
    warehouse: Warehouse, snapshot: League, tables: Collection[str] = PLAY_TABLES
) -> DataFrame:
    """Apply the change logs of ``tables`` to a warehouse built from ``snapshot``.

    The logs must contain all changes since the snapshot. Previously ingested logs are reapplied so
    that their changes are not reverted. Returns the ``tournament_id`` of each refreshed tournament.
    """
    tracked_tables = warehouse.follow(tables)
    with ScratchSpace(warehouse.spark) as scratch:
        impact = compute_change_impact(
            snapshot, scratch, tracked_tables, get_indexed_stats(warehouse, snapshot)
        )
        return refresh_affected_tournaments(warehouse, impact, scratch)


def get_indexed_stats(warehouse: Warehouse, snapshot: League) -> IndexedStats:
    """Return the warehouse's indexed copy of the snapshot's stat rows, building it on first use."""
    return IndexedStats(
        snapshot, f"{warehouse.folder}/_snapshot_stats", warehouse.edition()
    )


def refresh_affected_tournaments(
    warehouse: Warehouse, impact: ChangeImpact, scratch: ScratchSpace
) -> DataFrame:
    """Rebuild the tournaments affected by the changes, and return each ``tournament_id``."""
    tournaments = materialize(impact.touched("tournament").toDF("tournament_id"))
    filtered_league = impact.after_within(
        _get_tournament_matches(impact.after(), tournaments), scratch
    )
    _replace_tournaments(warehouse, filtered_league, tournaments, scratch)
    return tournaments


def update_week_dimension(
    table: ParquetTable,
    league: League,
    fact: DataFrame,
    changed_tournaments: DataFrame | None = None,
) -> DataFrame:
    """Insert new weeks from ``fact`` into the stored dimension, and return the dimension.

    New ids continue from the current maximum. Existing weeks are never renumbered or deleted,
    since partitions outside the refresh still reference them. Attributes are recomputed for weeks
    whose stage now belongs to one of ``changed_tournaments``. An existing table is rewritten only
    if a row is new or has changed.
    """
    table.recover()
    stored = table.read_or_empty()
    max_id = stored.agg(F.max("id")).first()[0] or 0
    new_weeks = get_distinct_weeks(fact).join(stored, list(WEEK), "left_anti")
    weeks = with_dense_ids(new_weeks, WEEK, after=max_id)
    if changed_tournaments is not None:
        affected_stages = (
            stages(league).join(changed_tournaments, "tournament_id").select("stage_id")
        )
        weeks = weeks.unionByName(
            stored.join(affected_stages, "stage_id").select("id", *WEEK)
        )
    upserts = materialize(build_week_dimension_rows(league, weeks).subtract(stored))
    if not (table.exists() and upserts.isEmpty()):
        table.rewrite(stored.join(upserts, "id", "left_anti").unionByName(upserts))
    return table.read()


def _get_tournament_matches(league: League, tournaments: DataFrame) -> DataFrame:
    return matches(league).join(tournaments, "tournament_id", "left_semi")


def _replace_tournaments(
    warehouse: Warehouse,
    filtered_league: League,
    tournaments: DataFrame,
    scratch: ScratchSpace,
) -> None:
    n_tournaments = tournaments.count()
    log.info("refreshing %d tournaments in %s", n_tournaments, warehouse.folder)
    if not n_tournaments:
        return
    fact = scratch.store(
        fact_rows(filtered_league, warehouse.scope()).select(*FACT_DETAIL)
    )
    with warehouse.refreshing():
        weeks = update_week_dimension(
            warehouse.table("dim_time"), filtered_league, fact, tournaments
        )
        # Write the main fact last, so a tournament that is current there is current in every table.
        refresh_derived(warehouse, filtered_league, fact, tournaments)
        warehouse.table(FACT).overwrite_where(
            to_published_fact(fact, weeks), tournaments
        )
