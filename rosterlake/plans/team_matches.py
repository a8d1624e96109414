"""A standalone team-match fact table, refreshed incrementally by match from the change logs."""

import uuid

from pyspark.sql import SparkSession

from rosterlake.config import DEFAULT_SCOPE, Scope
from rosterlake.plans.impact import compute_change_impact
from rosterlake.plans.stat_access import IndexedStats
from rosterlake.sinks.keyed import KeyedTable
from rosterlake.sinks.warehouse import WarehouseNotReadyError
from rosterlake.sources.league import League
from rosterlake.star.aggregates import team_matches
from rosterlake.star.schemas import TEAM_MATCH_SCHEMA
from rosterlake.storage import ScratchSpace, read_marker, write_note


def team_match_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the team-match table under ``base_dir``, keyed by ``match_id``."""
    return KeyedTable(
        spark, f"{base_dir}/team_matches", TEAM_MATCH_SCHEMA, ["match_id"]
    )


def build_team_matches(
    table: KeyedTable, league: League, scope: Scope = DEFAULT_SCOPE
) -> None:
    """Compute the team-match aggregate from the sources and overwrite ``table``."""
    write_note(table.spark, _edition_marker_path(table), uuid.uuid4().hex)
    table.overwrite(team_matches(league, scope))


def refresh_team_matches(
    table: KeyedTable, snapshot: League, scope: Scope = DEFAULT_SCOPE
) -> None:
    """Recompute only the matches affected by the change logs. Use the same scope as the build."""
    if not table.is_loaded():
        raise WarehouseNotReadyError(
            f"{table.path} must be built before it is refreshed"
        )
    edition = read_marker(table.spark, _edition_marker_path(table))
    stats = IndexedStats(snapshot, f"{table.path}/_snapshot_stats", edition)
    with ScratchSpace(table.spark) as scratch:
        impact = compute_change_impact(snapshot, scratch, stats=stats)
        affected_ids = scratch.store(
            impact.touched("tournament_match").toDF("match_id")
        )
        table.replace(
            team_matches(impact.after_within(affected_ids, scratch), scope),
            keys=affected_ids,
        )


def _edition_marker_path(table: KeyedTable) -> str:
    return f"{table.path}/_state/edition"
