"""Apply change logs to a league snapshot and identify the affected rows."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rosterlake.functions.predicates import all_not_null
from rosterlake.operators.changes import apply_versions, get_latest_versions
from rosterlake.operators.frames import union_by_name
from rosterlake.operators.sieve import bloom_anti_join
from rosterlake.parallel import run_concurrently
from rosterlake.plans.stat_access import ScannedStats, StatAccess
from rosterlake.sources.league import League
from rosterlake.sources.schemas import CHANGE_LOGS, CHILD_TABLES, PLAY_TABLES
from rosterlake.storage import ScratchSpace

_STATS, _MAPS = "player_map_stats", "match_map"


@dataclass(frozen=True)
class ChangeImpact:
    """A league snapshot (``before``), its stat row accessor (``stats``) and the changes to apply.

    ``versions`` holds the latest version of each changed row, and ``trail`` holds every version
    that a stored table may have been built from. Both are keyed by table name.
    """

    before: League
    stats: StatAccess
    versions: Mapping[str, DataFrame]
    trail: Mapping[str, DataFrame]

    def after(self) -> League:
        """Return the full league with all changes applied."""
        updated_tables = {
            name: apply_versions(self.before[name], df)
            for name, df in self.versions.items()
        }
        return self.before.replacing(**updated_tables)

    def after_within(self, match_ids: DataFrame, scratch: ScratchSpace) -> League:
        """Apply ``filter_to_matches`` to the updated league, reading only those matches' stats."""
        filtered = filter_to_matches(self.after(), match_ids, scratch)
        return filtered.replacing(
            player_map_stats=self.stats_after(filtered[_MAPS].select("id"))
        )

    def stats_after(self, map_ids: DataFrame) -> DataFrame:
        """Return the stat rows for each map ``id`` in ``map_ids``, with changes applied."""
        base_rows = self.stats.on_maps(map_ids)
        if _STATS not in self.versions:
            return base_rows
        versions = self.versions[_STATS]
        upserts = ScannedStats(versions.filter("NOT deleted")).on_maps(map_ids)
        return bloom_anti_join(base_rows, versions, ["id"]).unionByName(
            upserts.select(*base_rows.columns)
        )

    def touched(self, table: str) -> DataFrame:
        """Return the ``id`` of each changed row and each current or former ancestor of one."""
        affected = (
            [self.trail[table]]
            if table in self.trail
            else [self.before[table].limit(0)]
        )
        if self._has_changes_below(table):
            child, foreign_key = CHILD_TABLES[table]
            child_ids = self.touched(child)
            base_rows = (
                self.stats.by_id(child_ids)
                if child == _STATS
                else self.before[child].join(child_ids, "id")
            )
            child_versions = (
                [base_rows, self.trail[child]] if child in self.trail else [base_rows]
            )
            affected += [df.selectExpr(f"{foreign_key} AS id") for df in child_versions]
        return (
            union_by_name(df.select("id") for df in affected)
            .filter(all_not_null("id"))
            .distinct()
        )

    def _has_changes_below(self, table: str) -> bool:
        child, _ = CHILD_TABLES.get(table, (None, None))
        return child is not None and (
            child in self.trail or self._has_changes_below(child)
        )


def compute_change_impact(
    snapshot: League,
    scratch: ScratchSpace,
    table_names: Collection[str] = PLAY_TABLES,
    stats: StatAccess | None = None,
) -> ChangeImpact:
    """Compute the impact of the given tables' change logs. Stat lookups default to a table scan.

    Every parent that a row has ever referenced counts as affected, not just the first and last.
    This also corrects tables that were refreshed from an earlier, shorter change log.
    """
    change_logs = {table: snapshot[CHANGE_LOGS[table]] for table in table_names}
    versions = run_concurrently(
        scratch.spark,
        change_logs,
        lambda table: scratch.store(get_latest_versions(change_logs[table])),
    )
    return ChangeImpact(
        snapshot, stats or ScannedStats(snapshot[_STATS]), versions, change_logs
    )


def filter_to_matches(
    league: League, match_ids: DataFrame, scratch: ScratchSpace
) -> League:
    """Return a league that produces fact rows only for the given matches.

    The filtered maps are materialized so that the planner knows their size. If they are small, it
    can filter stat rows during the scan instead of shuffling the whole stat table.
    """
    maps = league[_MAPS].join(match_ids.select("match_id"), "match_id", "left_semi")
    return league.replacing(match_map=scratch.store(maps))
