"""Streaming jobs that consume the change logs of the stat and map tables.

Both track the latest version of every changed row. A batch's versions are committed only after
processing, so a replayed batch can still look up the previous state of its rows.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterlake.config import COMPLETE_MAPS, Scope
from rosterlake.functions.predicates import all_not_null
from rosterlake.functions.results import total
from rosterlake.operators.changes import apply_versions, get_latest_versions
from rosterlake.operators.frames import create_empty_df, union_by_name
from rosterlake.parallel import run_concurrently
from rosterlake.plans.build import StarPlan
from rosterlake.plans.impact import ChangeImpact
from rosterlake.plans.refresh import get_indexed_stats, refresh_affected_tournaments
from rosterlake.plans.stat_access import ScannedStats, StatAccess
from rosterlake.sinks.keyed import KeyedTable, VersionedTable
from rosterlake.sinks.warehouse import Warehouse
from rosterlake.sources.league import League
from rosterlake.sources.schemas import (
    BIGINT,
    CHANGE_LOGS,
    DOUBLE,
    PLAY_TABLES,
    SCHEMAS,
    STRING,
    schema_of,
)
from rosterlake.storage import ScratchSpace
from rosterlake.streaming.runner import union_feeds, select_feed, start_job

_STATS, _MAPS = "player_map_stats", "match_map"

_SCOREBOARD_SCHEMA = schema_of(
    match_map_id=BIGINT,
    team_id=BIGINT,
    match_id=BIGINT,
    status=STRING,
    n_rows=BIGINT,
    live_score=DOUBLE,
    counted_score=DOUBLE,
)


def start_recurring_ingest(
    feeds: League,
    snapshot: League,
    folder: str,
    scope: Scope = COMPLETE_MAPS,
    interval: str | None = None,
    with_lookups: bool = True,
) -> StreamingQuery:
    """Start a stream that updates the warehouse, rebuilding the tournaments each batch affects.

    If ``folder`` has no built warehouse, an initial load from ``snapshot`` runs first: all tables
    if ``with_lookups`` is set, otherwise only the fact table and week dimension. Progress is
    tracked per build, so a rebuild replays the change logs from the start. Schedule corrections
    already applied by a batch ingest are preserved.
    """
    warehouse = Warehouse(snapshot[_MAPS].sparkSession, folder)
    if not warehouse.is_built():
        plan = StarPlan(warehouse.spark, snapshot, scope)
        warehouse.replace(
            plan.tables() if with_lookups else plan.fact_and_weeks(), scope
        )
    schedule_tables = {
        table: apply_versions(
            snapshot[table], get_latest_versions(snapshot[CHANGE_LOGS[table]])
        )
        for table in warehouse.follow(PLAY_TABLES)
        if table not in PLAY_TABLES
    }
    return _start_change_stream(
        f"recurring_ingest-{warehouse.build_id()}",
        feeds,
        snapshot.replacing(**schedule_tables),
        get_indexed_stats(warehouse, snapshot),
        folder,
        partial(refresh_affected_tournaments, warehouse),
        interval,
    )


def scoreboard_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of team totals for each map in the change logs.

    A total is ``live`` until its map is complete, then ``final`` and included in ``counted_score``.
    """
    return KeyedTable(
        spark, f"{folder}/live_scoreboard", _SCOREBOARD_SCHEMA, ["match_map_id"]
    )


def start_live_scoreboard(
    feeds: League, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that updates affected maps in ``scoreboard_table``, using only change logs."""
    spark = feeds["stat_change"].sparkSession
    scoreboard = scoreboard_table(spark, folder)

    def update_scoreboard(impact: ChangeImpact, scratch: ScratchSpace) -> None:
        affected_map_ids = scratch.store(impact.touched(_MAPS))
        maps = impact.after()[_MAPS].selectExpr(
            "id AS match_map_id", "match_id", "complete"
        )
        totals = _aggregate_team_totals(impact.stats_after(affected_map_ids), maps)
        scoreboard.replace(totals, keys=affected_map_ids.toDF("match_map_id"))

    empty_league = League(lambda table: create_empty_df(spark, SCHEMAS[table]))
    empty_stats = ScannedStats(empty_league[_STATS])
    return _start_change_stream(
        "live_scoreboard",
        feeds,
        empty_league,
        empty_stats,
        folder,
        update_scoreboard,
        interval,
    )


def _aggregate_team_totals(stats: DataFrame, maps: DataFrame) -> DataFrame:
    is_final = F.col("complete")
    return (
        stats.filter(all_not_null("person_id", "team_id"))
        .groupBy("match_map_id", "team_id")
        .agg(
            F.count("*").alias("n_rows"),
            total("cached_fantasy_score").alias("live_score"),
        )
        .join(maps, "match_map_id")
        .withColumn("status", F.when(is_final, "final").otherwise("live"))
        .withColumn(
            "counted_score", F.when(is_final, F.col("live_score")).otherwise(0.0)
        )
    )


class _VersionedStats:
    """A snapshot's stat rows with the changes from earlier batches applied.

    Versions are stored by id, with a secondary index by map. A row leaves a tombstone in the index
    for each of its previous maps. This masks the snapshot row, so a map needs only one lookup.
    """

    def __init__(self, snapshot: StatAccess, versions: VersionedTable):
        self._snapshot = snapshot
        self._versions = versions
        key_cols = ["match_map_id", "id"]
        self._by_map = KeyedTable(
            versions.spark, f"{versions.path}_by_map", versions.schema, key_cols
        )

    def by_id(self, stat_ids: DataFrame) -> DataFrame:
        snapshot_rows = self._snapshot.by_id(stat_ids).select("id", "match_map_id")
        return apply_versions(snapshot_rows, self._versions.lookup(stat_ids))

    def on_maps(self, map_ids: DataFrame) -> DataFrame:
        versions = self._by_map.lookup(map_ids.toDF("match_map_id"))
        return apply_versions(self._snapshot.on_maps(map_ids), versions)

    def file_by_map(self, new_versions: DataFrame) -> None:
        """Upsert ``new_versions`` into the map index, with tombstones for rows that left a map.

        Must run before the versions are stored by id, which overwrites their previous map ids.
        """
        stale_entries = self.by_id(new_versions.select("id")).join(
            new_versions, self._by_map.key, "left_anti"
        )
        entries = union_by_name(
            [new_versions, stale_entries.withColumn("deleted", F.lit(True))]
        )
        self._by_map.replace(entries.filter(all_not_null("match_map_id")))


def _start_change_stream(
    name: str,
    feeds: League,
    snapshot: League,
    snapshot_stats: StatAccess,
    folder: str,
    handle_changes: Callable[[ChangeImpact, ScratchSpace], object],
    interval: str | None,
) -> StreamingQuery:
    changes = union_feeds(feeds, *(CHANGE_LOGS[table] for table in PLAY_TABLES))
    spark = changes.sparkSession
    version_tables = {
        table: VersionedTable(spark, f"{folder}/row_versions/{name}/{table}", table)
        for table in PLAY_TABLES
    }
    stats = _VersionedStats(snapshot_stats, version_tables[_STATS])

    def process_batch(batch: DataFrame, _: int, scratch: ScratchSpace) -> None:
        def get_new_versions(table: str) -> DataFrame:
            versions = get_latest_versions(select_feed(batch, CHANGE_LOGS[table]))
            return scratch.store(version_tables[table].newer(scratch.store(versions)))

        new_versions = run_concurrently(spark, version_tables, get_new_versions)
        current_tables = {
            table: apply_versions(snapshot[table], version_tables[table].read())
            for table in version_tables
        }
        handle_changes(
            ChangeImpact(
                snapshot.replacing(**current_tables), stats, new_versions, new_versions
            ),
            scratch,
        )
        stats.file_by_map(new_versions[_STATS])
        run_concurrently(
            spark,
            version_tables,
            lambda table: version_tables[table].replace(new_versions[table]),
        )

    return start_job(name, changes, folder, process_batch, interval)
