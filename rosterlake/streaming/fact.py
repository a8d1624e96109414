"""Append incoming stat rows to a partitioned fact table with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterlake.config import DEFAULT_SCOPE, Scope
from rosterlake.operators.frames import with_session_settings
from rosterlake.plans.refresh import update_week_dimension
from rosterlake.sinks.table import ParquetTable
from rosterlake.sinks.warehouse import Warehouse
from rosterlake.sources.league import League
from rosterlake.sources.schemas import BIGINT, extend_schema
from rosterlake.star.dimensions import build_static_dimensions
from rosterlake.star.fact import build_dated_maps, expand_maps_to_fact, with_week_key
from rosterlake.star.schemas import FACT, FACT_PARTITIONING, FACT_SCHEMA
from rosterlake.storage import ScratchSpace, read_marker, write_note
from rosterlake.streaming.runner import start_job

_SCHEMA = extend_schema(FACT_SCHEMA, pms_id=BIGINT, stage_id=BIGINT, week_number=BIGINT)

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_ROWS_PER_PARTITION = 100_000


def appended_fact_table(spark: SparkSession, folder: str) -> ParquetTable:
    """Return the append-only fact table, which adds the stat id and week to ``FACT_SCHEMA``."""
    return ParquetTable(spark, f"{folder}/{FACT}", _SCHEMA, FACT_PARTITIONING)


def start_fact_ingest(
    feeds: League,
    league: League,
    folder: str,
    scope: Scope = DEFAULT_SCOPE,
    interval: str | None = None,
    with_lookups: bool = True,
    spare_files: int = 32,
) -> StreamingQuery:
    """Start a stream that appends to a warehouse in ``folder``, which must not hold a batch build.

    A replayed batch appends only the stat ids missing from its partitions, so it never creates
    duplicates. A partition is compacted once it has ``spare_files`` more files than its size needs.
    """
    spark = feeds["player_map_stats"].sparkSession
    warehouse = Warehouse(spark, folder)
    fact = appended_fact_table(spark, folder)
    warehouse.begin_appending(scope)
    if with_lookups:
        warehouse.write(build_static_dimensions(spark, league))
    batch_start_marker = f"{fact.state_folder}/batch"

    def process_batch(stats: DataFrame, batch_id: int, scratch: ScratchSpace) -> None:
        batch_league = league.replacing(player_map_stats=stats)
        # Resolve weeks and tournaments per map, so stat rows are written only to the fact table.
        maps = scratch.store(build_dated_maps(batch_league, scope))
        weeks = update_week_dimension(warehouse.table("dim_time"), league, maps)
        new_rows = expand_maps_to_fact(
            with_week_key(maps, weeks).hint("shuffle_hash"), batch_league
        )
        tournaments = maps.select("tournament_id")
        fact.recover()
        if read_marker(spark, batch_start_marker) == str(batch_id) and fact.exists():
            new_rows = new_rows.join(
                fact.read_where(tournaments).select("pms_id"), "pms_id", "left_anti"
            )
        write_note(spark, batch_start_marker, str(batch_id))
        fact.append(
            with_session_settings(
                new_rows,
                {_SHUFFLE_PARTITIONS_SETTING: _estimate_shuffle_partitions(maps)},
            )
        )
        fact.compact(tournaments, spare_files)

    feed = feeds["player_map_stats"]
    return start_job("fact_ingest", feed, folder, process_batch, interval, stored=False)


def _estimate_shuffle_partitions(maps: DataFrame) -> int:
    """Estimate the shuffle partition count from the row counts in ``build_dated_maps`` output.

    This bounds the size of each task's hash table and sort. AQE coalesces small partitions for
    free, but splits a large one into pieces that each add a file to every tournament in it.
    """
    n_rows = maps.agg(F.sum("n_rows")).first()[0] or 0
    return max(
        int(maps.sparkSession.conf.get(_SHUFFLE_PARTITIONS_SETTING)),
        n_rows // _ROWS_PER_PARTITION,
    )
