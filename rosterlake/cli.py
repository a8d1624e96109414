"""Build and maintain a fantasy league warehouse, and run reports on the league's data."""

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from rosterlake.analytics.stored import REPORTS, stored_report
from rosterlake.catalog import get_all_queries
from rosterlake.config import DEFAULT_SCOPE, Scope, BuildVariants, parse_regions
from rosterlake.plans.build import build_warehouse
from rosterlake.plans.derived import write_derived_tables
from rosterlake.plans.merge import merge_changes
from rosterlake.plans.reconcile import find_outdated_tournaments
from rosterlake.plans.refresh import (
    ingest_changes,
    refresh_from_source,
    refresh_tournaments,
)
from rosterlake.plans.team_matches import (
    build_team_matches,
    refresh_team_matches,
    team_match_table,
)
from rosterlake.session import get_session
from rosterlake.sinks.keyed import VersionedTable
from rosterlake.sinks.table import ForeignTableError, write_tables
from rosterlake.sinks.warehouse import Warehouse, WarehouseNotReadyError
from rosterlake.sources.conform import SourceError
from rosterlake.sources.database import Database, read_database
from rosterlake.sources.league import League, read_checked_league
from rosterlake.sources.schemas import CHANGE_LOGS, PLAY_TABLES, TEAM_HOME
from rosterlake.sources.staging import SOURCE_TABLES, stage_sources
from rosterlake.star.schemas import (
    DERIVED_SCHEMAS,
    PRICE_FACT,
    TEAM_MATCH_FACT,
    TIMELINE,
)
from rosterlake.storage import ScratchSpace, is_same_location
from rosterlake.streaming import changes, fact, form, leaders, monitor, prices
from rosterlake.streaming.runner import read_feeds

log = logging.getLogger("rosterlake")

# Errors with self-explanatory messages, logged without a traceback.
_USER_FACING_ERRORS = (
    AnalysisException,
    ForeignTableError,
    SourceError,
    SparkRuntimeException,
    WarehouseNotReadyError,
)

# League streams join to the league's static tables; feed streams need only a feed.
_LEAGUE_STREAMS = {
    "fact-ingest": fact.start_fact_ingest,
    "recurring-ingest": changes.start_recurring_ingest,
    "weekly-leaders": leaders.start_weekly_leaders,
    "recent-form": form.start_recent_form,
}
_FEED_STREAMS = {
    "live-scoreboard": changes.start_live_scoreboard,
    "price-upsert": prices.start_price_upsert,
    "feed-monitor": monitor.start_feed_monitor,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.WARNING if options.quiet else logging.INFO)
    try:
        options.run(spark or get_session(options.master), options)
    except _USER_FACING_ERRORS as exc:
        log.error("%s", exc)
        return 1
    return 0


def _extract(spark: SparkSession, options: Namespace) -> None:
    """Check the nine source tables and stage a copy of them as Parquet."""
    if options.source_dir and is_same_location(
        spark, options.source_dir, options.output_dir
    ):
        raise SourceError(
            "the staged copy would overwrite its sources: choose another folder"
        )
    stage_sources(spark, _read_live_league(spark, options), options.output_dir)


def _build(spark: SparkSession, options: Namespace) -> None:
    """Build the star schema, in place of any earlier one."""
    variants = BuildVariants(
        options.surrogate_keys, options.one_week_brackets, options.region_from_team
    )
    derived_tables = list(DERIVED_SCHEMAS) if options.with_derived else []
    with _league_snapshot(
        spark, options, *[TEAM_HOME] * variants.region_from_team
    ) as league:
        build_warehouse(
            spark,
            league,
            options.output_dir,
            _build_scope(options),
            options.dry_run,
            variants,
            derived_tables,
        )


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Rebuild some tournaments of a warehouse from the sources as they are now."""
    warehouse = Warehouse(spark, options.output_dir)
    if options.tournaments:
        with ScratchSpace(spark) as scratch:
            source = options.source_dir or _build_database_config(options)
            refresh_from_source(
                warehouse, source, options.tournaments, scratch.new_path()
            )
        return
    with _league_snapshot(spark, options) as league:
        refresh_tournaments(
            warehouse, league, find_outdated_tournaments(warehouse, league)
        )


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the tournaments of a warehouse that the change logs touch."""
    snapshot = read_checked_league(spark, options.source_dir)
    ingest_changes(Warehouse(spark, options.output_dir), snapshot, options.tables)


def _derive(spark: SparkSession, options: Namespace) -> None:
    """Add this derived table to a warehouse, or write it again."""
    league = read_checked_league(spark, options.source_dir)
    write_derived_tables(Warehouse(spark, options.output_dir), league, [options.table])


def _merge_team_matches(spark: SparkSession, options: Namespace) -> None:
    """Update a team-per-match table of its own from the change logs; it is made on first use."""
    league = read_checked_league(spark, options.source_dir)
    table = team_match_table(spark, options.output_dir)
    if not table.is_loaded():
        build_team_matches(table, league, _build_scope(options))
    refresh_team_matches(table, league, _build_scope(options))


def _merge_stats(spark: SparkSession, options: Namespace) -> None:
    """Merge the stat change log into a stored copy of the stat table, made on first use."""
    league = read_checked_league(spark, options.source_dir)
    table = VersionedTable(
        spark, f"{options.output_dir}/player_map_stats", "player_map_stats"
    )
    if not table.is_loaded():
        table.load(league["player_map_stats"])
    merge_changes(table, league["stat_change"])


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Start or resume a streaming job."""
    feeds = read_feeds(
        spark, options.feed_dir or options.source_dir, options.files_per_batch
    )
    if options.job in _FEED_STREAMS:
        query = _FEED_STREAMS[options.job](
            feeds, options.output_dir, interval=options.interval
        )
    else:
        league = read_checked_league(spark, options.source_dir)
        start_stream = _LEAGUE_STREAMS[options.job]
        query = start_stream(
            feeds, league, options.output_dir, interval=options.interval
        )
    query.awaitTermination()


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a report, an audit or a model by name, on the sources or on a warehouse."""
    if options.source_dir:
        result = get_all_queries()[options.name](spark, options.source_dir)
    elif options.name in REPORTS:
        result = stored_report(Warehouse(spark, options.warehouse_dir), options.name)
    else:
        raise SourceError(
            f"{options.name} needs the sources; a warehouse has {', '.join(REPORTS)}"
        )
    _write_or_show(options.name, result, options)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL statement on the tables of a warehouse."""
    Warehouse(spark, options.warehouse_dir).create_views()
    _write_or_show("result", spark.sql(options.statement), options)


def _write_or_show(name: str, result: DataFrame, options: Namespace) -> None:
    if options.output_dir:
        write_tables(result.sparkSession, options.output_dir, {name: result})
    else:
        result.show()


def _build_scope(options: Namespace) -> Scope:
    return Scope(regions=options.regions, complete_only=options.filter_complete_only)


def _read_live_league(spark: SparkSession, options: Namespace) -> League:
    if options.source_dir:
        return read_checked_league(spark, options.source_dir)
    return read_database(spark, _build_database_config(options))


def _build_database_config(options: Namespace) -> Database:
    url = options.database_url or os.environ.get("DATABASE_URL")
    return Database(url, portions=options.connections)


@contextmanager
def _league_snapshot(
    spark: SparkSession, options: Namespace, *also: str
) -> Iterator[League]:
    """Yield the sources, staging database tables first so they cannot change during the job."""
    league = _read_live_league(spark, options)
    with ScratchSpace(spark) as scratch:
        if not options.source_dir:
            league = stage_sources(
                spark, league, scratch.new_path(), [*SOURCE_TABLES, *also]
            )
        yield league


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rosterlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    common_args = ArgumentParser(add_help=False)
    common_args.add_argument(
        "--master", help="Spark master; by default the submitted or a local one"
    )
    common_args.add_argument(
        "--quiet", action="store_true", help="log warnings and errors only"
    )
    file_args = ArgumentParser(add_help=False)
    file_args.add_argument(
        "--source-dir", required=True, help="folder of <table>.parquet sources"
    )
    source_args = ArgumentParser(add_help=False)
    source_group = source_args.add_mutually_exclusive_group()
    source_group.add_argument("--source-dir", help="folder of <table>.parquet sources")
    source_group.add_argument(
        "--database-url", help="JDBC or postgresql:// URL; else $DATABASE_URL"
    )
    source_args.add_argument(
        "--connections", type=int, default=8, help="per database table"
    )
    target_args = ArgumentParser(add_help=False)
    target_args.add_argument(
        "--output-dir", required=True, help="folder that the job writes to"
    )
    result_args = ArgumentParser(add_help=False)
    result_args.add_argument(
        "--output-dir", help="write the result there instead of previewing it"
    )
    scope_args = ArgumentParser(add_help=False)
    scope_args.add_argument(
        "--regions",
        type=parse_regions,
        default=DEFAULT_SCOPE.regions,
        help="for example NA,EMEA",
    )
    scope_args.add_argument(
        "--filter-complete-only", action="store_true", help="skip unfinished maps"
    )

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=[*parents, common_args],
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("extract", _extract, source_args, target_args)
    build_parser = add_command("build", _build, source_args, target_args, scope_args)
    for flag, help_text in {
        "--dry-run": "compute and report, write nothing",
        "--with-derived": "also write team matches, prices and the player timeline",
        "--surrogate-keys": "number players, teams, maps and heroes from 1",
        "--one-week-brackets": "count a whole playoff bracket as one week",
        "--region-from-team": "file global tournaments under each team's home region",
    }.items():
        build_parser.add_argument(flag, action="store_true", help=help_text)
    add_command("refresh", _refresh, source_args, target_args).add_argument(
        "--tournaments",
        type=int,
        nargs="+",
        metavar="ID",
        help="by default those that differ",
    )
    add_command("ingest", _ingest, file_args, target_args).add_argument(
        "--tables",
        nargs="+",
        choices=CHANGE_LOGS,
        default=PLAY_TABLES,
        help="whose logs to apply",
    )
    derived_tables = {
        "team-matches": TEAM_MATCH_FACT,
        "prices": PRICE_FACT,
        "timeline": TIMELINE,
    }
    for name, table in derived_tables.items():
        add_command(name, _derive, file_args, target_args).set_defaults(table=table)
    add_command(
        "merge-team-matches", _merge_team_matches, file_args, target_args, scope_args
    )
    add_command("merge-stats", _merge_stats, file_args, target_args)
    stream_parser = add_command("stream", _stream, file_args, target_args)
    stream_parser.add_argument("job", choices=[*_LEAGUE_STREAMS, *_FEED_STREAMS])
    stream_parser.add_argument(
        "--feed-dir", help="folder where files arrive; by default the sources"
    )
    stream_parser.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and end"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    query_parser = add_command("query", _query, result_args)
    query_parser.add_argument(
        "name",
        choices=sorted(get_all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_source_group = query_parser.add_mutually_exclusive_group(required=True)
    query_source_group.add_argument(
        "--source-dir", help="folder of <table>.parquet sources"
    )
    query_source_group.add_argument(
        "--warehouse-dir", help="a warehouse built --with-derived"
    )
    sql_parser = add_command("sql", _sql, result_args)
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--warehouse-dir", required=True)
    return parser
