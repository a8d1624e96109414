"""Full refresh: build six dimensions and one partitioned fact table from nine source tables."""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.config import DEFAULT_SCOPE, NO_VARIANTS, Scope, BuildVariants
from rosterlake.functions.results import total
from rosterlake.operators.frames import union_by_name
from rosterlake.operators.joins import broadcast_dimension
from rosterlake.parallel import run_concurrently
from rosterlake.plans.derived import get_derivable_tables, write_derived_tables
from rosterlake.sinks.warehouse import Warehouse, relative_path
from rosterlake.sources.league import League
from rosterlake.sources.schemas import SOURCE_SCHEMAS
from rosterlake.star.dimensions import (
    build_week_dimension_rows,
    assign_week_ids,
    build_static_dimensions,
)
from rosterlake.star.fact import (
    fact_rows,
    kept,
    to_published_fact,
    scope_rules,
    count_stat_rows,
)
from rosterlake.star.schemas import (
    FACT,
    FACT_DETAIL,
    FACT_PARTITIONING,
    PRICE_FACT,
    WEEK,
)
from rosterlake.star.views import assign_surrogate_ids, with_surrogate_keys
from rosterlake.storage import ScratchSpace, materialize

log = logging.getLogger(__name__)

_STATS_TABLE = "player_map_stats"


@dataclass(frozen=True)
class BuildReport:
    """Row counts for a build: read per source, dropped per filter and written per table."""

    source_rows: dict[str, int]
    dropped_rows: dict[str, int]
    table_rows: dict[str, int]
    fact_partitions: int
    rows_without_week: int

    @property
    def non_players(self) -> int:
        """The number of person records excluded from the player dimension."""
        return self.source_rows["person"] - self.table_rows["dim_player"]


class StarPlan:
    """The star schema tables and row count report for a build.

    One column-pruned aggregation over the stat rows provides the weeks and all fact table counts.
    The stat table is then read in full only once, when the fact table is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        league: League,
        scope: Scope = DEFAULT_SCOPE,
        variants: BuildVariants = NO_VARIANTS,
    ):
        self.spark = spark
        self.league = league
        self.scope = scope
        self.variants = variants
        self._census = materialize(count_stat_rows(league, scope, variants))
        self._rows = fact_rows(league, scope, variants)

    def store_rows(self, scratch: ScratchSpace) -> DataFrame:
        """Materialize the fact rows so that downstream tables can reuse them."""
        self._rows = scratch.store(self._rows.select(*FACT_DETAIL))
        return self._rows

    def fact_and_weeks(self) -> dict[str, DataFrame]:
        """Return the fact table and the week dimension, keyed by table name."""
        weeks = assign_week_ids(kept(self._census))
        fact = to_published_fact(self._rows, broadcast_dimension(weeks))
        return {"dim_time": build_week_dimension_rows(self.league, weeks), FACT: fact}

    def tables(self) -> dict[str, DataFrame]:
        """Return all seven star schema tables, keyed by table name."""
        tables = (
            build_static_dimensions(self.spark, self.league) | self.fact_and_weeks()
        )
        if self.variants.surrogate_keys:
            tables |= assign_surrogate_ids(tables)
            tables[FACT] = with_surrogate_keys(tables[FACT], tables)
        return tables

    def partitions(self) -> DataFrame:
        """Return the region and tournament of each fact table partition."""
        return kept(self._census).select(*FACT_PARTITIONING).distinct()

    def report(self) -> BuildReport:
        """Count the rows of all inputs and outputs, without building the fact table."""
        dimensions = build_static_dimensions(self.spark, self.league)
        tables = {
            name: self.league[name] for name in SOURCE_SCHEMAS if name != _STATS_TABLE
        } | dimensions
        labelled = union_by_name(
            df.select(F.lit(name).alias("name")) for name, df in tables.items()
        )
        row_counts = dict.fromkeys(tables, 0) | dict(
            labelled.groupBy("name").count().collect()
        )
        metrics = self._census.groupBy("drop_reason").agg(
            F.sum("n_rows").alias("rows"),
            total("n_rows", where=F.isnull("week_number")).alias("undated"),
            F.count_distinct(*WEEK).alias("weeks"),
            F.count_distinct(*FACT_PARTITIONING).alias("partitions"),
        )
        metrics_by_reason = {row.drop_reason: row for row in metrics.collect()}
        row_counts[_STATS_TABLE] = sum(row.rows for row in metrics_by_reason.values())

        def get_count(metric: str, reason: str | None = None) -> int:
            return (
                metrics_by_reason[reason][metric] if reason in metrics_by_reason else 0
            )

        return BuildReport(
            source_rows={name: row_counts[name] for name in SOURCE_SCHEMAS},
            dropped_rows={
                reason: get_count("rows", reason) for reason in scope_rules(self.scope)
            },
            table_rows={name: row_counts[name] for name in dimensions}
            | {"dim_time": get_count("weeks"), FACT: get_count("rows")},
            fact_partitions=get_count("partitions"),
            rows_without_week=get_count("undated"),
        )


def build_warehouse(
    spark: SparkSession,
    league: League,
    output_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    dry_run: bool = False,
    variants: BuildVariants = NO_VARIANTS,
    derived: Collection[str] = (),
) -> BuildReport:
    """Build the warehouse in ``output_dir``, overwriting any existing one.

    The requested ``derived`` tables are also written, along with any the warehouse already had.
    A dry run fully evaluates the seven star schema tables, so it raises the same errors, but does
    not modify ``output_dir``. To recover from an interrupted build, rerun it.
    """
    if derived and variants != NO_VARIANTS:
        raise ValueError("derived tables cannot be combined with variants")
    log.info("building %s with %s", output_dir, scope)
    # Opening a source validates its schema, so open them all up front to fail fast.
    league.open_together(
        *SOURCE_SCHEMAS, *(["player_price"] if PRICE_FACT in derived else [])
    )
    plan = StarPlan(spark, league, scope, variants)
    warehouse = Warehouse(spark, output_dir)

    def write_tables() -> None:
        if dry_run:
            tables = plan.tables()
            run_concurrently(
                spark,
                tables,
                lambda name: tables[name].write.save(None, "noop", "append"),
            )
            return
        derivable_tables = get_derivable_tables(
            league, {*derived, *warehouse.derived()}
        )
        with ScratchSpace(spark) as scratch:
            fact = (
                plan.store_rows(scratch)
                if derivable_tables and variants == NO_VARIANTS
                else None
            )
            warehouse.replace(plan.tables(), scope, variants, plan.partitions())
            if fact is not None:
                write_derived_tables(warehouse, league, derivable_tables, fact)

    steps = {"write": write_tables, "report": plan.report}
    report = run_concurrently(spark, steps, lambda step: steps[step]())["report"]
    _log_report(report, "would write" if dry_run else "wrote")
    return report


def _log_report(report: BuildReport, verb: str) -> None:
    for source, n_rows in report.source_rows.items():
        log.info("read %s: %d rows", source, n_rows)
    for reason, n_rows in report.dropped_rows.items():
        log.info("dropped for %s: %d stat rows", reason, n_rows)
    log.info("left out of dim_player: %d persons", report.non_players)
    for table, n_rows in report.table_rows.items():
        log.info("%s %s: %d rows", verb, relative_path(table), n_rows)
    log.info("fact partitions: %d", report.fact_partitions)
    if report.rows_without_week:
        log.warning(
            "%d fact rows have no week and keep a null fk_time",
            report.rows_without_week,
        )
