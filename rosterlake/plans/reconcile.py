"""Reconcile the warehouse against its sources to find outdated tournaments.

The source tables have no last-updated timestamp. Without a change log, comparing checksums is the
only way to determine what needs refreshing and avoid a full rebuild.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.regions import region_key
from rosterlake.functions.results import total
from rosterlake.operators.frames import union_by_name
from rosterlake.sinks.warehouse import Warehouse
from rosterlake.sources.league import League
from rosterlake.star.fact import fact_rows, has_week
from rosterlake.star.hierarchy import stages
from rosterlake.star.schemas import FACT, FACT_CONTENT, WEEK


def compare_tournaments(warehouse: Warehouse, league: League) -> DataFrame:
    """Return the stored row count, expected row count and ``status`` of each tournament.

    The status is ``current``, ``stale``, ``missing`` (source only) or ``obsolete`` (warehouse
    only). Each side is aggregated to a count and a sum of row hashes, which avoids joining the two
    fact tables. Rows are pre-aggregated by week before the stage attributes are joined.
    """
    warehouse.require_refreshable()
    stage_id = F.when(has_week(), F.col("stage_id"))
    stage_attrs = stages(league).withColumn("fk_region", region_key(F.col("region")))
    expected = fact_rows(league, warehouse.scope()).withColumn("stage_id", stage_id)
    expected = _aggregate_row_checksums(expected, *WEEK)
    expected = expected.join(
        stage_attrs.select("stage_id", _stage_hash()), "stage_id", "left"
    )
    weeks = warehouse.stored("dim_time").select(
        F.col("id").alias("fk_time"), *WEEK, _stage_hash()
    )
    stored = _aggregate_row_checksums(warehouse.stored(FACT), "fk_time").join(
        weeks, "fk_time", "left"
    )
    stored_rows = F.col("stored_rows")
    source_rows = F.col("source_rows")
    status = (
        F.when(stored_rows == 0, "missing")
        .when(source_rows == 0, "obsolete")
        .when((stored_rows == source_rows) & F.col("same_hashes"), "current")
        .otherwise("stale")
    )
    return (
        union_by_name(
            [
                _compute_week_hashes(stored, "stored"),
                _compute_week_hashes(expected, "source"),
            ]
        )
        .groupBy("tournament_id")
        .agg(
            total("stored_rows").alias("stored_rows"),
            total("source_rows").alias("source_rows"),
            (F.sum("stored") == F.sum("source")).alias("same_hashes"),
        )
        .select("tournament_id", "stored_rows", "source_rows", status.alias("status"))
    )


def find_outdated_tournaments(warehouse: Warehouse, league: League) -> DataFrame:
    """Return the ids for ``refresh_tournaments``, including any left by an interrupted refresh."""
    warehouse.table("dim_time").recover()
    comparison = compare_tournaments(warehouse, league)
    return comparison.filter(F.col("status") != "current").select("tournament_id")


def _stage_hash() -> Column:
    return _null_safe_hash(
        "stage_name", "stage_type", "tournament_id", "fk_region"
    ).alias("stage_hash")


def _aggregate_row_checksums(fact: DataFrame, *week_cols: str) -> DataFrame:
    row_hash = _checksum_term(*(name for name in FACT_CONTENT if name not in WEEK))
    agg_exprs = F.count("*").alias("n_rows"), F.sum(row_hash).alias("digest")
    return fact.groupBy("tournament_id", *week_cols).agg(*agg_exprs)


def _compute_week_hashes(checksums: DataFrame, side: str) -> DataFrame:
    week_cols = [*WEEK, "stage_hash"]
    return (
        checksums.groupBy("tournament_id", *week_cols)
        .agg(F.sum("n_rows").alias(f"{side}_rows"), F.sum("digest").alias("digest"))
        .select(
            "tournament_id",
            f"{side}_rows",
            _checksum_term(*week_cols, "digest").alias(side),
        )
    )


def _checksum_term(*columns: str) -> Column:
    # Cast to decimal so that summing the hashes does not overflow.
    return _null_safe_hash(*columns).cast("decimal(28, 0)")


def _null_safe_hash(*columns: str) -> Column:
    # xxhash64 skips nulls, so also hash a null flag for each column.
    return F.xxhash64(*columns, *map(F.isnull, columns))
