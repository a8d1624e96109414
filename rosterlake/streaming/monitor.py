"""Hourly data quality metrics for the stat change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterlake.config import DEFAULT_SCORING, ScoringRules
from rosterlake.functions.scoring import compute_fantasy_score
from rosterlake.sinks.keyed import KeyedTable
from rosterlake.sources.league import League
from rosterlake.sources.schemas import BIGINT, TIMESTAMP, extend_schema, schema_of
from rosterlake.streaming.runner import start_job

HOURLY_SCHEMA = schema_of(
    hour_start=TIMESTAMP,
    n_changes=BIGINT,
    n_deletes=BIGINT,
    n_null_person=BIGINT,
    n_score_mismatch=BIGINT,
)


def monitor_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the metrics table: ``HOURLY_SCHEMA`` plus a ``day`` key (days since the epoch)."""
    schema = extend_schema(HOURLY_SCHEMA, day=BIGINT)
    return KeyedTable(spark, f"{folder}/feed_monitor", schema, ["day", "hour_start"])


def start_feed_monitor(
    feeds: League,
    folder: str,
    rules: ScoringRules = DEFAULT_SCORING,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates ``monitor_table``, deduplicating changes by ``change_id``."""
    is_delete = F.col("op") == "delete"
    is_score_mismatch = ~F.col("cached_fantasy_score").eqNullSafe(
        compute_fantasy_score(rules)
    )
    metrics = {
        "n_deletes": is_delete,
        "n_null_person": ~is_delete & F.col("person_id").isNull(),
        "n_score_mismatch": ~is_delete & is_score_mismatch,
    }
    hourly_df = (
        feeds["stat_change"]
        .select(
            "change_id",
            "changed_at",
            *(flag.alias(name) for name, flag in metrics.items()),
        )
        .dropDuplicates(["change_id"])
        .groupBy(F.window("changed_at", "1 hour"))
        .agg(
            F.count("*").alias("n_changes"),
            *(F.count_if(name).alias(name) for name in metrics),
        )
        .withColumn("hour_start", F.col("window.start"))
        .withColumn("day", F.unix_date(F.col("hour_start").cast("date")).cast(BIGINT))
    )
    table = monitor_table(hourly_df.sparkSession, folder)

    def upsert(batch_df: DataFrame, *_: object) -> None:
        table.replace(batch_df)

    return start_job("feed_monitor", hourly_df, folder, upsert, interval)
