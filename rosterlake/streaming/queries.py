"""Query wrappers that run the streaming jobs on a directory of source tables.

Each function processes all available input, writes to a new directory on shared storage, and
returns the job's output as a DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.sinks.warehouse import Warehouse
from rosterlake.sources.league import read_checked_league
from rosterlake.star.schemas import FACT, FACT_PARTITIONING, WEEK
from rosterlake.storage import new_temp_path
from rosterlake.streaming import changes, fact, form, leaders, monitor, prices
from rosterlake.streaming.runner import read_feeds


def stream_fact_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append stat rows to a partitioned fact table, adding new weeks as they appear."""
    feeds = read_feeds(spark, data_dir)
    output_dir = new_temp_path(spark, "stream")
    league = read_checked_league(spark, data_dir)
    fact.start_fact_ingest(
        feeds, league, output_dir, with_lookups=False
    ).awaitTermination()
    columns = [
        "pms_id",
        "fk_player",
        "fk_team",
        "match_id",
        "fantasy_score",
        *FACT_PARTITIONING,
    ]
    return (
        fact.appended_fact_table(spark, output_dir)
        .read_or_empty()
        .select(*columns, *WEEK, "fk_time")
    )


def stream_recurring_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both change logs to the completed-map facts and aggregate by tournament and player."""
    feeds = read_feeds(spark, data_dir)
    output_dir = new_temp_path(spark, "stream")
    league = read_checked_league(spark, data_dir)
    changes.start_recurring_ingest(
        feeds, league, output_dir, with_lookups=False
    ).awaitTermination()
    return (
        Warehouse(spark, output_dir)
        .read(FACT)
        .groupBy("tournament_id", "fk_player", "region")
        .agg(
            F.count("*").alias("maps"),
            F.count_if("map_win").alias("maps_won"),
            F.sum("fantasy_score").alias("total_score"),
        )
    )


def stream_live_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain team totals for in-progress maps and mark them final when a map completes."""
    output_dir = new_temp_path(spark, "stream")
    changes.start_live_scoreboard(
        read_feeds(spark, data_dir), output_dir
    ).awaitTermination()
    return changes.scoreboard_table(spark, output_dir).read()


def stream_weekly_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the ten highest-scoring players for each week."""
    feeds = read_feeds(spark, data_dir)
    output_dir = new_temp_path(spark, "stream")
    league = read_checked_league(spark, data_dir)
    leaders.start_weekly_leaders(feeds, league, output_dir).awaitTermination()
    return leaders.leaders_table(spark, output_dir).read()


def stream_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each player's career average and rolling average over their last five maps."""
    feeds = read_feeds(spark, data_dir)
    output_dir = new_temp_path(spark, "stream")
    form.start_recent_form(
        feeds, read_checked_league(spark, data_dir), output_dir
    ).awaitTermination()
    return form.form_table(spark, output_dir).read().select(*form.FORM_SCHEMA.names)


def stream_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current and opening prices for each person and week."""
    output_dir = new_temp_path(spark, "stream")
    prices.start_price_upsert(
        read_feeds(spark, data_dir), output_dir
    ).awaitTermination()
    return prices.current_price_table(spark, output_dir).read().drop("opened_at")


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts of stat changes, deletes, null person ids and score mismatches."""
    output_dir = new_temp_path(spark, "stream")
    monitor.start_feed_monitor(
        read_feeds(spark, data_dir), output_dir
    ).awaitTermination()
    return (
        monitor.monitor_table(spark, output_dir)
        .read()
        .select(*monitor.HOURLY_SCHEMA.names)
    )
