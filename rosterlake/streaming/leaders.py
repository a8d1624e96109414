"""Streaming job that maintains the top-scoring players for each week."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterlake.config import DEFAULT_SCOPE, Scope
from rosterlake.functions.predicates import all_not_null
from rosterlake.operators.ordering import top_n_per_group
from rosterlake.sinks.keyed import KeyedTable
from rosterlake.sources.league import League
from rosterlake.sources.schemas import BIGINT, DOUBLE, STRING, extend_schema, schema_of
from rosterlake.star.fact import fact_rows, has_week
from rosterlake.star.schemas import WEEK
from rosterlake.storage import ScratchSpace
from rosterlake.streaming.runner import start_job

_WEEK_SCHEMA = schema_of(region=STRING, stage_id=BIGINT, week_number=BIGINT)
_PLAYER_COLUMNS = {"fk_player": BIGINT, "maps": BIGINT, "total_score": DOUBLE}


def leaders_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the weekly leaders table, ranked by ``place`` with ties broken by lowest player id."""
    schema = extend_schema(_WEEK_SCHEMA, place=BIGINT, **_PLAYER_COLUMNS)
    return KeyedTable(spark, f"{folder}/weekly_leaders", schema, WEEK)


def start_weekly_leaders(
    feeds: League,
    league: League,
    folder: str,
    scope: Scope = DEFAULT_SCOPE,
    places: int = 10,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates ``leaders_table``, re-ranking only the weeks in each batch.

    Totals are stored for all players because scores can be negative, so a leader can drop below
    a player whose total has not changed. The totals table is the only state. Each micro-batch is
    joined as a static DataFrame, so adaptive query execution can handle skew on the map id.
    """
    spark = feeds["player_map_stats"].sparkSession
    schema = extend_schema(_WEEK_SCHEMA, **_PLAYER_COLUMNS)
    totals = KeyedTable(spark, f"{folder}/weekly_totals", schema, [*WEEK, "fk_player"])
    leaders = leaders_table(spark, folder)

    def update_leaders(
        batch_df: DataFrame, batch_id: int, scratch: ScratchSpace
    ) -> None:
        delta_df = scratch.store(
            fact_rows(league.replacing(player_map_stats=batch_df), scope)
            .filter(has_week() & all_not_null("fantasy_score"))
            .groupBy("region", *totals.key)
            .agg(
                F.count("*").alias("maps"), F.sum("fantasy_score").alias("total_score")
            )
        )
        if not totals.has_batch(batch_id):
            combined_df = totals.lookup(delta_df).unionByName(delta_df)
            sums = [F.sum(name).alias(name) for name in ("maps", "total_score")]
            totals.replace(
                combined_df.groupBy("region", *totals.key).agg(*sums), batch=batch_id
            )
        rank_order = [F.desc("total_score"), F.asc("fk_player")]
        leaders.replace(
            top_n_per_group(
                totals.lookup(delta_df.select(*WEEK)), WEEK, rank_order, places
            )
        )

    required_columns = [
        "match_map_id",
        "person_id",
        "cached_fantasy_score",
        "match_start_date",
    ]
    stats_df = feeds["player_map_stats"].select(*required_columns)
    return start_job("weekly_leaders", stats_df, folder, update_leaders, interval)
