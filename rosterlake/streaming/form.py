"""Incrementally update each player's career and recent averages from out-of-order stat rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from rosterlake.analytics.form import latest_maps
from rosterlake.config import DEFAULT_SCOPE, Scope
from rosterlake.operators.frames import union_by_name
from rosterlake.sinks.keyed import KeyedTable
from rosterlake.sources.league import League
from rosterlake.sources.schemas import (
    BIGINT,
    DOUBLE,
    TIMESTAMP,
    extend_schema,
    schema_of,
)
from rosterlake.star.fact import fact_rows
from rosterlake.storage import ScratchSpace
from rosterlake.streaming.runner import start_job

FORM_SCHEMA = schema_of(
    fk_player=BIGINT,
    career_maps=BIGINT,
    career_avg=DOUBLE,
    recent_avg=DOUBLE,
    last_pms_id=BIGINT,
)

_MAP_SCHEMA = schema_of(
    match_start=TIMESTAMP, match_map_id=BIGINT, pms_id=BIGINT, fantasy_score=DOUBLE
)


def form_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the form table: ``FORM_SCHEMA`` plus the state needed for incremental updates."""
    schema = extend_schema(
        FORM_SCHEMA, scored_maps=BIGINT, points=DOUBLE, latest=ArrayType(_MAP_SCHEMA)
    )
    return KeyedTable(spark, f"{folder}/recent_form", schema, ["fk_player"])


def start_recent_form(
    feeds: League,
    league: League,
    folder: str,
    scope: Scope = DEFAULT_SCOPE,
    n: int = 5,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream updates to ``form_table``, with ``recent_avg`` over each player's last ``n`` maps.

    The table serves as the state store. A stateful operator would process all rows of a skewed
    player key in one task, whereas sums and latest maps are reduced before the shuffle. The table
    records the last applied batch id, so replaying a batch is idempotent.
    """
    table = form_table(feeds["player_map_stats"].sparkSession, folder)

    def process_batch(stats: DataFrame, batch_id: int, scratch: ScratchSpace) -> None:
        if not table.has_batch(batch_id):
            fact = fact_rows(league.replacing(player_map_stats=stats), scope)
            new_rows = scratch.store(fact.select("fk_player", *_MAP_SCHEMA.names))
            table.replace(
                _update_form_state(table.lookup(new_rows), new_rows, n), batch=batch_id
            )

    required_cols = [
        "id",
        "match_map_id",
        "person_id",
        "cached_fantasy_score",
        "match_start_date",
    ]
    stats = feeds["player_map_stats"].select(*required_cols)
    return start_job("recent_form", stats, folder, process_batch, interval)


def _update_form_state(state: DataFrame, new_rows: DataFrame, n: int) -> DataFrame:
    sum_cols = ["career_maps", "scored_maps", "points"]
    increments = new_rows.selectExpr(
        "fk_player",
        "1L AS career_maps",
        "CAST(fantasy_score IS NOT NULL AS BIGINT) AS scored_maps",
        "fantasy_score AS points",
    )
    career_stats = (
        union_by_name([state.select("fk_player", *sum_cols), increments])
        .groupBy("fk_player")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .withColumn("career_avg", F.try_divide("points", "scored_maps"))
    )
    recent_stats = (
        latest_maps(
            union_by_name([state.select("fk_player", F.inline("latest")), new_rows]), n
        )
        .groupBy("fk_player")
        .agg(
            F.avg("fantasy_score").alias("recent_avg"),
            F.min_by("pms_id", "place").alias("last_pms_id"),
            F.collect_list(F.struct(*_MAP_SCHEMA.names)).alias("latest"),
        )
    )
    return career_stats.join(recent_stats, "fk_player")
