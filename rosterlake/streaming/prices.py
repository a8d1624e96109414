"""Streaming job that upserts current weekly prices from publications and revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterlake.operators.frames import union_by_name
from rosterlake.sinks.keyed import KeyedTable
from rosterlake.sources.league import League
from rosterlake.sources.schemas import DOUBLE, SCHEMAS, TIMESTAMP, extend_schema
from rosterlake.star.prices import (
    PRICE_KEY,
    publication_sort_key,
    filter_valid_publications,
)
from rosterlake.star.schemas import WEEK
from rosterlake.streaming.runner import start_job

_SCHEMA = extend_schema(
    SCHEMAS["player_price"], opening_price=DOUBLE, opened_at=TIMESTAMP
)


def current_price_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of latest and opening prices for each person and week."""
    return KeyedTable(spark, f"{folder}/current_price", _SCHEMA, [*WEEK, "person_id"])


def start_price_upsert(
    feeds: League, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts price publications into ``current_price_table``.

    Each batch is merged with the stored earliest and latest publications. Duplicates cannot change
    either one, so the upsert is idempotent and needs no streaming state.
    """
    publications_df = filter_valid_publications(feeds["player_price"])
    table = current_price_table(publications_df.sparkSession, folder)

    def upsert(batch_df: DataFrame, *_: object) -> None:
        existing_df = table.lookup(batch_df)
        opening_prices_df = existing_df.selectExpr(
            *PRICE_KEY, "opening_price AS price", "opened_at AS published_at"
        )
        merged_df = (
            union_by_name(
                [batch_df, existing_df.select(*batch_df.columns), opening_prices_df]
            )
            .groupBy(*PRICE_KEY)
            .agg(
                F.min(publication_sort_key()).alias("first"),
                F.max(publication_sort_key()).alias("last"),
            )
            .selectExpr(
                *PRICE_KEY,
                "last.*",
                "first.price AS opening_price",
                "first.published_at AS opened_at",
            )
        )
        table.replace(merged_df)

    return start_job("price_upsert", publications_df, folder, upsert, interval)
