"""Helpers for reading feeds as streams and running ``foreachBatch`` jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterlake.operators.frames import union_by_name
from rosterlake.sources.conform import SourceError, conform_to_schema
from rosterlake.sources.league import League, read_league, table_path
from rosterlake.sources.schemas import SCHEMAS
from rosterlake.storage import ScratchSpace, exists


def read_feeds(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> League:
    """Read each table in ``folder`` as a stream of the Parquet files in ``<table>.parquet``."""
    if not exists(spark, folder):
        raise SourceError(f"the feed folder {folder} does not exist")

    def read_feed(table: str) -> DataFrame:
        _validate_feed_schema(spark, folder, table)
        reader = spark.readStream.schema(SCHEMAS[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob pattern so the path can match either a single file or a directory.
        return reader.parquet(f"{folder}/{{{table}.parquet}}")

    return League(read_feed)


def _validate_feed_schema(spark: SparkSession, folder: str, table: str) -> None:
    """Validate the schema so missing columns are not read as nulls. Empty feeds are skipped."""
    path = table_path(folder, table)
    if exists(spark, path) and read_league(spark, folder)[table].inputFiles():
        conform_to_schema(spark.read.parquet(path), table, SCHEMAS[table])


def union_feeds(feeds: League, *tables: str) -> DataFrame:
    """Union several feeds into one stream so that they share a single checkpoint."""
    return union_by_name(
        feeds[table].withColumn("feed", F.lit(table)) for table in tables
    )


def select_feed(batch_df: DataFrame, table: str) -> DataFrame:
    """Select one feed's rows and columns from a ``union_feeds`` batch."""
    return batch_df.filter(F.col("feed") == table).select(*SCHEMAS[table].names)


def start_job(
    name: str,
    stream_df: DataFrame,
    folder: str,
    on_batch: Callable[[DataFrame, int, ScratchSpace], None],
    interval: str | None = None,
    stored: bool = True,
) -> StreamingQuery:
    """Start an update-mode query that calls ``on_batch(batch_df, batch_id, scratch)`` per batch.

    Checkpoints are written to ``folder``, alongside the job's tables. An interrupted batch is
    replayed with the same id and rows, so ``on_batch`` must be idempotent. Without an ``interval``
    such as ``"5 minutes"``, the query processes the available data and stops. Use ``stored=False``
    to skip materializing batches read directly from files, which are as fast to reread as a copy.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch avoids recomputation and moves it to the caller's session, where
        # adaptive query execution can handle skewed joins even if the stream is stateful.
        with ScratchSpace(spark) as scratch:
            on_batch(scratch.store(batch_df) if stored else batch_df, batch_id, scratch)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{folder}/_checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )
