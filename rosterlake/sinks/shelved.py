"""A bucketed table whose number of partition directories does not grow with the data."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterlake.operators.joins import get_broadcast_threshold
from rosterlake.sinks.table import ParquetTable
from rosterlake.sources.schemas import BIGINT, extend_schema
from rosterlake.storage import read_marker, write_note

# Use a prime so that evenly spaced ids are still distributed across all buckets.
NUM_BUCKETS = 31

_KEYS_PER_BLOCK = 64

# About 100 MB of entries. A larger index falls back to a shuffle join.
_MOST_BROADCAST_BLOCKS = 1 << 19


@dataclass(frozen=True)
class BucketedTable:
    """Like a ``ParquetTable``, but the last partition column is bucketed into ``shelf`` partitions.

    A single value may have only a few rows, which cost far less to process than creating, listing
    and opening a directory for them.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...]

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return self._table.exists()

    def read(self) -> DataFrame:
        """Read the table without its bucket column."""
        return self._table.read().drop("shelf")

    def read_shelves(self, partition_values: DataFrame) -> DataFrame:
        """Read the buckets for ``partition_values``, including rows with other values in them."""
        return self._table.read_where(self._shelved(partition_values)).drop("shelf")

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self._table.overwrite(self._shelved(rows))

    def overwrite_where(self, rows: DataFrame, partition_values: DataFrame) -> None:
        """Replace the data for ``partition_values`` with ``rows``, rewriting only their buckets."""
        table = self._table
        buckets = self._shelved(partition_values)
        table.recover()
        retained_df = table.read_where(buckets).join(
            partition_values, self.partition_by[-1], "left_anti"
        )
        table.rewrite(
            retained_df.unionByName(self._shelved(rows.select(*self.schema.names))),
            buckets,
        )

    @property
    def _table(self) -> ParquetTable:
        schema = extend_schema(self.schema, shelf=BIGINT)
        partition_cols = (*self.partition_by[:-1], "shelf")
        return ParquetTable(self.spark, self.path, schema, partition_cols)

    def _shelved(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "shelf", F.pmod(self.partition_by[-1], F.lit(NUM_BUCKETS))
        )


class BucketIndex:
    """An index from ``key`` to bucket that uses three bytes per key so it can be broadcast.

    Keys are hashed into blocks and identified within a block by a short fingerprint. The few keys
    that collide share a bucket. No rows are lost, as writes and lookups use the same stored index.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        schema = StructType.fromDDL(
            "_block bigint, _marks array<short>, _shelves array<byte>"
        )
        self._table = ParquetTable(spark, path, schema)
        self._size_note = f"{self._table.state_folder}/blocks"
        self._key = F.col(key).cast(BIGINT)
        self._mark = F.shiftright(F.xxhash64(self._key), 48).cast("short")

    def overwrite(self, keys_df: DataFrame, bucket_by: str, n_keys: int) -> None:
        """Rebuild the index from the numeric ``bucket_by`` column. ``n_keys`` may be an estimate."""
        n_blocks = n_keys // _KEYS_PER_BLOCK + 1
        entries = keys_df.dropna(subset=bucket_by).select(
            self._block(n_blocks).alias("_block"),
            self._mark.alias("_marks"),
            F.pmod(bucket_by, F.lit(NUM_BUCKETS)).cast("byte").alias("_shelves"),
        )
        sorted_entries = F.sort_array(
            F.collect_list(F.struct("_marks", "_shelves"))
        ).alias("entries")
        # Repartition first: plain rows shuffle far fewer bytes than partially aggregated lists.
        blocks = entries.repartition("_block").groupBy("_block").agg(sorted_entries)
        self._table.overwrite(
            blocks.select("_block", "entries._marks", "entries._shelves")
        )
        write_note(self._table.spark, self._size_note, str(n_blocks))

    def shelved(self, rows: DataFrame, in_place: bool = False) -> DataFrame:
        """Add the bucket column ``shelf``. Null and unknown keys are also assigned a bucket.

        Set ``in_place`` when rows far outnumber keys, to avoid a shuffle at the cost of a broadcast.
        """
        blocks = self._table.read()
        n_blocks = int(read_marker(self._table.spark, self._size_note))
        if (
            in_place
            and get_broadcast_threshold(rows) >= 0
            and n_blocks <= _MOST_BROADCAST_BLOCKS
        ):
            blocks = F.broadcast(blocks)
        position = F.array_position("_marks", self._mark).cast("int") - 1
        bucket = F.coalesce(F.get("_shelves", position), F.lit(NUM_BUCKETS - 1)).cast(
            BIGINT
        )
        joined_df = rows.join(blocks, self._block(n_blocks) == F.col("_block"), "left")
        return joined_df.select(*rows.columns, bucket.alias("shelf"))

    def _block(self, n_blocks: int) -> Column:
        return F.pmod(F.hash(self._key).cast(BIGINT), F.lit(n_blocks))
