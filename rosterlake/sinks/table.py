"""A Parquet table with a declared schema.

Data is only replaced through Spark's overwrite modes, within the table's own directory, and only
if this library created that directory. A table supports one writer at a time.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterlake import storage
from rosterlake.operators.frames import create_empty_df
from rosterlake.operators.joins import pruning_semi_join, estimate_size_bytes
from rosterlake.parallel import run_concurrently

_STATIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

# On a mounted disk Hadoop writes a checksum file for each file, which costs as much to create as a
# small data file. Parquet pages have their own checksums, which are verified on read.
_NO_CHECKSUM_FILE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_PAGE_CHECKSUM_OPTIONS = {"parquet.page.verify-checksum.enabled": "true"}

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_LISTING_TASKS_PER_CORE = 4

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Files of at least this size are not worth compacting.
_SMALL_FILE_THRESHOLD_BYTES = 8 << 20


class ForeignTableError(RuntimeError):
    """Raised when a table's path already exists but was not written by this library."""


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table defined by its path, schema and partition columns.

    ``partition_values`` arguments are DataFrames with the last partition column, which is numeric.
    If ``gathered`` is false, writes skip the shuffle and each task adds one file per partition.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    gathered: bool = True

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return storage.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read with the declared schema, which preserves partition types and allows empty tables."""
        return self._scan().select(*self.schema.names)

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read() if self.exists() else create_empty_df(self.spark, self.schema)
        )

    def read_where(self, partition_values: DataFrame) -> DataFrame:
        """Read the rows matching ``partition_values``, pruning all other partitions."""
        return pruning_semi_join(self.read(), partition_values, self.partition_by[-1])

    def has_only_partitions(self, partitions: DataFrame) -> bool:
        """Return whether the table exists and each partition is non-empty and in ``partitions``."""
        if not self.exists():
            return False
        pattern = "/".join(f"{column}=*" for column in self.partition_by)
        matched_partitions = (
            self._files().select(*self.partition_by).intersect(partitions)
        )
        return matched_partitions.count() == storage.count_entries(
            self.spark, self.path, pattern
        )

    def file_digest(self) -> Row:
        """Return a digest that changes when any data file is added or removed."""
        return (
            self._files().agg(F.count("*"), F.bit_xor(F.xxhash64("file_path"))).first()
        )

    def claim(self) -> None:
        """Mark an unused path as owned by this library. Called before every write."""
        owner_marker = f"{self.state_folder}/owner"
        if storage.exists(self.spark, owner_marker):
            return
        if self.exists():
            raise ForeignTableError(
                f"{self.path} was not written by rosterlake: choose another folder"
            )
        storage.write_note(self.spark, owner_marker, "rosterlake")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, discarding all old partitions and any pending rewrite."""
        if storage.exists(self.spark, self._pending_note):
            storage.write_note(self.spark, self._pending_note, "")
        self._write(df, "static")

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files."""
        self._write(df, "static", mode="append")

    def write_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, once all rows have been computed."""
        self._write(df, "dynamic" if self.exists() else "static")

    def overwrite_where(self, df: DataFrame, partition_values: DataFrame) -> None:
        """Replace the data for ``partition_values`` with ``df``.

        A dynamic overwrite skips partitions that receive no rows, so those are truncated
        afterwards. ``df`` is read twice and should be materialized.
        """
        stale_folders = (
            self._folders_without(df, partition_values) if self.exists() else []
        )
        self.write_partitions(df)
        run_concurrently(self.spark, stale_folders, self._overwrite_with_nothing)

    def rewrite(self, df: DataFrame, partition_values: DataFrame | None = None) -> None:
        """Overwrite the table, or the partitions present in ``df``, with rows derived from it.

        An interrupted write would destroy the only copy of these rows. They are first staged next
        to the table with a pending marker, so that ``recover`` can complete the write.
        Partitions matching ``partition_values`` that receive no rows are truncated.
        """
        self._staging.overwrite(df)
        stale_folders = (
            []
            if partition_values is None
            else self._folders_without(self._staging.read(), partition_values)
        )
        storage.write_note(
            self.spark, self._pending_note, json.dumps({"rows": self._staging.path})
        )
        self.recover()
        run_concurrently(self.spark, stale_folders, self._overwrite_with_nothing)
        self._staging.overwrite(create_empty_df(self.spark, self.schema))

    def recover(self) -> None:
        """Complete a pending ``rewrite``. Writers call this before reading the table.

        There is one staging location, so data left by an interruption stays until the next rewrite.
        """
        pending_json = storage.read_marker(self.spark, self._pending_note)
        if not pending_json:
            return
        staged_df = self.spark.read.schema(self.schema).parquet(
            json.loads(pending_json)["rows"]
        )
        self._write(staged_df, "dynamic" if self.partition_by else "static")
        storage.write_note(self.spark, self._pending_note, "")

    def compact(self, partition_values: DataFrame, spare_files: int) -> None:
        """Compact matching partitions with at least ``spare_files`` excess files for their size."""
        excess_files = F.count("*") - F.ceil(
            F.sum("file_size") / _SMALL_FILE_THRESHOLD_BYTES
        )
        partitions = (
            self._files(partition_values)
            .groupBy(*self.partition_by)
            .agg(excess_files.alias("surplus"))
        )
        partitions = storage.materialize(
            partitions.filter(F.col("surplus") >= spare_files)
        )
        if not partitions.isEmpty():
            self.rewrite(self.read_where(partitions))

    @property
    def state_folder(self) -> str:
        """The metadata directory, located outside the table so that it survives overwrites."""
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        return f"{parent}{separator}_state/{name}"

    @property
    def _pending_note(self) -> str:
        return f"{self.state_folder}/pending.json"

    @property
    def _staging(self) -> "ParquetTable":
        return ParquetTable(self.spark, f"{self.state_folder}/staged", self.schema)

    def _scan(self) -> DataFrame:
        return (
            self._reader()
            .options(**_PAGE_CHECKSUM_OPTIONS)
            .schema(self.schema)
            .parquet(self.path)
        )

    def _reader(self) -> DataFrameReader:
        """Return a reader that lists many directories per task, unless the session overrides it."""
        if self.partition_by and not self.spark.conf.get(
            _LISTING_PARALLELISM_SETTING, None
        ):
            cores = self.spark.sparkContext.defaultParallelism
            self.spark.conf.set(
                _LISTING_PARALLELISM_SETTING, _LISTING_TASKS_PER_CORE * cores
            )
        return self.spark.read

    def _files(self, partition_values: DataFrame | None = None) -> DataFrame:
        """List the data files and their partitions without opening any file."""
        partition_ddl = [
            f"{name} {self.schema[name].dataType.simpleString()}"
            for name in self.partition_by
        ]
        listing_df = self._reader().load(
            self.path, "binaryFile", ", ".join([_BINARY_FILE_SCHEMA, *partition_ddl])
        )
        if not estimate_size_bytes(listing_df):
            # With no files Spark discovers no partition columns, and binaryFile would reject them.
            listing_df = self._scan()
        files = listing_df.select(
            *self.partition_by, "_metadata.file_path", "_metadata.file_size"
        )
        if partition_values is not None:
            files = pruning_semi_join(files, partition_values, self.partition_by[-1])
        return files

    def _write(
        self, df: DataFrame, overwrite_mode: str, mode: str = "overwrite"
    ) -> None:
        self.claim()
        df = df.select(*self.schema.names)
        if self.partition_by and self.gathered:
            # Rebalancing gives a small partition one file and spreads a large one over many tasks.
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.mode(mode).option("partitionOverwriteMode", overwrite_mode)
        if mode == "append":
            writer = writer.options(**_NO_CHECKSUM_FILE_OPTIONS)
        writer.partitionBy(*self.partition_by).parquet(self.path)

    def _folders_without(self, df: DataFrame, partition_values: DataFrame) -> list[str]:
        """Return the partition directories for ``partition_values`` that have no rows in ``df``."""
        incoming_partitions = df.select(*self.partition_by).distinct()
        stale_files = self._files(partition_values).join(
            incoming_partitions, list(self.partition_by), "left_anti"
        )
        folders = stale_files.select(F.regexp_replace("file_path", "/[^/]+$", ""))
        return [unquote(folder) for (folder,) in folders.distinct().collect()]

    def _overwrite_with_nothing(self, folder: str) -> None:
        # Unlike an unpartitioned write, an empty partitioned write creates no data file.
        writer = create_empty_df(self.spark, self.schema).write.partitionBy(
            *self.partition_by
        )
        writer.options(**_STATIC_OVERWRITE_OPTIONS).mode("overwrite").parquet(folder)


def write_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write each DataFrame to ``<folder>/<name>.parquet`` and return the written tables."""

    def write_table(name: str) -> DataFrame:
        table = ParquetTable(spark, f"{folder}/{name}.parquet", tables[name].schema)
        table.overwrite(tables[name])
        return table.read()

    return run_concurrently(spark, tables, write_table)
