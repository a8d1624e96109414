"""Lookup strategies for the stat table, which is too large to scan on every refresh."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from rosterlake.operators.frames import with_session_settings
from rosterlake.operators.sieve import bloom_semi_join
from rosterlake.parallel import run_concurrently
from rosterlake.sinks.keyed import KeyedTable
from rosterlake.sinks.shelved import NUM_BUCKETS, BucketIndex
from rosterlake.sinks.table import ParquetTable
from rosterlake.sources.league import League
from rosterlake.sources.schemas import BIGINT, SOURCE_SCHEMAS, extend_schema, schema_of
from rosterlake.star.hierarchy import played_maps
from rosterlake.storage import read_marker, write_note

_SCHEMA = SOURCE_SCHEMAS["player_map_stats"]

_WRITE_SETTINGS = {
    # One open writer per bucket lets a task skip sorting its rows, which would spill to disk.
    "spark.sql.maxConcurrentOutputFileWriters": NUM_BUCKETS + 1,
    "spark.sql.parquet.compression.codec": "zstd",
    # The row group size limits how many bytes each open writer buffers in memory.
    "parquet.block.size": 4 << 20,
}


class StatAccess(Protocol):
    """Interface for stat row lookups. Both methods take a DataFrame with a single ``id`` column."""

    def by_id(self, stat_ids: DataFrame) -> DataFrame:
        """Return the given stat rows with at least the ``id`` and ``match_map_id`` columns."""

    def on_maps(self, map_ids: DataFrame) -> DataFrame:
        """Return the stat rows for the given maps."""


@dataclass(frozen=True)
class ScannedStats:
    """Stat lookups by full table scan, suitable for small tables or one-off jobs."""

    rows: DataFrame

    def by_id(self, stat_ids: DataFrame) -> DataFrame:
        return bloom_semi_join(self.rows, stat_ids, ["id"])

    def on_maps(self, map_ids: DataFrame) -> DataFrame:
        return bloom_semi_join(
            self.rows, map_ids.toDF("match_map_id"), ["match_map_id"]
        )


class IndexedStats:
    """A copy of a snapshot's stat rows, bucketed by tournament, with an index from id to map.

    The first refresh builds the copy. Later refreshes reuse it while the snapshot version
    (``edition``) is unchanged, and read only the buckets that contain the requested maps.
    """

    def __init__(self, snapshot: League, base_dir: str, edition: str):
        spark = snapshot["match_map"].sparkSession
        self._directory = BucketIndex(spark, f"{base_dir}/directory", "match_map_id")
        self._filed = ParquetTable(
            spark,
            f"{base_dir}/rows",
            extend_schema(_SCHEMA, shelf=BIGINT),
            ("shelf",),
            gathered=False,
        )
        index_schema = schema_of(id=BIGINT, match_map_id=BIGINT)
        self._index = KeyedTable(spark, f"{base_dir}/index", index_schema, ["id"])
        marker_path = f"{base_dir}/edition"
        version_tag = f"{edition} on listed shelves"
        if read_marker(spark, marker_path) != version_tag:
            write_note(spark, marker_path, "")
            self._file(snapshot)
            write_note(spark, marker_path, version_tag)

    def by_id(self, stat_ids: DataFrame) -> DataFrame:
        return self._index.lookup(stat_ids)

    def on_maps(self, map_ids: DataFrame) -> DataFrame:
        buckets = self._directory.shelved(map_ids.toDF("match_map_id"))
        return ScannedStats(self._filed.read_where(buckets).drop("shelf")).on_maps(
            map_ids
        )

    def _file(self, snapshot: League) -> None:
        n_maps = snapshot["match_map"].count()
        self._directory.overwrite(played_maps(snapshot), "tournament_id", n_maps)
        stats = with_session_settings(snapshot["player_map_stats"], _WRITE_SETTINGS)
        bucketed_stats = self._directory.shelved(stats, in_place=True)
        writes = {"rows": (self._filed, bucketed_stats), "index": (self._index, stats)}
        spark = self._filed.spark
        run_concurrently(
            spark, writes, lambda name: writes[name][0].overwrite(writes[name][1])
        )
