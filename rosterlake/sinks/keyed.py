"""Keyed tables whose upsert cost scales with the size of the change, not the size of the table."""

import json
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterlake.operators.frames import create_empty_df, union_by_name
from rosterlake.operators.sieve import bloom_semi_join, bloom_anti_join
from rosterlake.sinks.table import ParquetTable
from rosterlake.sources.schemas import BIGINT, BOOLEAN, SOURCE_SCHEMAS, extend_schema
from rosterlake.storage import read_marker, write_note

# Compact a layer with all newer layers once it has at most this many times their total row count.
_COMPACTION_RATIO = 4

_RANGES_PER_LOOKUP = 64


class KeyedTable:
    """A merge-on-read table of Parquet layers, where a key's newest layer holds all of its rows.

    An upsert writes only the incoming rows, as a new layer. Layers of similar size are compacted,
    as in an LSM tree, so both the layer count and the rewrites per row are logarithmic. A layer is
    committed once the manifest lists it; a write that fails before then leaves the table unchanged.

    Keys must be non-null but need not be unique. The first key column must be an integer.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self._note = f"{path}/_state/layers.json"

    def is_loaded(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._state()["layers"])

    def has_batch(self, batch: int) -> bool:
        """Return whether ``replace`` has committed this micro-batch or a later one."""
        return self._state()["batch"] >= batch

    def read(self) -> DataFrame:
        """Return all stored rows, or an empty DataFrame before the first write."""
        return self._rows(F.lit(True))

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``, which must include at least the first key column.

        Files are sorted by key, so predicate pushdown skips data outside the requested key ranges.
        """
        if not self.is_loaded():
            return self.read()
        join_keys = [column for column in self.key if column in keys.columns]
        candidates = self._rows(_build_range_predicate(keys, self.key[0]))
        return bloom_semi_join(
            candidates, keys.select(*join_keys).distinct(), join_keys
        ).select(*self.schema.names)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._add_layer([], self._present(df), batch=-1)

    def replace(
        self, df: DataFrame, keys: DataFrame | None = None, batch: int = -1
    ) -> None:
        """Upsert ``df``, replacing all rows for its keys, and delete any ``keys`` absent from it.

        The operation is idempotent. DataFrames read before the call are stale afterwards.
        """
        layers, incoming = self._state()["layers"], [self._present(df)]
        if keys is not None and layers:
            incoming.append(
                keys.select(*self.key).distinct().withColumn("present", F.lit(False))
            )
        layers = self._add_layer(layers, union_by_name(incoming), batch)
        sizes = [size for _, size in layers]
        for start in range(len(layers) - 1):
            if sizes[start] <= _COMPACTION_RATIO * sum(sizes[start + 1 :]):
                compacted = self._newest(layers[start:], F.lit(True))
                self._add_layer(
                    layers[:start],
                    compacted if start else compacted.filter("present"),
                    batch,
                )
                break

    def _rows(self, predicate: Column) -> DataFrame:
        layers = self._state()["layers"]
        if not layers:
            return create_empty_df(self.spark, self.schema)
        return (
            self._newest(layers, predicate).filter("present").select(*self.schema.names)
        )

    def _newest(self, layers: list, predicate: Column) -> DataFrame:
        base_df = self._layer(layers[0][0]).read().filter(predicate)
        delta_dfs = [
            self._layer(layer_id)
            .read()
            .filter(predicate)
            .withColumn("layer", F.lit(position))
            for position, (layer_id, _) in enumerate(layers[1:])
        ]
        if not delta_dfs:
            return base_df
        changes = union_by_name(delta_dfs)
        max_layers = changes.groupBy(*self.key).agg(F.max("layer").alias("layer"))
        latest_changes = (
            changes.join(max_layers, max_layers.columns, "semi")
            if len(delta_dfs) > 1
            else changes
        )
        return bloom_anti_join(base_df, max_layers, self.key).unionByName(
            latest_changes.drop("layer")
        )

    def _add_layer(self, retained_layers: list, df: DataFrame, batch: int) -> list:
        """Commit ``df`` as a new layer on top of ``retained_layers``.

        Overwrites a directory that is not in the manifest, which is how the files of compacted
        layers are cleaned up.
        """
        used_ids = {layer_id for layer_id, _ in self._state()["layers"]}
        layer_id = next(candidate for candidate in count() if candidate not in used_ids)
        self._layer(layer_id).overwrite(df.sortWithinPartitions(*self.key))
        layers = [*retained_layers, [layer_id, self._layer(layer_id).read().count()]]
        write_note(
            self.spark, self._note, json.dumps({"layers": layers, "batch": batch})
        )
        return layers

    def _present(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names, F.lit(True).alias("present"))

    def _layer(self, layer_id: int) -> ParquetTable:
        # The underscore prefix stops Parquet readers from loading the layers as one plain table.
        schema = extend_schema(self.schema, present=BOOLEAN)
        return ParquetTable(self.spark, f"{self.path}/_layer-{layer_id}", schema)

    def _state(self) -> dict:
        return json.loads(
            read_marker(self.spark, self._note) or '{"layers": [], "batch": -1}'
        )


class VersionedTable(KeyedTable):
    """A copy of a source table, keyed by ``id``, that tracks the last change applied to each row.

    Deleted rows are kept as tombstones, so a late-arriving older change cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str, source: str):
        schema = extend_schema(
            SOURCE_SCHEMAS[source], last_change_id=BIGINT, deleted=BOOLEAN
        )
        super().__init__(spark, path, schema, ["id"])

    def load(self, snapshot: DataFrame) -> None:
        """Initialize the table from a snapshot with no changes applied."""
        initial_metadata = {
            "last_change_id": F.lit(None).cast(BIGINT),
            "deleted": F.lit(False),
        }
        self.overwrite(snapshot.withColumns(initial_metadata))

    def current(self) -> DataFrame:
        """Return the current rows, excluding tombstones."""
        return self.read().filter(~F.col("deleted")).drop("deleted")

    def newer(self, versions: DataFrame) -> DataFrame:
        """Return the rows of ``versions`` that are new or supersede the stored version."""
        stored = self.lookup(versions).selectExpr(
            "id", "last_change_id AS stored_change_id"
        )
        return (
            versions.join(stored, "id", "left")
            .filter("stored_change_id IS NULL OR last_change_id > stored_change_id")
            .select(*self.schema.names)
        )


def _build_range_predicate(keys: DataFrame, column: str) -> Column:
    """Build a predicate covering all values of ``column`` with a bounded number of tight ranges."""
    min_max_exprs = F.min(column), F.max(column)
    min_key, max_key = keys.agg(*min_max_exprs).first()
    if min_key is None:
        return F.lit(False)
    width = (max_key - min_key) // _RANGES_PER_LOOKUP + 1
    ranges = (
        keys.groupBy(F.expr(f"`{column}` DIV {width}L")).agg(*min_max_exprs).collect()
    )
    return F.expr(
        " OR ".join(f"`{column}` BETWEEN {low}L AND {high}L" for _, low, high in ranges)
    )
