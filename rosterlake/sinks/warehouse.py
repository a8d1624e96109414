"""Warehouse tables and the state file that tracks whether they come from one completed run."""

import json
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from rosterlake.config import NO_VARIANTS, Scope, BuildVariants
from rosterlake.parallel import run_concurrently
from rosterlake.sinks.shelved import BucketedTable
from rosterlake.sinks.table import ParquetTable
from rosterlake.sources.schemas import BIGINT, extend_schema
from rosterlake.star.schemas import (
    DERIVED_SCHEMAS,
    DIMENSION_SCHEMAS,
    FACT,
    FACT_PARTITIONING,
    FACT_SCHEMA,
    LOOKUP_KEYS,
)
from rosterlake.storage import ScratchSpace, read_marker, write_note

STAR_TABLES = (*DIMENSION_SCHEMAS, FACT)

_SCHEMAS = DIMENSION_SCHEMAS | {FACT: FACT_SCHEMA} | DERIVED_SCHEMAS

_BUILDING = "building"
_REFRESHING = "refreshing"
_READY = "ready"
_APPENDING = "appending"

# Marks a derived table as up to date. Tables in an older layout lack it and must be rebuilt.
_BUCKETED = "shelved"


class WarehouseNotReadyError(RuntimeError):
    """Raised when no warehouse exists, or the requested table or job would give wrong results."""


def relative_path(table: str) -> str:
    """Return a table's path relative to the warehouse directory."""
    return f"{table}.parquet" if table in DIMENSION_SCHEMAS else table


class Warehouse:
    """A star schema stored in one directory. Unrelated files there are not modified."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._note = f"{folder}/_state/warehouse.json"

    def table(self, name: str) -> ParquetTable | BucketedTable:
        """Return a table by name, regardless of the warehouse status."""
        schema = _SCHEMAS[name]
        if name in LOOKUP_KEYS.values() and self.variants().surrogate_keys:
            schema = extend_schema(schema, source_id=BIGINT)
        partition_by = () if name in DIMENSION_SCHEMAS else FACT_PARTITIONING
        path = f"{self.folder}/{relative_path(name)}"
        table_class = BucketedTable if name in DERIVED_SCHEMAS else ParquetTable
        return table_class(self.spark, path, schema, partition_by)

    def read(self, name: str) -> DataFrame:
        """Read a table, raising if the warehouse's tables might come from different runs."""
        self._state_if(_READY, _APPENDING)
        return self.stored(name)

    def stored(self, name: str) -> DataFrame:
        """Read a table for the writer job, skipping the status check. Raise if missing or stale."""
        table = self.table(name)
        if not table.exists():
            raise WarehouseNotReadyError(
                f"{name} has not been written to {self.folder}"
            )
        if name in DERIVED_SCHEMAS and not self.derived().get(name):
            raise WarehouseNotReadyError(
                f"{name} lags behind the fact: derive it again"
            )
        return table.read()

    def create_views(self) -> None:
        """Register the tables as temp views. Views of unreadable tables fail when queried."""
        self._state_if(_READY, _APPENDING)
        for name, schema in _SCHEMAS.items():
            try:
                df = self.stored(name)
            except WarehouseNotReadyError as error:
                df = _create_failing_df(self.spark, schema, str(error))
            df.createOrReplaceTempView(name)

    def is_built(self) -> bool:
        """Return whether a build has completed and no other has started since."""
        return self._state().get("status") in (_READY, _REFRESHING)

    def scope(self) -> Scope:
        """Return the scope that the warehouse was built with."""
        saved_scope = self._state_if(_READY, _REFRESHING)["scope"]
        return Scope(
            tuple(saved_scope["regions"]),
            tuple(saved_scope["phase_types"]),
            saved_scope["complete_only"],
        )

    def variants(self) -> BuildVariants:
        """Return the variants that the warehouse was built with."""
        return BuildVariants(**self._state().get("variants", {}))

    def derived(self) -> dict[str, bool]:
        """Map each tracked derived table to whether it is up to date with the fact table."""
        return {
            name: status == _BUCKETED
            for name, status in self._state().get("derived", {}).items()
        }

    def build_id(self) -> str:
        """Return an id that changes with every full build."""
        return self._state_if(_READY, _REFRESHING)["build"]

    def edition(self) -> str:
        """Return an id that changes on each load from source tables rather than change logs."""
        return self._state().get("edition") or self.build_id()

    def follow(self, tables: Collection[str] = ()) -> list[str]:
        """Record ``tables`` as fed by change logs; return all such tables since the last build."""
        self.require_refreshable()
        cdc_tables = sorted({*self._state().get("followed", ()), *tables})
        self._update_state(followed=cdc_tables)
        return cdc_tables

    def require_refreshable(self) -> None:
        """Reject incremental updates if the warehouse is incomplete or was built with variants."""
        self._state_if(_READY, _REFRESHING)
        enabled_variants = [
            name for name, enabled in asdict(self.variants()).items() if enabled
        ]
        if enabled_variants:
            raise WarehouseNotReadyError(
                f"the warehouse in {self.folder} was built with {', '.join(enabled_variants)}, "
                "which only a full build supports"
            )

    def replace(
        self,
        tables: Mapping[str, DataFrame],
        scope: Scope,
        variants: BuildVariants = NO_VARIANTS,
        partitions: DataFrame | None = None,
    ) -> None:
        """Write the fact and dimension tables. A failed transform leaves existing tables intact.

        If the new ``partitions`` include all existing ones, the fact table is written once with a
        dynamic partition overwrite. Otherwise it is staged first, as the dimensions always are,
        because only a full table overwrite removes a partition directory.
        """
        run_concurrently(self.spark, tables, lambda name: self.table(name).claim())
        fact = self.table(FACT)
        pending_tables = dict(tables)
        with ScratchSpace(self.spark) as scratch:
            if any(self.table(name).exists() for name in tables):
                use_dynamic_overwrite = (
                    partitions is not None and fact.has_only_partitions(partitions)
                )
                names_to_stage = [
                    name for name in tables if name != FACT or not use_dynamic_overwrite
                ]
                pending_tables = run_concurrently(
                    self.spark, names_to_stage, lambda name: scratch.store(tables[name])
                )
            previous_state = self._state()
            self.begin_build(scope, variants)
            if FACT not in pending_tables:
                self._switch_fact(tables[FACT], previous_state)
            self.write(pending_tables)
            self._update_state(status=_READY)

    def begin_build(self, scope: Scope, variants: BuildVariants = NO_VARIANTS) -> None:
        """Mark a build as started, rejecting reads and refreshes until it completes."""
        self._update_state(
            status=_BUILDING,
            scope=asdict(scope),
            variants=asdict(variants),
            build=uuid.uuid4().hex,
            edition=None,
            followed=[],
            derived=dict.fromkeys(self.derived(), False),
        )

    def begin_appending(self, scope: Scope) -> None:
        """Mark the warehouse as an append-only streaming sink, allowing reads but not refreshes."""
        if self.is_built():
            raise ValueError(
                f"{self.folder} holds a built warehouse; append to another folder"
            )
        self._update_state(status=_APPENDING, scope=asdict(scope))

    def write(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the named tables."""
        run_concurrently(
            self.spark, tables, lambda name: self.table(name).overwrite(tables[name])
        )

    @contextmanager
    def refreshing(self, new_sources: bool = False) -> Iterator[None]:
        """Reject reads of the warehouse until the ``with`` block completes successfully."""
        self.require_refreshable()
        edition = uuid.uuid4().hex if new_sources else self.edition()
        self._update_state(status=_REFRESHING, edition=edition)
        yield
        self._update_state(status=_READY)

    @contextmanager
    def deriving(self, names: Collection[str]) -> Iterator[None]:
        """Reject reads of these derived tables until the ``with`` block completes successfully."""
        self._state_if(_READY)
        self.require_refreshable()
        self.mark_outdated(names)
        yield
        self._mark(names, _BUCKETED)

    def mark_outdated(self, names: Collection[str]) -> None:
        """Mark derived tables as stale, so that reads fail until they are rebuilt."""
        if names:
            self._mark(names, False)

    def _mark(self, names: Collection[str], status: str | bool) -> None:
        self._update_state(
            derived=self._state().get("derived", {}) | dict.fromkeys(names, status)
        )

    def _switch_fact(self, df: DataFrame, previous_state: dict) -> None:
        fact = self.table(FACT)
        previous_digest = fact.file_digest()
        try:
            fact.write_partitions(df)
        except Exception:
            if fact.file_digest() == previous_digest:
                write_note(self.spark, self._note, json.dumps(previous_state))
            raise

    def _state(self) -> dict:
        return json.loads(read_marker(self.spark, self._note) or "{}")

    def _state_if(self, *allowed_statuses: str) -> dict:
        state = self._state()
        if not state:
            raise WarehouseNotReadyError(
                f"no finished warehouse in {self.folder}: build it first"
            )
        if state["status"] not in allowed_statuses:
            raise WarehouseNotReadyError(
                f"the warehouse in {self.folder} is still {state['status']}: "
                "wait for that job, or run it again if it has stopped"
            )
        return state

    def _update_state(self, **updates: object) -> None:
        write_note(self.spark, self._note, json.dumps(self._state() | updates))


def _create_failing_df(
    spark: SparkSession, schema: StructType, error_message: str
) -> DataFrame:
    return spark.range(1).select(
        F.inline(F.raise_error(error_message).cast(ArrayType(schema)))
    )
