"""A container for passing the league's source tables to transforms."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from rosterlake.sources.conform import SourceError, conform_to_schema
from rosterlake.sources.schemas import resolve_source
from rosterlake.storage import exists


class League:
    """Lazily loaded source tables and feeds, accessed by name: ``league["match_map"]``."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open_table = load_table
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open_table(table)
        return self._opened[table]

    def open_together(self, *tables: str) -> None:
        """Load tables concurrently, since validating each one runs a small Spark job."""
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(self.__getitem__, [t for t in tables if t not in self._opened])
            )

    def replacing(self, **tables: DataFrame) -> "League":
        """Return a new ``League`` with the given tables overridden."""
        return League(lambda table: tables[table] if table in tables else self[table])


def table_path(folder: str, table: str) -> str:
    """Return the path of a source table, which may be a single file or a directory."""
    return f"{folder}/{table}.parquet"


def read_league(spark: SparkSession, folder: str) -> League:
    """Read tables that already have the declared types, such as a staged extract."""

    def load_table(name: str) -> DataFrame:
        table, schema = resolve_source(name)
        return spark.read.schema(schema).parquet(
            _require_table_path(spark, folder, table)
        )

    return League(load_table)


def read_checked_league(spark: SparkSession, folder: str) -> League:
    """Read raw tables, validating their columns and casting them to the declared types."""

    def load_table(name: str) -> DataFrame:
        table, schema = resolve_source(name)
        return conform_to_schema(
            spark.read.parquet(_require_table_path(spark, folder, table)), table, schema
        )

    return League(load_table)


def _require_table_path(spark: SparkSession, folder: str, table: str) -> str:
    path = table_path(folder, table)
    if not exists(spark, path):
        raise SourceError(f"the source {path} does not exist")
    return path
