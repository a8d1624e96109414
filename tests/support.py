"""Helpers for writing test tables and comparing results against reference SQL."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterlake.sources.schemas import BIGINT, SCHEMAS, STRING, extend_schema
from rosterlake.sqlspec import with_shared_views

# Exercise large-scale code paths on small data: shuffle joins and groups that span partitions.
# The time zone observes daylight saving time, which must not affect any result.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/New_York",
}

_MAP_SCORES = {"team1_score": BIGINT, "team2_score": BIGINT}
_UNDECLARED_COLUMNS = {
    "team": {"initials": STRING, "region": STRING},
    "match_map": _MAP_SCORES,
    "match_map_change": _MAP_SCORES,
}


@contextmanager
def override_spark_conf(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def stop(*_):
    """Raise OSError in place of a job step to simulate a crash at that step."""
    raise OSError("stopped")


def append_rows(data_dir, table, rows):
    """Append rows to a table as a new Parquet file. Missing columns are written as null."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(
        extend_schema(SCHEMAS[table], **_UNDECLARED_COLUMNS.get(table, {}))
    )
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / file_name)


def write_league(data_dir, tables):
    """Write all league tables, creating empty ones for any not provided."""
    for table in SCHEMAS:
        append_rows(data_dir, table, tables.get(table, []))
    return str(data_dir)


def run_sql(data_dir, query):
    """Run a self-contained query in DuckDB against the tables in a directory."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return connection.sql(query).to_arrow_table()


def query_rows(data_dir, query):
    """Run a query that may reference the shared views and return its rows as tuples."""
    return _table_to_tuples(run_sql(data_dir, with_shared_views(query)))


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a list of lines."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue().splitlines()


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as tuples, sorted in ascending order with nulls last."""
    return sort_rows(
        _table_to_tuples((df.select(*columns) if columns else df).toArrow())
    )


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_table(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    floats_last = sorted(
        actual.schema.names, key=lambda name: actual[name].type == pa.float64()
    )
    assert_same_rows(
        *(_table_to_tuples(table.select(floats_last)) for table in (actual, expected))
    )


def assert_same_rows(actual, expected, tolerance=1e-9):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            _is_close(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def list_data_files(root_dir):
    """Recursively list the Parquet data files under a directory as relative paths."""
    files = Path(root_dir).rglob("part-*.parquet")
    return {str(path.relative_to(root_dir)) for path in files}


def list_leaf_dirs(root_dir):
    """List leaf subdirectories, including empty ones, as relative paths."""
    dirs = {path for path in Path(root_dir).rglob("*") if path.is_dir()}
    return {
        str(path.relative_to(root_dir))
        for path in dirs - {path.parent for path in dirs}
    }


def _is_close(actual, expected, tolerance):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _table_to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))
