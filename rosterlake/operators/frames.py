"""Helpers for creating and combining DataFrames."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress
from functools import reduce

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals in the plan, without starting a Python worker."""
    structs = [F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def create_id_df(
    spark: SparkSession, ids: Iterable[int] | DataFrame, column: str
) -> DataFrame:
    """Create a DataFrame of distinct ids in ``column``, from integers or another DataFrame."""
    if isinstance(ids, DataFrame):
        return ids.select(column).distinct()
    return spark.createDataFrame(
        pa.table({column: pa.array(sorted(set(ids)), pa.int64())})
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(1).selectExpr(*nulls).limit(0)


def with_session_settings(
    df: DataFrame, settings: Mapping[str, str | int]
) -> DataFrame:
    """Bind ``df`` to a copy of its session so that ``settings`` do not affect concurrent jobs."""
    spark = df.sparkSession
    view = f"rows_{uuid.uuid4().hex}"
    if all(
        spark.conf.get(name, None) == str(value) for name, value in settings.items()
    ):
        return df
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # The config may include application-level settings that cannot be set per session.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    for name, value in settings.items():
        session.conf.set(name, value)
    # Dropping a view uncaches DataFrames with the same plan, so a dummy column makes it unique.
    df.withColumn(view, F.lit(view)).createGlobalTempView(view)
    try:
        return session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        ).drop(view)
    finally:
        spark.catalog.dropGlobalTempView(view)
