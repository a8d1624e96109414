import uuid
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from rosterlake.catalog import get_all_queries
from rosterlake.operators.frames import create_literal_df
from rosterlake.sources.conform import SourceError, conform_to_schema
from rosterlake.sources.schemas import BIGINT, BOOLEAN, DOUBLE, TIMESTAMP, schema_of
from tests.support import collect_sorted_rows, override_spark_conf, write_league


def conform_value(spark, value, source_type, target_type):
    df = create_literal_df(spark, [(value,)], f"amount {source_type}")
    return conform_to_schema(df, "sample", schema_of(amount=target_type))


@pytest.mark.parametrize(
    ("value", "found", "declared", "expected"),
    [
        (7, "int", BIGINT, 7),
        (Decimal("12.00"), "decimal(18,2)", BIGINT, 12),
        (Decimal("6.50"), "decimal(18,2)", DOUBLE, 6.5),
        (1, "smallint", BOOLEAN, True),
        ("2026-03-01", "date", TIMESTAMP, datetime(2026, 3, 1)),
        ("2026-03-01 18:00:00Z", "timestamp", TIMESTAMP, datetime(2026, 3, 1, 18)),
        (None, "int", TIMESTAMP, None),
    ],
)
def test_compatible_values_are_cast(
    spark, like_a_cluster, value, found, declared, expected
):
    df = conform_value(spark, value, found, declared)
    assert df.schema["amount"].dataType == declared
    assert collect_sorted_rows(df) == [(expected,)]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("value", "found"),
    [(2.5, "double"), (1e30, "double"), ("many", "string"), (True, "boolean")],
)
def test_incompatible_value_raises(spark, ansi, value, found):
    with override_spark_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(PySparkException, match="sample.amount does not fit bigint"):
            conform_value(spark, value, found, BIGINT).collect()


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(SourceError, match="sample lacks the columns: amount"):
        conform_to_schema(spark.range(1), "sample", schema_of(id=BIGINT, amount=BIGINT))


@pytest.fixture
def embedded_url():
    """Return the JDBC URL of an in-memory Derby database in the test JVM (no server needed)."""
    return f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"


@pytest.mark.parametrize(
    "query",
    ["player_weekly", "role_imputation", "fact_wide", "stream_weekly_leaders"],
)
def test_queries_reject_source_with_missing_column(spark, sample, tmp_path, query):
    source_dir = write_league(tmp_path, {})
    incomplete_df = sample["player_map_stats"].drop("cached_fantasy_score")
    incomplete_df.write.parquet(
        f"{source_dir}/player_map_stats.parquet", mode="overwrite"
    )
    with pytest.raises(SourceError, match="lacks the columns: cached_fantasy_score"):
        get_all_queries()[query](spark, source_dir)
