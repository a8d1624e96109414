"""Tests that a micro-batch of stat rows is written once, to few files, regardless of its size."""

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from rosterlake.operators import frames
from rosterlake.sinks.table import ParquetTable
from rosterlake.sources.league import read_league
from rosterlake.storage import ScratchSpace
from rosterlake.streaming import fact
from rosterlake.streaming.runner import read_feeds
from tests.support import (
    append_rows,
    list_data_files,
    collect_sorted_rows,
    override_spark_conf,
    write_league,
)

N_TOURNAMENTS, N_MAPS, N_STATS = 24, 1200, 12_000


@pytest.fixture(scope="module")
def ingest(spark, tmp_path_factory):
    ids = range(N_TOURNAMENTS)
    tables = {
        "tournament": [{"id": n, "region": "NA"} for n in ids],
        "tournament_phase": [
            {"id": n, "tournament_id": n, "type": "bracket"} for n in ids
        ],
        "tournament_match": [{"id": n, "tournament_phase_id": n} for n in ids],
        "match_map": [{"id": n, "match_id": n % N_TOURNAMENTS} for n in range(N_MAPS)],
    }
    source_dir = write_league(tmp_path_factory.mktemp("batch"), tables)
    stats = [
        {"id": n, "match_map_id": n % N_MAPS, "person_id": n} for n in range(N_STATS)
    ]
    for part in range(4):
        append_rows(
            source_dir, "player_map_stats", stats[part * N_STATS // 4 :][: N_STATS // 4]
        )

    def run_ingest(output_dir):
        feeds = read_feeds(spark, source_dir)
        league = read_league(spark, source_dir)
        fact.start_fact_ingest(
            feeds, league, str(output_dir), with_lookups=False
        ).awaitTermination()
        table = fact.appended_fact_table(spark, str(output_dir))
        expected = [(n, n % N_TOURNAMENTS) for n in range(N_STATS)]
        assert collect_sorted_rows(table.read(), "pms_id", "tournament_id") == expected
        return table

    return run_ingest


def test_stat_rows_are_written_to_fact_table_without_staging(
    ingest, tmp_path, monkeypatch
):
    staged_row_counts = []
    original_store = ScratchSpace.store

    def spy_store(scratch, df):
        staged_df = original_store(scratch, df)
        staged_row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(ScratchSpace, "store", spy_store)
    ingest(tmp_path)
    assert staged_row_counts == [N_MAPS]


def test_large_batch_writes_one_file_per_small_tournament(
    spark, ingest, tmp_path, monkeypatch
):
    monkeypatch.setattr(fact, "_ROWS_PER_PARTITION", 60, raising=False)
    undersized_shuffle_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with override_spark_conf(spark, undersized_shuffle_conf):
        assert len(list_data_files(ingest(tmp_path).path)) == N_TOURNAMENTS


def test_corruption_in_appended_files_is_detected_without_crc_files(spark, tmp_path):
    df = spark.range(0, 100, 1, 1).selectExpr("xxhash64(id) AS value")
    table_dir = tmp_path / "table"
    table = ParquetTable(spark, str(table_dir), df.schema)
    table.append(df)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)
    assert not list(table_dir.rglob("*.crc"))

    (path,) = table_dir.glob("part-*")
    column_chunk = pq.read_metadata(path).row_group(0).column(0)
    # Simulate corruption by flipping one bit in the middle of the column data.
    contents = bytearray(path.read_bytes())
    contents[
        column_chunk.data_page_offset + column_chunk.total_compressed_size // 2
    ] ^= 1
    path.write_bytes(contents)
    with pytest.raises(Py4JJavaError, match="CRC checksum verification failed"):
        table.read().collect()


def test_with_session_settings_preserves_original_session_and_cache(spark):
    SparkSession.builder.config("spark.task.maxFailures", "4").getOrCreate()
    df = spark.range(3).cache()
    time_zone_key = "spark.sql.session.timeZone"
    with override_spark_conf(spark, {time_zone_key: "Asia/Seoul"}):
        conf_before = spark.conf.getAll
        configured_df = frames.with_session_settings(
            df, {"spark.sql.shuffle.partitions": 77}
        )
        assert spark.conf.getAll == conf_before
    assert configured_df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "77"
    assert configured_df.sparkSession.conf.get(time_zone_key) == "Asia/Seoul"
    assert collect_sorted_rows(configured_df) == [(0,), (1,), (2,)]
    assert df.storageLevel.useMemory
    df.unpersist()
