"""Check that stat rows are indexed without a shuffle and that lookups return all matches."""

import pytest

from rosterlake.plans.stat_access import IndexedStats
from rosterlake.sinks import shelved
from rosterlake.sinks.table import ParquetTable
from rosterlake.sources.league import read_league
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    override_spark_conf,
    write_league,
)

MAP_IDS = [n * 1_000_000_007 for n in range(-1500, 1500)]
STATS = list(enumerate([*MAP_IDS, *range(1, 200), None]))


@pytest.fixture(scope="module")
def league(spark, tmp_path_factory):
    """Create a league with some orphaned stats (null or unknown map) and maps (unknown match)."""
    tables = {
        "tournament": [{"id": n} for n in range(40)],
        "tournament_phase": [{"id": n, "tournament_id": n} for n in range(40)],
        "tournament_match": [{"id": n, "tournament_phase_id": n} for n in range(40)],
        "match_map": [
            {"id": map_id, "match_id": n % 42} for n, map_id in enumerate(MAP_IDS)
        ],
        "player_map_stats": [{"id": n, "match_map_id": map_id} for n, map_id in STATS],
    }
    return read_league(spark, write_league(tmp_path_factory.mktemp("filed"), tables))


def test_indexing_does_not_shuffle_stat_rows(spark, league, tmp_path, monkeypatch):
    plans, original_write = {}, ParquetTable._write

    def spy_write(table, df, mode):
        plans[table.path] = "\n".join(get_physical_plan(df))
        original_write(table, df, mode)

    monkeypatch.setattr(ParquetTable, "_write", spy_write)
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        IndexedStats(league, str(tmp_path), "first")
    assert ") Exchange" not in plans[f"{tmp_path}/rows"]
    indexed_rows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/rows"), "id", "shelf"
    )
    assert len(indexed_rows) == len(STATS)
    in_expected_bucket = [
        bucket == n % 42 % shelved.NUM_BUCKETS
        for n, bucket in indexed_rows[: len(MAP_IDS)]
        if n % 42 < 40
    ]
    assert sum(in_expected_bucket) > 0.995 * len(in_expected_bucket)


@pytest.mark.parametrize("most_blocks", [0, 1])
def test_map_lookup_is_exact_despite_hash_collisions(
    spark, league, tmp_path, monkeypatch, most_blocks
):
    monkeypatch.setattr(shelved, "_KEYS_PER_BLOCK", 10_000)
    monkeypatch.setattr(shelved, "_MOST_BROADCAST_BLOCKS", most_blocks)
    IndexedStats(league, str(tmp_path), "first")
    ((fingerprints,),) = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/directory"), "_marks"
    )
    assert len(set(fingerprints)) < len(fingerprints)

    stats = IndexedStats(league, str(tmp_path), "first")
    lookup_keys = (
        league["player_map_stats"]
        .filter("id % 42 IN (3, 30, 41)")
        .select("match_map_id")
    )
    actual = collect_sorted_rows(
        stats.on_maps(lookup_keys.toDF("id")), "id", "match_map_id"
    )
    assert actual == [(n, map_id) for n, map_id in STATS if n % 42 in (3, 30, 41)]
