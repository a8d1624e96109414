"""Check that directories, shuffles, broadcasts and tasks stay bounded as tables grow."""

import re

import pytest
from pyspark.sql import functions as F

from rosterlake.analytics.form import player_consistency
from rosterlake.analytics.stored import player_headlines
from rosterlake.config import COMPLETE_MAPS
from rosterlake.operators import ordering, sieve
from rosterlake.operators.changes import apply_versions
from rosterlake.operators.frames import create_empty_df
from rosterlake.operators.linear import solve_symmetric
from rosterlake.plans import refresh
from rosterlake.plans.queries import build_temp_warehouse
from rosterlake.plans.reconcile import compare_tournaments
from rosterlake.plans.stat_access import IndexedStats, ScannedStats
from rosterlake.plans.team_matches import (
    build_team_matches,
    refresh_team_matches,
    team_match_table,
)
from rosterlake.sinks.keyed import KeyedTable
from rosterlake.sinks.shelved import NUM_BUCKETS
from rosterlake.sinks.table import ParquetTable
from rosterlake.sinks.warehouse import Warehouse
from rosterlake.sources.league import read_league
from rosterlake.sqlspec import load_specification
from rosterlake.star.fact import fact_rows
from rosterlake.star.schemas import LOOKUP_KEYS, PRICE_FACT
from rosterlake.star.views import with_surrogate_keys
from rosterlake.storage import materialize
from tests import support
from tests.support import (
    list_data_files,
    list_leaf_dirs,
    get_physical_plan,
    collect_sorted_rows,
    override_spark_conf,
    stop,
    write_league,
)


def prices(spark, start, end, price, region="NA"):
    columns = [
        "id AS fk_player",
        "id AS fk_time",
        f"{price}D AS price",
        f"'{region}' AS region",
    ]
    return spark.range(start, end).selectExpr(*columns, "id AS tournament_id")


def test_derived_table_is_bucketed_by_tournament(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).table(PRICE_FACT)
    table.overwrite(prices(spark, 0, 40, 5))
    assert len(list_leaf_dirs(table.path)) == NUM_BUCKETS
    files_before = list_data_files(table.path)
    table.overwrite_where(
        prices(spark, 8, 9, 7, "EMEA"), spark.range(8, 10).toDF("tournament_id")
    )
    expected = [
        (n, "EMEA", 7.0) if n == 8 else (n, "NA", 5.0) for n in range(40) if n != 9
    ]
    assert (
        collect_sorted_rows(table.read(), "tournament_id", "region", "price")
        == expected
    )
    assert len(files_before - list_data_files(table.path)) == 2


def test_failed_write_does_not_lose_other_tournaments_in_bucket(
    spark, tmp_path, monkeypatch
):
    table = Warehouse(spark, str(tmp_path)).table(PRICE_FACT)
    table.overwrite(prices(spark, 0, 40, 5))
    updates_df = prices(spark, 1, 2, 7)
    original_write = ParquetTable._write

    def delete_bucket_and_fail(target, df, mode):
        if target.path == table.path:
            for path in (tmp_path / PRICE_FACT / "region=NA" / "shelf=1").iterdir():
                path.unlink()
            stop()
        original_write(target, df, mode)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(ParquetTable, "_write", delete_bucket_and_fail)
        table.overwrite_where(updates_df, updates_df.select("tournament_id"))
    table.overwrite_where(updates_df, updates_df.select("tournament_id"))
    assert collect_sorted_rows(table.read().agg(F.count("*"), F.sum("price"))) == [
        (40, 202.0)
    ]


def test_player_reports_read_each_table_once(spark, tmp_path, monkeypatch):
    tables_read = []

    def fake_read(warehouse, name):
        tables_read.append(name)
        return create_empty_df(spark, warehouse.table(name).schema)

    monkeypatch.setattr(Warehouse, "read", fake_read)
    player_headlines(Warehouse(spark, str(tmp_path)))
    assert len(tables_read) == len(set(tables_read)) == 6


@pytest.fixture(scope="module")
def many(spark, tmp_path_factory):
    """Create 100 tournaments, each with one phase, match, map and stat row sharing its id."""
    foreign_keys = {
        "tournament_phase": "tournament_id",
        "tournament_match": "tournament_phase_id",
        "match_map": "match_id",
        "player_map_stats": "match_map_id",
    }
    tables = {
        table: [{"id": n, fk: n} for n in range(100)]
        for table, fk in foreign_keys.items()
    }
    tables["tournament"] = [{"id": n} for n in range(100)]
    return read_league(spark, write_league(tmp_path_factory.mktemp("many"), tables))


def test_indexed_stats_directory_count_is_bounded(spark, many, tmp_path):
    stats = IndexedStats(many, str(tmp_path), "first")
    assert len(list_leaf_dirs(tmp_path / "rows")) == NUM_BUCKETS
    assert collect_sorted_rows(stats.on_maps(spark.range(40, 42)), "id") == [
        (40,),
        (41,),
    ]


@pytest.fixture
def nothing_is_small(spark):
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield


def has_bloom_filter(df):
    return any(
        line.startswith("Join condition") and "_word0" in line
        for line in get_physical_plan(df)
    )


@pytest.mark.parametrize("most_blocks", [1, 1000])
def test_bloom_joins_match_regular_joins(
    spark, nothing_is_small, monkeypatch, most_blocks
):
    monkeypatch.setattr(sieve, "_MOST_BLOCKS", most_blocks)
    df = spark.range(-5000, 5000).selectExpr("nullif(id DIV 2, 0) AS key", "id")
    keys = df.filter("id % 20 < 2 AND id >= 0").select("key")
    for bloom_join, how in [
        (sieve.bloom_semi_join, "semi"),
        (sieve.bloom_anti_join, "anti"),
    ]:
        assert collect_sorted_rows(
            bloom_join(df, keys, ["key"])
        ) == collect_sorted_rows(df.join(keys, "key", how))


def test_bloom_filter_has_low_false_positive_rate(spark, nothing_is_small):
    candidates, _ = sieve._split_by_bloom_filter(
        spark.range(50_000), spark.range(0, 50_000, 10), ["id"]
    )
    assert 5000 <= candidates.count() < 7500


def test_stats_lookup_applies_bloom_filter_before_shuffle(
    spark, many, nothing_is_small
):
    matched_df = ScannedStats(many["player_map_stats"]).on_maps(spark.range(3, 5))
    assert has_bloom_filter(matched_df)
    assert collect_sorted_rows(matched_df, "id") == [(3,), (4,)]


def test_keyed_table_avoids_shuffling_unchanged_rows(spark, tmp_path, nothing_is_small):
    df = prices(spark, 0, 1000, 5)
    table = KeyedTable(spark, str(tmp_path), df.schema, ["fk_player"])
    table.overwrite(df)
    table.replace(prices(spark, 990, 1010, 7))
    matched_df = table.lookup(spark.range(989, 991).toDF("fk_player"))
    assert has_bloom_filter(table.read()) and has_bloom_filter(matched_df)
    assert collect_sorted_rows(table.read().groupBy("price").count()) == [
        (5.0, 990),
        (7.0, 20),
    ]
    assert collect_sorted_rows(matched_df, "fk_player", "price") == [
        (989, 5.0),
        (990, 7.0),
    ]


@pytest.fixture
def unreadable(spark, tmp_path):
    df = prices(spark, 0, 3, 5)
    table_dir = tmp_path / "table"
    table = ParquetTable(spark, str(table_dir), df.schema, ("region", "tournament_id"))
    table.overwrite(df)
    for path in list_data_files(table_dir):
        # Deliberately corrupt the file so that any attempt to read it fails.
        (table_dir / path).write_text("damaged")
    return table


def test_partitions_are_overwritten_and_cleared_without_reading_files(
    spark, unreadable
):
    unreadable.overwrite_where(
        prices(spark, 0, 1, 7), spark.range(3).toDF("tournament_id")
    )
    assert collect_sorted_rows(unreadable.read(), "tournament_id", "price") == [
        (0, 7.0)
    ]


def test_apply_versions_avoids_shuffling_unchanged_rows(spark, nothing_is_small):
    base_df = spark.range(4).selectExpr("id", "'old' AS label")
    versions = spark.range(2, 5).selectExpr("id", "'new' AS label", "id = 3 AS deleted")
    merged_df = apply_versions(base_df, versions)
    assert has_bloom_filter(merged_df)
    assert collect_sorted_rows(merged_df) == [
        (0, "old"),
        (1, "old"),
        (2, "new"),
        (4, "new"),
    ]


def test_compaction_check_does_not_read_files(spark, unreadable):
    files_before = list_data_files(unreadable.path)
    unreadable.compact(spark.range(3).toDF("tournament_id"), spare_files=1)
    assert list_data_files(unreadable.path) == files_before


def count_shuffles(df, column):
    return len(
        re.findall(
            rf"\) Exchange\nInput .*\b{column}#", "\n".join(get_physical_plan(df))
        )
    )


def test_checksums_shuffle_only_stat_rows_once(spark, sample, like_a_cluster):
    comparison = compare_tournaments(build_temp_warehouse(spark, sample), sample)
    assert count_shuffles(comparison, "deaths") == 1
    assert collect_sorted_rows(comparison) == [
        (1, 10, 10, "current"),
        (2, 1, 1, "current"),
        (3, 2, 2, "current"),
    ]


def test_existing_partitions_are_discovered_without_reading_files(spark, unreadable):
    partitions = prices(spark, 0, 3, 5).select("region", "tournament_id")
    assert unreadable.has_only_partitions(partitions)
    assert not unreadable.has_only_partitions(partitions.filter("tournament_id > 0"))


def test_refresh_joins_only_stats_of_requested_tournaments(spark, sample, monkeypatch):
    leagues = []
    monkeypatch.setattr(
        refresh, "_replace_tournaments", lambda *args: leagues.append(args[1])
    )
    monkeypatch.setattr(refresh.ScratchSpace, "discard", lambda _: None)
    refresh.refresh_tournaments(build_temp_warehouse(spark, sample), sample, [3])
    assert collect_sorted_rows(leagues[0]["player_map_stats"], "id") == [(11,), (12,)]


def test_stats_are_joined_to_maps_without_sorting(sample, like_a_cluster):
    assert not re.search(
        r"\) Sort\nInput .*pms_id", "\n".join(get_physical_plan(fact_rows(sample)))
    )


def test_surrogate_key_lookup_on_small_dimensions_does_not_shuffle_fact(spark):
    overestimated_df = (
        spark.range(2_000_000)
        .filter("id < 3")
        .selectExpr("id AS source_id", "id + 1 AS id")
    )
    dimensions = dict.fromkeys(LOOKUP_KEYS.values(), materialize(overestimated_df))
    fact = spark.range(2, 4).selectExpr(
        *(f"id AS {key}" for key in [*LOOKUP_KEYS, "deaths"])
    )
    result_df = with_surrogate_keys(fact, dimensions)
    assert count_shuffles(result_df, "deaths") == 0
    assert collect_sorted_rows(result_df, "deaths", "fk_player", "fk_map") == [
        (2, 3, 3),
        (3, None, None),
    ]


def test_team_match_refresh_uses_bloom_filter(
    spark, dirty_dir, tmp_path, nothing_is_small
):
    league = read_league(spark, dirty_dir)
    table = team_match_table(spark, str(tmp_path))
    build_team_matches(table, league, COMPLETE_MAPS)
    original_replace = table.replace

    def replace_with_bloom_check(df, keys):
        assert has_bloom_filter(df)
        original_replace(df, keys)

    table.replace = replace_with_bloom_check
    refresh_team_matches(table, league, COMPLETE_MAPS)
    expected = support.run_sql(
        dirty_dir, load_specification("plans", "team_match_refresh")
    )
    support.assert_same_table(
        table.read().select(*expected.schema.names).toArrow(), expected
    )


def test_solver_does_not_broadcast_large_vector_per_iteration(spark):
    equations = spark.range(20_000).selectExpr(
        "id AS unknown", "3D AS diagonal", "8D AS target"
    )
    pairs = spark.range(20_000).selectExpr("id AS unknown", "id ^ 1 AS other")

    def multiply_off_diagonal(vector):
        products = pairs.join(vector, "unknown").selectExpr(
            "other AS unknown", "value AS product"
        )
        assert not any("Broadcast" in line for line in get_physical_plan(products))
        return products

    solution = solve_symmetric(equations, multiply_off_diagonal, 1e-9)
    assert collect_sorted_rows(solution.select(F.round("value", 6)).distinct()) == [
        (2.0,)
    ]


def test_slice_count_exceeds_shuffle_partitions_at_max_slice_size(spark, monkeypatch):
    monkeypatch.setattr(ordering, "_LEAST_SLICE_ROWS", 10)
    monkeypatch.setattr(ordering, "_MOST_SLICE_ROWS", 50)
    fact = spark.range(1, 1001).selectExpr(
        "1L AS fk_player", "double(id) AS fantasy_score"
    )
    assert (
        ordering.OrderedGroups.of(fact, ["fk_player"], ["fantasy_score"]).n_slices == 20
    )
    score_cols = ["floor_score", "median_score", "ceiling_score"]
    assert collect_sorted_rows(player_consistency(fact), *score_cols) == [
        (100.0, 500.0, 900.0)
    ]
