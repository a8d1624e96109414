"""Compare streaming output with batch results under shuffled input, restarts and a replay."""

import random
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException

from rosterlake.config import DEFAULT_SCOPE
from rosterlake.plans.build import StarPlan, build_warehouse
from rosterlake.plans.inspection import check_partition_consistency
from rosterlake.sinks.keyed import VersionedTable
from rosterlake.sinks.warehouse import Warehouse, WarehouseNotReadyError
from rosterlake.sources.league import read_league
from rosterlake.sqlspec import load_specification, with_shared_views
from rosterlake.star.schemas import FACT, WEEK
from rosterlake.streaming import changes, fact, form, leaders, monitor, prices
from rosterlake.streaming.runner import read_feeds
from tests.leagues import make_change, dirty_league
from tests.support import (
    CLUSTER_LIKE_CONF,
    append_rows,
    assert_same_table,
    list_leaf_dirs,
    collect_sorted_rows,
    run_sql,
    override_spark_conf,
    stop,
)

STATS = ["player_map_stats"]
LOGS = ["stat_change", "match_map_change"]
FACT_COLUMNS = (
    "fk_player, fk_team, fk_opponent, match_id, fantasy_score, map_win, tournament_id"
)


class StreamingJobCase(NamedTuple):
    feeds: list[str]
    start: Callable
    table: Callable
    expected: str


def ignore_league_arg(start_job):
    return lambda feeds, _, output_dir: start_job(feeds, output_dir)


JOBS = {
    "recurring_ingest": StreamingJobCase(
        LOGS,
        changes.start_recurring_ingest,
        lambda spark, output_dir: Warehouse(spark, output_dir).table(FACT),
        with_shared_views(f"SELECT {FACT_COLUMNS} FROM changed_fact"),
    ),
    "fact_ingest": StreamingJobCase(
        STATS,
        fact.start_fact_ingest,
        fact.appended_fact_table,
        with_shared_views(
            f"SELECT pms_id, stage_id, week_number, {FACT_COLUMNS} FROM fact"
        ),
    ),
    "live_scoreboard": StreamingJobCase(
        LOGS,
        ignore_league_arg(changes.start_live_scoreboard),
        changes.scoreboard_table,
        load_specification("streaming", "stream_live_scoreboard"),
    ),
    "weekly_leaders": StreamingJobCase(
        STATS,
        leaders.start_weekly_leaders,
        leaders.leaders_table,
        load_specification("streaming", "stream_weekly_leaders"),
    ),
    "recent_form": StreamingJobCase(
        STATS,
        form.start_recent_form,
        form.form_table,
        load_specification("streaming", "stream_recent_form"),
    ),
    "price_upsert": StreamingJobCase(
        ["player_price"],
        ignore_league_arg(prices.start_price_upsert),
        prices.current_price_table,
        load_specification("streaming", "stream_price_upsert"),
    ),
    "feed_monitor": StreamingJobCase(
        ["stat_change"],
        ignore_league_arg(monitor.start_feed_monitor),
        monitor.monitor_table,
        load_specification("streaming", "stream_feed_monitor"),
    ),
}


def delete_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash just after the batch write."""
    last_commit = max(
        (checkpoint_dir / "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    for path in [last_commit, *last_commit.parent.glob(f".{last_commit.name}.crc")]:
        path.unlink()


@pytest.fixture(scope="module")
def streamed(spark, dirty_dir, tmp_path_factory):
    """Run each job on three input batches and return output directory futures by job name."""
    tables = dirty_league()
    root = tmp_path_factory.mktemp("streams")

    def run_job(name):
        job = JOBS[name]
        input_dir = str(root / name / "inbox")
        output_dir = str(root / name / "out")
        shuffled_rows = {
            t: random.Random(1).sample(tables[t], len(tables[t])) for t in job.feeds
        }
        for batch_index in range(3):
            for table, rows in shuffled_rows.items():
                append_rows(input_dir, table, rows[batch_index::3])
            if batch_index == 2:
                delete_last_commit(*Path(output_dir, "_checkpoints").iterdir())
            feeds = read_feeds(spark, input_dir)
            job.start(
                feeds, read_league(spark, dirty_dir), output_dir
            ).awaitTermination()
        return output_dir

    with override_spark_conf(spark, CLUSTER_LIKE_CONF), ThreadPoolExecutor() as pool:
        return {name: pool.submit(run_job, name) for name in JOBS}


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_despite_reordering_and_restarts(
    spark, dirty_dir, streamed, name
):
    expected = run_sql(dirty_dir, JOBS[name].expected)
    actual_df = JOBS[name].table(spark, streamed[name].result()).read()
    assert expected.num_rows
    assert_same_table(actual_df.select(*expected.schema.names).toArrow(), expected)


def test_fact_ingest_time_keys_match_time_dimension(spark, streamed):
    output_dir = streamed["fact_ingest"].result()
    weeks = collect_sorted_rows(
        Warehouse(spark, output_dir).table("dim_time").read(), "id", *WEEK
    )
    fact_weeks_df = (
        fact.appended_fact_table(spark, output_dir)
        .read()
        .select("fk_time", *WEEK)
        .distinct()
    )
    assert (
        collect_sorted_rows(
            fact_weeks_df.filter("fk_time IS NOT NULL OR week_number IS NOT NULL")
        )
        == weeks
    )
    assert [week[0] for week in weeks] == list(
        range(1, len({week[1:] for week in weeks}) + 1)
    )


def test_fact_ingest_writes_warehouse_partitioned_by_region_and_tournament(
    spark, streamed
):
    warehouse = Warehouse(spark, streamed["fact_ingest"].result())
    partitions = set(
        collect_sorted_rows(warehouse.read(FACT), "region", "tournament_id")
    )
    expected = {
        f"region={region}/tournament_id={tournament_id}"
        for region, tournament_id in partitions
    }
    assert list_leaf_dirs(f"{warehouse.folder}/{FACT}") == expected


@pytest.mark.parametrize("name", ["fact_ingest", "recurring_ingest"])
def test_streaming_ingest_writes_dimensions(spark, streamed, name):
    assert Warehouse(spark, streamed[name].result()).read("dim_team").count() == 12


def test_reading_unwritten_dimension_raises(spark, sample, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace(StarPlan(spark, sample).fact_and_weeks(), DEFAULT_SCOPE)
    with pytest.raises(WarehouseNotReadyError, match="dim_player has not been written"):
        warehouse.read("dim_player")


def test_recurring_ingest_time_keys_resolve_within_tournament(spark, streamed):
    warehouse = Warehouse(spark, streamed["recurring_ingest"].result())
    assert set(
        collect_sorted_rows(check_partition_consistency(warehouse), "n_unresolved")
    ) == {(0,)}


def test_fact_ingest_rejects_batch_built_warehouse(spark, sample, sample_dir, tmp_path):
    build_warehouse(spark, sample, str(tmp_path))
    with pytest.raises(ValueError, match="holds a built warehouse"):
        fact.start_fact_ingest(read_feeds(spark, sample_dir), sample, str(tmp_path))


def test_scoreboard_row_transitions_from_live_to_final_to_deleted(
    spark, tmp_path, monkeypatch
):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "out")
    stat = {
        "id": 1,
        "match_map_id": 5,
        "person_id": 2,
        "team_id": 3,
        "cached_fantasy_score": 4.0,
    }
    match_map = {"id": 5, "match_id": 6}

    def run_scoreboard(stat_changes, map_changes):
        append_rows(input_dir, "stat_change", stat_changes)
        append_rows(input_dir, "match_map_change", map_changes)
        changes.start_live_scoreboard(
            read_feeds(spark, input_dir), output_dir
        ).awaitTermination()
        scoreboard_df = changes.scoreboard_table(spark, output_dir).read()
        return collect_sorted_rows(
            scoreboard_df, "status", "live_score", "counted_score"
        )

    assert run_scoreboard([make_change(1, "insert", stat)], []) == []
    assert run_scoreboard([], [make_change(1, "insert", match_map)]) == [
        ("live", 4.0, 0.0)
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "replace", stop)
        run_scoreboard([], [make_change(2, "update", match_map | {"complete": True})])
    assert run_scoreboard([], []) == [("final", 4.0, 4.0)]
    assert run_scoreboard([make_change(9, "delete", {"id": 1})], []) == []
    assert run_scoreboard([make_change(8, "update", stat)], []) == []
