import uuid

import pytest

from rosterlake.cli import main
from rosterlake.config import Scope
from rosterlake.sinks.warehouse import Warehouse
from rosterlake.star.schemas import FACT
from rosterlake.streaming.leaders import leaders_table
from tests.support import collect_sorted_rows


def test_end_to_end_from_extract_to_sql(spark, sample_dir, tmp_path):
    staging_dir = str(tmp_path / "staged")
    warehouse_dir = str(tmp_path / "warehouse")
    options = ["--regions", " NA,,korea", "--filter-complete-only"]
    count_sql = f"SELECT region, count(*) AS n FROM {FACT} GROUP BY region"
    commands = [
        ["extract", "--source-dir", sample_dir, "--output-dir", staging_dir],
        ["build", "--source-dir", staging_dir, "--output-dir", warehouse_dir, *options],
        [
            "refresh",
            "--source-dir",
            staging_dir,
            "--output-dir",
            warehouse_dir,
            "--tournaments",
            "1",
            "2",
        ],
        *(
            [job, "--source-dir", sample_dir, "--output-dir", warehouse_dir]
            for job in ("ingest", "team-matches", "prices", "merge-stats")
        ),
        [
            "query",
            "team_record",
            "--warehouse-dir",
            warehouse_dir,
            "--output-dir",
            str(tmp_path),
        ],
        [
            "sql",
            count_sql,
            "--warehouse-dir",
            warehouse_dir,
            "--output-dir",
            str(tmp_path),
        ],
    ]
    for command in commands:
        assert main(command, spark) == 0
    assert Warehouse(spark, warehouse_dir).scope() == Scope(
        regions=("NA", "korea"), complete_only=True
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result.parquet"))
    ) == [("NA", 9)]
    assert set(
        collect_sorted_rows(spark.table("fact_team_match_stats"), "match_id")
    ) == {(100,), (101,)}
    assert spark.read.parquet(str(tmp_path / "team_record.parquet")).count() == 3
    assert main(["query", "recent_maps", "--warehouse-dir", warehouse_dir], spark) == 1


def test_build_without_source_fails_with_clear_error(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.delenv("DATABASE_URL", raising=False)
    assert main(["build", "--output-dir", str(tmp_path)], spark) == 1
    assert "no database address given" in caplog.text


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        (
            ["build", "--source-dir", "nowhere"],
            "nowhere/tournament.parquet does not exist",
        ),
        (
            ["stream", "feed-monitor", "--source-dir", "nowhere"],
            "nowhere does not exist",
        ),
        (
            ["extract", "--database-url", "jdbc:unknown:league"],
            'cannot read "tournament"',
        ),
    ],
)
def test_error_message_identifies_unreachable_source(
    spark, tmp_path, caplog, command, complaint
):
    assert main([*command, "--output-dir", str(tmp_path)], spark) == 1
    assert complaint in caplog.text


def test_extract_does_not_overwrite_source_dir(spark, sample_dir, caplog):
    assert main(
        ["extract", "--source-dir", sample_dir, "--output-dir", f"{sample_dir}/."],
        spark,
    )
    assert "would overwrite its sources" in caplog.text


def test_stream_processes_available_data_and_terminates(spark, sample_dir, tmp_path):
    dir_args = ["--source-dir", sample_dir, "--output-dir", str(tmp_path)]
    assert main(["stream", "weekly-leaders", *dir_args], spark) == 0
    first_week_df = (
        leaders_table(spark, str(tmp_path))
        .read()
        .filter("stage_id = 10 AND week_number = 1")
    )
    assert collect_sorted_rows(first_week_df, "place", "fk_player") == [
        (1, 2),
        (2, 3),
        (3, 1),
    ]
