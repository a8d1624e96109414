import random
from functools import partial

import pyarrow.parquet as pq
import pytest

from rosterlake.operators.frames import create_literal_df
from rosterlake.sinks.keyed import KeyedTable
from rosterlake.sinks.table import ParquetTable
from rosterlake.sources.schemas import BIGINT, STRING, extend_schema, schema_of
from tests.support import (
    list_data_files,
    get_physical_plan,
    collect_sorted_rows,
    override_spark_conf,
    stop,
)

SCHEMA = schema_of(key=BIGINT, label=STRING)


def frame(spark, *rows):
    return create_literal_df(spark, rows, "key bigint, label string")


def create_labeled_df(spark, ids, label):
    return spark.range(ids.start, ids.stop, ids.step).selectExpr(
        "id AS key", f"'{label}' AS label"
    )


def count_rows_written(directory, write_fn):
    files_before = list_data_files(directory)
    write_fn()
    return sum(
        pq.read_metadata(directory / path).num_rows
        for path in list_data_files(directory) - files_before
    )


@pytest.fixture
def keyed(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])
    table.overwrite(frame(spark, (0, "a"), (1, "b"), (1, "c"), (2, "d"), (5, "e")))
    return table


@pytest.fixture
def partitioned(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "table"), SCHEMA, ("key",))
    table.overwrite(frame(spark, (1, "a"), (1, "b"), (2, "c")))
    return table


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_overwrite_where_clears_target_partitions_with_no_new_rows(
    spark, tmp_path, session_mode
):
    table_dir = tmp_path / "odd 100% + name"
    table = ParquetTable(
        spark, str(table_dir), extend_schema(SCHEMA, amount=BIGINT), ("label", "key")
    )

    def create_amounts_df(*rows):
        return frame(spark, *rows).selectExpr("*", "10 * key AS amount")

    with override_spark_conf(
        spark, {"spark.sql.sources.partitionOverwriteMode": session_mode}
    ):
        table.overwrite(create_amounts_df((9, "gone")))
        table.overwrite(create_amounts_df((1, "a"), (2, "../b %20+"), (3, "a")))
        unaffected_files = {
            path for path in list_data_files(table_dir) if "key=3" in path
        }
        table.overwrite_where(
            create_amounts_df((1, "moved")), frame(spark, (1, ""), (2, ""))
        )
    assert collect_sorted_rows(table.read()) == [(1, "moved", 10), (3, "a", 30)]
    assert {
        path for path in list_data_files(table_dir) if "moved" not in path
    } == unaffected_files


def test_replace_upserts_or_deletes_all_rows_for_key(spark, keyed):
    for _ in range(2):
        keyed.replace(
            frame(spark, (1, "B"), (7, "new")), frame(spark, (1, ""), (2, ""))
        )
        assert collect_sorted_rows(keyed.read()) == [
            (0, "a"),
            (1, "B"),
            (5, "e"),
            (7, "new"),
        ]


def test_sparse_updates_write_same_row_count_regardless_of_table_size(spark, tmp_path):
    changes = create_labeled_df(spark, range(0, 10_000, 100), "new")
    for size in (10_000, 100_000):
        table = KeyedTable(spark, str(tmp_path / str(size)), SCHEMA, ["key"])
        table.overwrite(create_labeled_df(spark, range(size), "old"))
        assert count_rows_written(tmp_path, partial(table.replace, changes)) == 100
        assert collect_sorted_rows(table.read().groupBy("label").count()) == [
            ("new", 100),
            ("old", size - 100),
        ]


def test_layer_compaction_keeps_latest_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    rng = random.Random(1)
    table.overwrite(create_labeled_df(spark, range(200), "old"))
    expected = dict.fromkeys(range(200), "old")
    for step, n_changes in enumerate([30, 2, 2, 2, 30, 2]):
        deleted_key, *upserted_keys = rng.sample(range(40), n_changes)
        rows = [(key, f"step {step}") for key in upserted_keys]
        table.replace(frame(spark, *rows), frame(spark, (deleted_key, "")))
        expected = {
            key: label for key, label in expected.items() if key != deleted_key
        } | dict(rows)
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert len(list(tmp_path.glob("_layer-*"))) <= 5


def test_lookup_pushes_down_key_range_filters(spark, keyed):
    matched_df = keyed.lookup(
        frame(spark, (1, ""), (5, ""), (-(2**63), ""), (2**63 - 1, ""))
    )
    assert collect_sorted_rows(matched_df) == [(1, "b"), (1, "c"), (5, "e")]
    assert any(
        "PushedFilters" in line and "OrEqual(key,5)" in line
        for line in get_physical_plan(matched_df)
    )


def test_interrupted_update_leaves_table_unchanged(spark, keyed, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("rosterlake.sinks.keyed.write_note", stop)
        keyed.replace(frame(spark, (1, "abandoned")), batch=0)
    assert not keyed.has_batch(0)

    keyed.replace(frame(spark, (2, "D")), batch=0)
    assert collect_sorted_rows(keyed.read()) == [
        (0, "a"),
        (1, "b"),
        (1, "c"),
        (2, "D"),
        (5, "e"),
    ]
    assert keyed.has_batch(0)


def test_recover_restores_rows_lost_in_failed_write(partitioned, tmp_path, monkeypatch):
    def delete_partition_and_fail(*_):
        for path in (tmp_path / "table" / "key=1").iterdir():
            path.unlink()
        raise OSError(
            "stopped between removing the old files and moving the new ones in"
        )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ParquetTable, "recover", delete_partition_and_fail)
        partitioned.rewrite(partitioned.read().filter("key = 1").replace("b", "B"))

    partitioned.recover()
    assert collect_sorted_rows(partitioned.read()) == [(1, "B"), (1, "a"), (2, "c")]
    partitioned.rewrite(partitioned.read())
    staged_files = [
        tmp_path / "_state" / path for path in list_data_files(tmp_path / "_state")
    ]
    assert sum(pq.read_metadata(path).num_rows for path in staged_files) == 0


def test_pending_write_does_not_revert_later_overwrite(spark, partitioned, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ParquetTable, "recover", stop)
        partitioned.rewrite(frame(spark, (1, "abandoned")))

    partitioned.overwrite(frame(spark, (1, "reloaded")))
    partitioned.recover()
    assert collect_sorted_rows(partitioned.read()) == [(1, "reloaded")]


def test_compacts_only_partitions_with_too_many_files(spark, partitioned, tmp_path):
    unaffected_files = list_data_files(tmp_path / "table" / "key=2")
    for label in "de":
        partitioned.append(frame(spark, (1, label)))
    partitioned.compact(frame(spark, (1, ""), (2, "")), spare_files=2)
    assert len(list_data_files(tmp_path / "table" / "key=1")) == 1
    assert list_data_files(tmp_path / "table" / "key=2") == unaffected_files
    assert collect_sorted_rows(partitioned.read()) == [
        (1, "a"),
        (1, "b"),
        (1, "d"),
        (1, "e"),
        (2, "c"),
    ]
