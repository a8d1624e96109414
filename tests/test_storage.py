from pathlib import Path
from types import SimpleNamespace

import pytest

from rosterlake import storage
from rosterlake.storage import (
    ScratchSpace,
    materialize,
    read_marker,
    get_shared_folder,
    write_note,
)


def test_materialize_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    df = materialize(spark.range(5))
    assert set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before
    assert df.count() == 5


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_scratch_space_removes_only_its_own_tables(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    with ScratchSpace(spark, str(tmp_path)) as scratch:
        assert scratch.store(spark.range(3)).count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_failed_write_preserves_marker_contents(spark, tmp_path):
    path = str(tmp_path / "state" / "note")
    write_note(spark, path, "first")
    # Deliberately use unencodable text so the write fails after the file is opened.
    with pytest.raises(UnicodeEncodeError):
        write_note(spark, path, "\ud800")
    assert read_marker(spark, path) == "first"
    write_note(spark, path, "second")
    assert read_marker(spark, path) == "second"


def test_marker_is_replaced_when_plain_rename_cannot_overwrite(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "note")
    write_note(spark, path, "first")
    local_fs, hadoop_path = storage._locate_note(spark, path)
    fake_hdfs = SimpleNamespace(
        create=local_fs.create,
        getUri=local_fs.getUri,
        getConf=local_fs.getConf,
        rename=lambda *_: False,
    )
    with monkeypatch.context() as patch:
        patch.setattr(storage, "_locate_note", lambda *_: (fake_hdfs, hadoop_path))
        write_note(spark, path, "second")
    assert read_marker(spark, path) == "second"
