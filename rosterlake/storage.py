"""Persist intermediate results to shared storage so that they survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from typing import Self

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Check whether the session runs in Spark local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and gets a folder that ends with the process.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="rosterlake-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` and truncate their lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


class ScratchSpace:
    """A private directory for intermediate Parquet tables, deleted when its ``with`` block exits.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the planner accurate
    size statistics. This helps with wide results, the small side of a join, and iterative
    self-joins, where size estimates would otherwise compound without bound.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self.spark = spark
        self._folder = (
            f"{parent or get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def new_path(self) -> str:
        """Return a unique path in the scratch directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def store(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write ``rows`` to Parquet and return a DataFrame that reads them back."""
        path = self.new_path()
        rows.write.parquet(path, partitionBy=partition_by)
        return self.spark.read.schema(rows.schema).parquet(path)

    def discard(self) -> None:
        """Delete the scratch directory, which is uniquely named and used only by this instance."""
        filesystem, hadoop_path = _get_filesystem_and_path(self.spark, self._folder)
        filesystem.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists, on any file system that Spark can access."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, as Spark resolves it."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def is_same_location(spark: SparkSession, one: str, other: str) -> bool:
    """Check whether two paths resolve to the same URI."""
    return resolve_uri(spark, one).rstrip("/") == resolve_uri(spark, other).rstrip("/")


def count_entries(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the paths under ``folder`` that match a glob pattern."""
    escaped_folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", folder)
    filesystem, hadoop_path = _get_filesystem_and_path(
        spark, f"{escaped_folder}/{pattern}"
    )
    return len(filesystem.globStatus(hadoop_path))


def read_marker(spark: SparkSession, path: str) -> str:
    """Read a small marker file, returning an empty string if it does not exist."""
    filesystem, hadoop_path = _locate_note(spark, path)
    if not filesystem.exists(hadoop_path):
        return ""
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file atomically, so a crash leaves either the old or the new text."""
    filesystem, hadoop_path = _locate_note(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = filesystem.create(temp_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not filesystem.rename(temp_path, hadoop_path):
        _rename_with_overwrite(spark, filesystem, temp_path, hadoop_path)


def _rename_with_overwrite(spark: SparkSession, filesystem, source, target) -> None:
    """Rename with ``OVERWRITE``, which HDFS and object stores need to replace an existing file."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        filesystem.getUri(), filesystem.getConf()
    )
    file_context.rename(source, target, options)


def _locate_note(spark: SparkSession, path: str):
    """Return the file system and Hadoop path of a marker file, bypassing local checksum files.

    A marker and its checksum file could not be renamed together atomically.
    """
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    gateway = spark.sparkContext._gateway
    if is_instance_of(gateway, filesystem, "org.apache.hadoop.fs.ChecksumFileSystem"):
        return filesystem.getRawFileSystem(), hadoop_path
    return filesystem, hadoop_path


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
