"""Intermediate tables on shared storage for jobs that shuffle a whole corpus more than once."""

from pyspark.sql import DataFrame

from rosterlake.storage import ScratchSpace

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace(ScratchSpace):
    """A scratch directory that cleans up upstream shuffle files after writing each table.

    Once a table is written, those files are never read again, even after executor loss. Peak disk
    usage is then that of the job's largest step rather than the sum of all steps.

    Materializing an aggregate before joining it back also helps with skew: Spark splits a hot key
    only if both sides of the join come directly from a shuffle.
    """

    def store(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` and return a DataFrame that reads the written data."""
        previous_setting = self.spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().store(df, partition_by)
        finally:
            self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def materialize_result(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage, retaining the files so the returned DataFrame can read them."""
    return Workspace(df.sparkSession).store(df)
