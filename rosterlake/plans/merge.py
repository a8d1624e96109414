"""Merge a source table's change log into a stored copy of that table."""

from pyspark.sql import DataFrame

from rosterlake.operators.changes import get_latest_versions
from rosterlake.sinks.keyed import VersionedTable
from rosterlake.storage import ScratchSpace


def merge_changes(table: VersionedTable, change_log: DataFrame) -> None:
    """Merge inserts, updates and deletes into ``table``.

    The merge is idempotent, and the log may arrive in any number of batches and in any order.
    """
    with ScratchSpace(table.spark) as scratch:
        latest_versions = scratch.store(get_latest_versions(change_log))
        table.replace(scratch.store(table.newer(latest_versions)))
