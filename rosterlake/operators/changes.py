"""Apply a change data capture (CDC) log to a table keyed by ``id``.

Each log entry holds the full row after the change. Entries are ordered only by ``change_id``,
so duplicate and out-of-order deliveries are safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.ordering import top_n_per_group
from rosterlake.operators.sieve import bloom_anti_join


def get_latest_versions(change_log: DataFrame) -> DataFrame:
    """Return each changed row's latest version, with ``last_change_id`` and a ``deleted`` flag."""
    latest_changes = top_n_per_group(change_log, ["id"], [F.desc("change_id")], 1)
    return latest_changes.withColumns(
        {"last_change_id": F.col("change_id"), "deleted": F.col("op") == "delete"}
    ).drop("change_id", "op", "changed_at", "place")


def apply_versions(table: DataFrame, versions: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from ``get_latest_versions`` to ``table``."""
    unchanged_df = bloom_anti_join(table, versions, ["id"])
    return unchanged_df.unionByName(
        versions.filter(~F.col("deleted")).select(*table.columns)
    )
