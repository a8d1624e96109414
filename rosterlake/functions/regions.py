"""Region keys and roster pools."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlake.config import REGION_KEYS


def region_key(region: Column) -> Column:
    """Return the region's id in dim_region, or null for an unmapped region."""
    keys = [F.when(region == name, key) for name, key in REGION_KEYS.items()]
    return F.coalesce(*keys).cast("long")


def roster_pool(region: Column) -> Column:
    """Map a region to its fantasy roster pool."""
    return F.when(region == "korea", "korea").otherwise("western")
