"""The extract step exposed as a query over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.sources.league import read_checked_league
from rosterlake.storage import new_temp_path
