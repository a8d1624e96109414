"""Run NumPy code as a grouped-map pandas UDF. The caller must bound the group size."""

import sys
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame


def apply_per_group(
    rows: DataFrame,
    group: Sequence[str],
    func: Callable[..., pd.DataFrame],
    schema: str,
    **kwargs: object,
) -> DataFrame:
    """Call ``func(pdf, **kwargs)`` with each group as a pandas DataFrame.

    The function is pickled by value, so executors need NumPy and pandas but not this library.
    """
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])

    def process_group(pdf: pd.DataFrame) -> pd.DataFrame:
        return func(pdf, **kwargs)

    # Repartition explicitly: AQE coalesces by size in bytes, which underestimates compute cost.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.repartition(n_partitions, *group)
        .groupBy(*group)
        .applyInPandas(process_group, schema)
    )
