"""Load fact_player_price, which holds one price per player and week."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rosterlake.functions.results import total
from rosterlake.sinks.shelved import BucketedTable
from rosterlake.sinks.table import ParquetTable
from rosterlake.star.prices import OUTCOMES, resolve_price_keys, priced

log = logging.getLogger(__name__)


def load_prices(
    table: ParquetTable | BucketedTable,
    feed: DataFrame,
    players: DataFrame,
    weeks: DataFrame,
) -> dict[str, int]:
    """Overwrite the price fact and return feed row counts by outcome, observed during the write.

    Each feed row is counted once: as ``incomplete`` if it lacks a key or the price, otherwise as
    ``no_player``, ``no_week`` or ``priced``.
    """
    resolved = resolve_price_keys(feed, players, weeks)
    observation = Observation()
    metrics = [
        total("feed_rows", F.col("outcome") == name).alias(name) for name in OUTCOMES
    ]
    table.overwrite(priced(resolved.observe(observation, *metrics)))
    # If the output is empty, adaptive query execution can prune the observed node from the plan.
    was_observed = bool(table.read().inputFiles())
    outcome_counts = (
        observation.get if was_observed else resolved.agg(*metrics).first().asDict()
    )
    log.info("price feed rows by outcome: %s", outcome_counts)
    return outcome_counts
