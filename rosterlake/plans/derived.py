"""Tables derived from the fact table: team matches, prices and each player's map sequence.

Derived tables are opt-in. Once created, they are kept in sync by every build and refresh. A table
that a job could not update is stale and cannot be read until it is rebuilt.
"""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame

from rosterlake.parallel import run_concurrently
from rosterlake.plans.impact import compute_change_impact
from rosterlake.plans.prices import load_prices
from rosterlake.sinks.warehouse import Warehouse
from rosterlake.sources.conform import SourceError
from rosterlake.sources.league import League
from rosterlake.star.aggregates import team_matches_from_fact
from rosterlake.star.fact import fact_rows
from rosterlake.star.prices import resolve_price_keys, priced
from rosterlake.star.schemas import (
    DERIVED_SCHEMAS,
    FACT_DETAIL,
    FACT_PARTITIONING,
    PRICE_FACT,
    TEAM_MATCH_FACT,
    WEEK,
)
from rosterlake.storage import ScratchSpace

log = logging.getLogger(__name__)


def write_derived_tables(
    warehouse: Warehouse,
    league: League,
    table_names: Collection[str] = tuple(DERIVED_SCHEMAS),
    fact: DataFrame | None = None,
) -> None:
    """Fully rebuild the given tables from the same sources and change logs as the fact table.

    Pass materialized ``fact`` rows, including their intermediate columns, to avoid recomputation.
    """
    with warehouse.deriving(table_names), ScratchSpace(warehouse.spark) as scratch:
        league = compute_change_impact(league, scratch, warehouse.follow()).after()
        if fact is None:
            fact = fact_rows(league, warehouse.scope())
            if len(table_names) > 1:
                fact = scratch.store(fact.select(*FACT_DETAIL))

        def write_table(name: str) -> None:
            if name == PRICE_FACT:
                load_prices(
                    warehouse.table(name), *_get_price_inputs(warehouse, league, fact)
                )
            else:
                warehouse.table(name).overwrite(
                    _build_derived_rows(name, warehouse, league, fact)
                )

        run_concurrently(warehouse.spark, table_names, write_table)


def refresh_derived(
    warehouse: Warehouse, league: League, fact: DataFrame, tournaments: DataFrame
) -> None:
    """Overwrite the derived rows for ``tournaments`` using their updated ``fact`` rows."""
    current_tables = [
        name for name, is_current in warehouse.derived().items() if is_current
    ]
    derivable_tables = get_derivable_tables(league, current_tables)
    warehouse.mark_outdated(set(current_tables) - set(derivable_tables))

    def refresh_table(name: str) -> None:
        warehouse.table(name).overwrite_where(
            _build_derived_rows(name, warehouse, league, fact), tournaments
        )

    run_concurrently(warehouse.spark, derivable_tables, refresh_table)


def get_derivable_tables(league: League, table_names: Collection[str]) -> list[str]:
    """Return the tables whose inputs are available (e.g. a database source has no price feed)."""
    try:
        if PRICE_FACT in table_names:
            league["player_price"]
    except SourceError as exc:
        log.warning("%s cannot be kept up to date: %s", PRICE_FACT, exc)
        return [name for name in table_names if name != PRICE_FACT]
    return list(table_names)


def _build_derived_rows(
    name: str, warehouse: Warehouse, league: League, fact: DataFrame
) -> DataFrame:
    if name == PRICE_FACT:
        return priced(resolve_price_keys(*_get_price_inputs(warehouse, league, fact)))
    return team_matches_from_fact(fact) if name == TEAM_MATCH_FACT else fact


def _get_price_inputs(
    warehouse: Warehouse, league: League, fact: DataFrame
) -> tuple[DataFrame, ...]:
    """Return the price feed, players and weeks. Weeks with no fact rows left get no prices."""
    fact_weeks = fact.select(*FACT_PARTITIONING, *WEEK).distinct()
    weeks = fact_weeks.join(
        warehouse.stored("dim_time").select("id", *WEEK), list(WEEK)
    )
    return league["player_price"], warehouse.stored("dim_player"), weeks
