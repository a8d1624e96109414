"""Reports computed from warehouse tables, without reading any source table or feed."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.analytics import form, matchups, rankings, splits, standings, value
from rosterlake.operators.frames import union_by_name
from rosterlake.plans.inspection import with_week
from rosterlake.sinks.warehouse import Warehouse
from rosterlake.star.schemas import FACT, PRICE_FACT, TEAM_MATCH_FACT, TIMELINE, WEEK

TableReader = Callable[[str], DataFrame]


def _team_record(read: TableReader) -> DataFrame:
    return standings.team_record(read(TEAM_MATCH_FACT))


REPORTS: dict[str, Callable[[TableReader], DataFrame]] = {
    "player_weekly": lambda read: form.player_weekly(
        read(TIMELINE), read("dim_player"), read("dim_time")
    ),
    "recent_maps": lambda read: form.recent_maps(read(TIMELINE)),
    "recent_matches": lambda read: form.recent_matches(read(TIMELINE)),
    "recent_weeks": lambda read: form.recent_weeks(read(TIMELINE)),
    "rolling_form": lambda read: form.rolling_form(read(TIMELINE)),
    "player_trend": lambda read: form.player_trend(read(TIMELINE)),
    "player_consistency": lambda read: form.player_consistency(read(FACT)),
    "vs_opponent_strength": lambda read: splits.by_opponent_strength(
        read(FACT), _team_record(read)
    ),
    "win_loss_split": lambda read: splits.by_result(read(FACT)),
    "player_by_map": lambda read: splits.by_game_map(read(FACT), read("dim_gamemap")),
    "value_rating": lambda read: value.value_rating(
        read(TIMELINE), with_week(read(PRICE_FACT), read("dim_time"))
    ),
    "team_record": _team_record,
    "team_strength": lambda read: standings.team_strength(_team_record(read)),
    "strength_of_schedule": lambda read: standings.strength_of_schedule(
        read(TEAM_MATCH_FACT)
    ),
    "points_allowed_by_role": lambda read: matchups.points_allowed_by_role(read(FACT)),
    "role_percentiles": lambda read: rankings.role_percentiles(read(FACT)),
    "roster_pool_leaderboard": lambda read: rankings.pool_leaderboard(
        read(FACT), read("dim_player")
    ),
}

# SQL expressions for each player report's map count and primary metric.
_SUMMARY_METRICS = {
    "recent_maps": ("maps", "avg_score"),
    "recent_matches": ("maps", "avg_score"),
    "recent_weeks": ("maps", "avg_score"),
    "player_trend": ("maps", "slope"),
    "vs_opponent_strength": ("maps", "avg_score"),
    "win_loss_split": ("win_maps + loss_maps", "gap"),
    "player_by_map": ("maps", "avg_score"),
    "value_rating": ("CAST(NULL AS BIGINT)", "value_rating"),
}
_SUMMARY_KEYS = (
    "fk_player",
    "region",
    "opponent_tier",
    "level",
    "map_type",
    "fk_map",
    *WEEK,
)


def stored_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Return the named report from ``REPORTS`` in full. Fails if a required table is stale."""
    return REPORTS[name](warehouse.read)


def player_headlines(warehouse: Warehouse) -> DataFrame:
    """Union the eight player reports, selecting the report name, keys, ``maps`` and ``figure``."""
    read = cache(warehouse.read)
    reports = (
        REPORTS[name](read).withColumns(
            {
                "report": F.lit(name),
                "maps": F.expr(maps_expr),
                "figure": F.expr(metric_expr),
            }
        )
        for name, (maps_expr, metric_expr) in _SUMMARY_METRICS.items()
    )
    return union_by_name(reports).select("report", *_SUMMARY_KEYS, "maps", "figure")
