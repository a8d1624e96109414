"""Find weekly player totals that differ after the change logs are applied."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.config import COMPLETE_MAPS, Scope
from rosterlake.functions.results import total
from rosterlake.operators.frames import union_by_name
from rosterlake.plans.impact import compute_change_impact, filter_to_matches
from rosterlake.sources.league import League
from rosterlake.star.fact import fact_rows, has_week
from rosterlake.star.schemas import WEEK
from rosterlake.storage import ScratchSpace

_SCORE_TOLERANCE = 1e-6


def find_restated_scores(
    snapshot: League, scratch: ScratchSpace, scope: Scope = COMPLETE_MAPS
) -> DataFrame:
    """Return old and new map counts and scores for each added, removed or changed player-week.

    Only stages affected by a change are compared. The result reads from ``scratch``.
    """
    impact = compute_change_impact(snapshot, scratch)
    schedule = snapshot["tournament_match"].selectExpr(
        "id AS match_id", "tournament_phase_id"
    )
    affected_stages = impact.touched("tournament_phase").toDF("tournament_phase_id")
    stage_matches = scratch.store(
        schedule.join(affected_stages, "tournament_phase_id", "left_semi")
    )

    def select_scores(league: League, prefix: str) -> DataFrame:
        fact = fact_rows(league, scope).filter(has_week())
        measure_exprs = [f"1 AS {prefix}_maps", f"fantasy_score AS {prefix}_score"]
        return fact.selectExpr("fk_player", *WEEK, *measure_exprs)

    before = select_scores(filter_to_matches(snapshot, stage_matches, scratch), "old")
    after = select_scores(impact.after_within(stage_matches, scratch), "new")
    measures = ["old_maps", "new_maps", "old_score", "new_score"]
    old_maps, new_maps, old_score, new_score = map(F.col, measures)
    status = (
        F.when(old_maps == 0, "added")
        .when(new_maps == 0, "removed")
        .otherwise("changed")
    )
    return (
        union_by_name([before, after])
        .groupBy("fk_player", *WEEK)
        .agg(*(total(name).alias(name) for name in measures))
        .filter(
            (old_maps != new_maps) | (F.abs(old_score - new_score) > _SCORE_TOLERANCE)
        )
        .select("fk_player", *WEEK, status.alias("status"), *measures)
    )
