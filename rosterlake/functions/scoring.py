"""Fantasy score expressions, per player and map."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlake.config import DEFAULT_SCORING, ScoringRules


def score_components(
    rules: ScoringRules = DEFAULT_SCORING,
    damage_col: str = "damage_dealt",
    healing_col: str = "healing_done",
) -> dict[str, Column]:
    """Return the three score components by name. Each is null if any of its inputs is null."""
    output = F.col(damage_col).cast("double") + F.col(healing_col)
    components = {
        "elimination_points": F.floor(
            F.col("eliminations") / rules.eliminations_per_point
        ),
        "death_points": F.col("deaths") * float(rules.points_per_death),
        "output_points": F.floor(output / rules.output_step)
        * float(rules.points_per_output_step),
    }
    # Adding 0.0 casts each component to double and normalizes the -0.0 from zero deaths to 0.0.
    return {name: points + 0.0 for name, points in components.items()}


def compute_fantasy_score(
    rules: ScoringRules = DEFAULT_SCORING,
    damage_col: str = "damage_dealt",
    healing_col: str = "healing_done",
) -> Column:
    """Compute a row's fantasy score. Returns null if any required counter is null."""
    eliminations, deaths, output = score_components(
        rules, damage_col, healing_col
    ).values()
    return eliminations + deaths + output
