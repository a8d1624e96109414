"""League constants and configuration shared across jobs."""

from dataclasses import dataclass
from datetime import date

# Regions the fantasy game covers, with their keys in dim_region.
REGION_KEYS = {"NA": 1, "EMEA": 2, "korea": 3}

# Region label for tournaments with teams from multiple regions.
GLOBAL_REGION = "global"

# Phase types included in and excluded from fantasy scoring.
SCORED_PHASE_TYPES = ("regular_season", "bracket")
UNSCORED_PHASE_TYPES = ("groups", "other")

ROLES = ("TANK", "DAMAGE", "SUPPORT")

# By default, models train on data before this date and predict from this date onward.
TRAINING_CUTOFF = date(2025, 10, 1)


@dataclass(frozen=True)
class Scope:
    """Filters that select stat rows for the fact table. Matching is exact and case-sensitive."""

    regions: tuple[str, ...] = tuple(REGION_KEYS)
    phase_types: tuple[str, ...] = SCORED_PHASE_TYPES
    complete_only: bool = False


DEFAULT_SCOPE = Scope()
COMPLETE_MAPS = Scope(complete_only=True)


@dataclass(frozen=True)
class BuildVariants:
    """Warehouse build options that can be enabled independently."""

    # Replace player, team, map and hero source ids with surrogate keys starting at 1.
    surrogate_keys: bool = False
    # Count a whole playoff bracket as week 1.
    one_week_brackets: bool = False
    # Assign global tournament rows to their team's home region.
    region_from_team: bool = False


NO_VARIANTS = BuildVariants()


@dataclass(frozen=True)
class ScoringRules:
    """Fantasy scoring weights. Output is damage dealt plus healing done."""

    eliminations_per_point: int = 3
    points_per_death: float = -1.0
    points_per_output_step: float = 0.5
    output_step: int = 1000

    def __post_init__(self) -> None:
        if self.eliminations_per_point <= 0 or self.output_step <= 0:
            raise ValueError("eliminations_per_point and output_step must be positive")


DEFAULT_SCORING = ScoringRules()


def parse_regions(option: str) -> tuple[str, ...]:
    """Split a comma-separated region list, trimming names and dropping blanks and duplicates."""
    return tuple(dict.fromkeys(filter(None, map(str.strip, option.split(",")))))
