"""Decision lists learned by sequential covering (Fürnkranz and Widmer, 1994; Cohen, 1995)."""

import math
import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_COMPARISONS = {">": operator.gt, "<=": operator.le}

Features = Mapping[str, np.ndarray] | Mapping[str, Column]


@dataclass(frozen=True)
class Condition:
    """A comparison of a feature against a threshold, using ``>`` or ``<=``."""

    feature: str
    comparison: str
    threshold: float

    def holds(self, features: Features) -> np.ndarray | Column:
        """Evaluate the condition on NumPy arrays or Spark columns, returning a boolean mask."""
        return _COMPARISONS[self.comparison](features[self.feature], self.threshold)

    def __str__(self) -> str:
        return f"{self.feature} {self.comparison} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Features) -> np.ndarray | Column:
        """Return a boolean mask of the rows that satisfy all conditions."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a ``CASE WHEN`` returning the first matching rule as text, or null if none match."""
    if not rules:
        return F.lit(None).cast("string")
    branches = [(rule.holds(features), str(rule)) for rule in rules]
    return reduce(
        lambda acc, branch: acc.when(*branch), branches[1:], F.when(*branches[0])
    )


def learn_rules(
    features: Mapping[str, np.ndarray],
    is_positive: np.ndarray,
    max_rules: int = 20,
    max_conditions: int = 4,
) -> list[Rule]:
    """Learn rules that cover the positive examples. Examples must be in random order.

    Each rule is grown on two thirds of the uncovered examples and pruned on the held-out third.
    Learning stops when a rule's holdout precision is not significantly above 50%, so label noise
    yields no rules.
    """
    rules: list[Rule] = []
    uncovered = np.ones(len(is_positive), bool)
    while len(rules) < max_rules:
        held_out = (np.arange(len(is_positive)) + len(rules)) % 3 == 0
        conditions = tuple(
            _grow_rule(features, is_positive, uncovered & ~held_out, max_conditions)
        )
        prefixes = [Rule(conditions[:end]) for end in range(1, len(conditions) + 1)]
        precision_bounds = {
            rule: _wilson_lower_bound(
                is_positive[uncovered & held_out & rule.holds(features)]
            )
            for rule in prefixes
        }
        best_rule = max(prefixes, key=precision_bounds.get, default=None)
        if best_rule is None or precision_bounds[best_rule] <= 0.5:
            break
        rules.append(best_rule)
        uncovered &= ~best_rule.holds(features)
    return rules


def _grow_rule(
    features: Mapping[str, np.ndarray],
    is_positive: np.ndarray,
    covered: np.ndarray,
    max_conditions: int,
) -> Iterator[Condition]:
    for _ in range(max_conditions):
        candidates = [
            split
            for name, values in features.items()
            for split in _find_best_splits(name, values[covered], is_positive[covered])
        ]
        gain, condition = max(candidates, key=operator.itemgetter(0), default=(0, None))
        if gain <= 0:
            return
        yield condition
        covered = covered & condition.holds(features)


def _find_best_splits(
    feature: str, values: np.ndarray, is_positive: np.ndarray
) -> Iterator[tuple[float, Condition]]:
    """Yield the highest FOIL information gain and its condition for each comparison operator."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2 or not is_positive.any():
        return
    n_below, n_pos_below = (
        np.cumsum(np.bincount(inverse, w))[:-1] for w in (None, is_positive)
    )
    counts = {
        ">": (is_positive.sum() - n_pos_below, len(values) - n_below),
        "<=": (n_pos_below, n_below),
    }
    for comparison, (n_pos, n_covered) in counts.items():
        gains = n_pos * np.log2(np.maximum(n_pos, 1) / n_covered / is_positive.mean())
        best = gains.argmax()
        yield gains[best], Condition(
            feature, comparison, _pick_round_threshold(*unique_values[best : best + 2])
        )


def _pick_round_threshold(low: float, high: float) -> float:
    """Pick a threshold with few significant digits from the middle half of ``[low, high]``."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 16))
    return next(
        (x for x in rounded if abs(x - midpoint) <= (high - low) / 4), float(low)
    )


def _wilson_lower_bound(outcomes: np.ndarray, z: float = 1.645) -> float:
    """Return the Wilson score lower bound on the success rate (one-sided 95% by default)."""
    n, successes = len(outcomes), int(outcomes.sum())
    if n == 0:
        return 0.0
    return (
        successes
        + z * z / 2
        - z * math.sqrt(successes * (n - successes) / n + z * z / 4)
    ) / (n + z * z)
