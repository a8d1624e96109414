"""Predict a player's role from a stat row's counters using quadratic discriminant analysis.

All counters grow with map duration, so roles differ in counter ratios rather than magnitudes.
A multivariate Gaussian with full covariance over the log-transformed counters captures this.
"""

import math
from datetime import date
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rosterlake.config import ROLES, TRAINING_CUTOFF
from rosterlake.functions.predicates import all_not_null
from rosterlake.functions.weeks import utc_start_of_day

# Per-counter scale below which differences are treated as noise.
_COUNTER_SCALES = {
    "eliminations": 1,
    "assists": 1,
    "deaths": 1,
    "damage_dealt": 100,
    "healing_done": 100,
    "damage_mitigated": 100,
}

# Added to every variance so that a zero-variance counter cannot rule out a role.
_VARIANCE_FLOOR = 0.01


def impute_roles(stats: DataFrame, cutoff: date = TRAINING_CUTOFF) -> DataFrame:
    """Train on labelled rows before ``cutoff`` and return a ``predicted_role`` for all other rows.

    Rows with a null counter are excluded. Training is a single aggregation.
    """
    log_stats = stats.filter(all_not_null(*_COUNTER_SCALES)).withColumns(
        {
            name: F.log1p(F.abs(F.col(name) / scale))
            for name, scale in _COUNTER_SCALES.items()
        }
    )
    is_training = F.col("role").isin(*ROLES) & (
        F.col("match_start_date") < utc_start_of_day(cutoff)
    )
    second_moments = [
        F.expr(f"avg({a} * {b})")
        for a, b in combinations_with_replacement(_COUNTER_SCALES, 2)
    ]
    moments = (
        log_stats.filter(is_training)
        .groupBy("role")
        .agg(
            F.count("*").alias("n_rows"),
            F.array(*map(F.avg, _COUNTER_SCALES)).alias("means"),
            F.array(*second_moments).alias("products"),
        )
    )
    log_likelihoods = dict.fromkeys(ROLES, F.lit(-math.inf))
    log_likelihoods |= {
        row.role: _joint_log_likelihood(row) for row in moments.collect()
    }
    prediction = F.greatest(
        *(
            F.struct(log_likelihoods[role].alias("evidence"), F.lit(role).alias("role"))
            for role in ROLES
        )
    )
    return log_stats.filter(~is_training.eqNullSafe(True)).select(
        F.col("id").alias("pms_id"), "role", prediction["role"].alias("predicted_role")
    )


def _joint_log_likelihood(moments: Row) -> Column:
    """Return log(class prior * density) for one role, up to a constant shared by all roles."""
    second_moments = np.zeros((len(_COUNTER_SCALES), len(_COUNTER_SCALES)))
    upper_indices = np.triu_indices_from(second_moments)
    second_moments[upper_indices] = second_moments.T[upper_indices] = moments.products
    covariance = second_moments - np.outer(moments.means, moments.means)
    cholesky_factor = np.linalg.cholesky(
        covariance + _VARIANCE_FLOOR * np.eye(len(_COUNTER_SCALES))
    )
    log_likelihood = F.lit(math.log(moments.n_rows / cholesky_factor.diagonal().prod()))
    for weights in np.linalg.inv(cholesky_factor):
        terms = (
            f"{weight:.17e} * {name}" for name, weight in zip(_COUNTER_SCALES, weights)
        )
        deviation = F.expr(" + ".join(terms)) - float(weights @ moments.means)
        log_likelihood -= deviation * deviation / 2
    return log_likelihood
