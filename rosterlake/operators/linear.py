"""Distributed solver for sparse linear systems too large for a single machine."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rosterlake.operators.frames import union_by_name
from rosterlake.operators.joins import (
    get_broadcast_threshold,
    estimate_size_bytes,
    estimate_scan_partitions,
)
from rosterlake.storage import materialize

_BYTES_PER_UNKNOWN = 80

# Each iteration rebroadcasts through the driver, so the broadcast threshold is divided by this.
_EXPECTED_ITERATIONS = 32


class ConvergenceError(RuntimeError):
    """Raised when an iterative method fails to converge to the requested tolerance."""


def solve_symmetric(
    equations: DataFrame,
    matvec: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_iterations: int = 1000,
) -> DataFrame:
    """Solve (D + C) x = b for a positive definite matrix; return each ``unknown``'s ``value``.

    ``equations`` has a row per ``unknown`` with its ``diagonal`` entry of D and its ``target`` in
    b. ``matvec`` multiplies by the symmetric matrix C: it maps (``unknown``, ``value``) rows to
    (``unknown``, ``product``) rows, which need not be aggregated. The solution's maximum absolute
    residual is at most ``tolerance``.

    Uses the conjugate gradient method preconditioned by D, in the Chronopoulos and Gear (1989)
    variant that needs one pass per iteration. Each pass returns only three scalars to the driver.
    Unlike simple relaxation, convergence is barely affected by a few heavily weighted unknowns.
    """
    size_bytes = equations.count() * _BYTES_PER_UNKNOWN
    state = equations.selectExpr(
        "unknown",
        "diagonal",
        "0D AS value",
        "target AS residual",
        "0D AS heading",
        "0D AS effect",
    )
    if not size_bytes:
        return state.select("unknown", "value")
    sum_exprs = [F.sum(name).alias(name) for name in (*state.columns[1:], "product")]
    metric_exprs = [
        F.expr("sum(residual * residual / diagonal) AS size"),
        F.expr("sum(residual * product / diagonal) AS curvature"),
        F.expr("max(abs(residual)) AS worst"),
    ]
    join_hint = (
        "broadcast" if _fits_repeated_broadcast(equations, size_bytes) else "merge"
    )
    prev_squared_norm, step_size = float("inf"), 1.0
    for _ in range(max_iterations):
        preconditioned = state.selectExpr("unknown", "residual / diagonal AS value")
        diagonal_terms = state.selectExpr("*", "residual AS product")
        products = union_by_name(
            [diagonal_terms, matvec(preconditioned.hint(join_hint))]
        )
        observation = Observation()
        state = materialize(
            products.groupBy("unknown")
            .agg(*sum_exprs)
            .observe(observation, *metric_exprs)
        )
        metrics = observation.get
        if metrics["worst"] <= tolerance:
            return state.select("unknown", "value")
        if not metrics["curvature"] > 0:
            raise ConvergenceError(
                "the system is not positive definite, or holds a non-finite number"
            )
        beta = metrics["size"] / prev_squared_norm
        step_size = metrics["size"] / (
            metrics["curvature"] - beta * metrics["size"] / step_size
        )
        state, prev_squared_norm = (
            _conjugate_gradient_step(state, beta, step_size),
            metrics["size"],
        )
    raise ConvergenceError(
        f"no solution within {tolerance} after {max_iterations} iterations"
    )


@contextmanager
def prepartition_matrix(entries: DataFrame, key: str) -> Iterator[DataFrame]:
    """Repartition, sort and cache a stored matrix once for repeated joins on ``key``.

    Lost partitions are recomputed from the stored table. A matrix small enough to broadcast is
    yielded unchanged.
    """
    if _fits_repeated_broadcast(entries, estimate_size_bytes(entries)):
        yield entries
        return
    cached = (
        entries.repartition(estimate_scan_partitions(entries), key)
        .sortWithinPartitions(key)
        .persist()
    )
    try:
        cached.count()
        yield cached.hint("merge")
    finally:
        cached.unpersist()


def _fits_repeated_broadcast(df: DataFrame, size_bytes: int) -> bool:
    return size_bytes * _EXPECTED_ITERATIONS <= get_broadcast_threshold(df)


def _conjugate_gradient_step(
    state: DataFrame, beta: float, step_size: float
) -> DataFrame:
    """Update the search direction (``heading``) and its matrix product (``effect``), then step."""
    direction = f"(residual / diagonal + {beta!r}D * heading)"
    direction_product = f"(product + {beta!r}D * effect)"
    return state.selectExpr(
        "unknown",
        "diagonal",
        f"value + {step_size!r}D * {direction} AS value",
        f"residual - {step_size!r}D * {direction_product} AS residual",
        f"{direction} AS heading",
        f"{direction_product} AS effect",
    )
