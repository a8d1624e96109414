"""Skew-resistant window operations that avoid processing an entire group in one task.

A standard window sorts each group in a single task, which creates stragglers when the data is
skewed by player, region or role. This module range-partitions rows into slices by group and sort
key, so a large group spans many slices. Windows run within each slice, and only per-slice
aggregates are carried over to the next.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rosterlake.operators.frames import union_by_name
from rosterlake.operators.joins import join_null_safe
from rosterlake.storage import materialize

_SLICE_COLUMN = "_slice"
_LEAST_SLICE_ROWS = 100_000
_MOST_SLICE_ROWS = 500_000
_SAMPLES_PER_SLICE = 100

# monotonically_increasing_id stores a row's offset within its partition in the low 33 bits.
_OFFSET_MASK = (1 << 33) - 1


def descending_order(order_by: Sequence[str]) -> list[Column]:
    """Return descending, nulls-last sort expressions, the reverse of ascending, nulls-first."""
    return [F.desc_nulls_last(name) for name in order_by]


def top_n_per_group(
    rows: DataFrame, group: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so each input partition contributes at most
    ``n`` rows per group. This optimization applies for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    ranked = rows.withColumn(
        "place", F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    )
    return ranked.filter(F.col("place") <= n).withColumn(
        "place", F.col("place").cast("long")
    )


def with_dense_ids(
    rows: DataFrame, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Add a consecutive ``id`` from ``after + 1``, ascending by the unique key ``order_by``."""
    partitioned = materialize(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                _SLICE_COLUMN: F.spark_partition_id(),
                "id": F.monotonically_increasing_id(),
            }
        )
    )
    n_slices = partitioned.rdd.getNumPartitions()
    row_counts = (
        dict(partitioned.groupBy(_SLICE_COLUMN).count().collect())
        if n_slices > 1
        else {}
    )
    first_ids = accumulate(
        (row_counts.get(i, 0) for i in range(n_slices)), initial=after + 1
    )
    first_id = F.lit(list(first_ids)).cast("array<bigint>")[F.col(_SLICE_COLUMN)]
    offset = F.col("id").bitwiseAND(_OFFSET_MASK)
    return partitioned.select((first_id + offset).alias("id"), *rows.columns)


def _choose_slice_count(rows: DataFrame, n_rows: int) -> int:
    """Choose one slice per shuffle partition, or fewer for small inputs if AQE coalescing is on.

    Large inputs get more slices to bound the number of rows that each task sorts.
    """
    conf = rows.sparkSession.conf
    n_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    coalesce_enabled = (
        conf.get("spark.sql.adaptive.coalescePartitions.enabled").lower() == "true"
    )
    n_partitions = max(n_partitions, math.ceil(n_rows / _MOST_SLICE_ROWS))
    return min(
        n_partitions,
        math.ceil(n_rows / _LEAST_SLICE_ROWS) if coalesce_enabled else n_rows,
    )


def _sample_range_bounds(keys: DataFrame, n_rows: int, n_slices: int) -> DataFrame:
    """Return one row whose ``cuts`` are the sorted lower bounds of all slices but the first."""
    sample = keys.sample(min(1.0, _SAMPLES_PER_SLICE * n_slices / n_rows), seed=0)
    sorted_keys = sample.agg(F.sort_array(F.collect_list("key")).alias("keys"))
    nth_bound = f"n -> get(keys, n * size(keys) DIV {n_slices})"
    bounds = F.expr(f"transform(sequence(1L, {n_slices - 1}L), {nth_bound})")
    return materialize(sorted_keys.select(bounds.alias("cuts")))


def _with_slice_id(
    rows: DataFrame, key: Column, bounds: DataFrame, n_slices: int
) -> DataFrame:
    """Set the slice id to the number of bounds at or below ``key``, using bitwise binary search."""
    slice_id = F.col(_SLICE_COLUMN)
    for bit in reversed(range((n_slices - 1).bit_length())):
        candidate_id = slice_id + (1 << bit)
        meets_bound = F.get(bounds.scalar(), candidate_id - 1) <= key
        rows = rows.withColumn(
            _SLICE_COLUMN, F.when(meets_bound, candidate_id).otherwise(slice_id)
        )
    return rows


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows in ascending, nulls-first order, range-partitioned into similarly sized slices.

    ``order`` must be unique within a group. Only groups on a range boundary (``cuts``) can span
    slices, so the carry-over state is at most two rows per slice regardless of group size, which
    makes it safe to broadcast.
    """

    sliced: DataFrame
    n_slices: int
    group: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame | None = None
    is_spread: bool = False

    @classmethod
    def of(cls, rows: DataFrame, group: Sequence[str], order_by: Sequence[str]) -> Self:
        """Materialize ``rows`` and assign slice ids. Only the first window shuffles the rows.

        The range bounds are sampled, so they are checkpointed to stay stable across retries.
        """
        rows = materialize(rows.withColumn(_SLICE_COLUMN, F.lit(0)))
        n_rows, bounds = rows.count(), None
        n_slices = _choose_slice_count(rows, n_rows)
        if n_slices > 1:
            key = F.struct(*group, *order_by)
            bounds = _sample_range_bounds(
                rows.select(key.alias("key")), n_rows, n_slices
            )
            rows = _with_slice_id(rows, key, bounds, n_slices)
        return cls(rows, n_slices, tuple(group), tuple(order_by), bounds)

    def rows(self) -> DataFrame:
        """Return the rows with all added columns, without the internal slice id."""
        return self.sliced.drop(_SLICE_COLUMN)

    def with_running_sums(self, *, including_own: bool = True, **exprs: Column) -> Self:
        """Add each expression's running sum per group, and its group total as ``<name>_total``."""
        running_window = self._in_slice.rowsBetween(
            Window.unboundedPreceding, 0 if including_own else -1
        )
        full_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        zero = F.lit(0)
        sums = {
            name: F.coalesce(F.sum(expr).over(running_window), zero)
            for name, expr in exprs.items()
        }
        sums |= {
            f"{name}_total": F.sum(expr).over(full_window)
            for name, expr in exprs.items()
        }
        if self.n_slices <= 1:
            return self._adding(sums)
        for name in exprs:
            sums[name] += F.coalesce(f"_before_{name}", zero)
            sums[f"{name}_total"] = F.coalesce(f"_all_{name}", sums[f"{name}_total"])
        return self._adding(sums, self._carried_sums(exprs))

    def with_history(self, value_col: str, n_lags: int) -> Self:
        """Add a 1-based ``position`` and a ``previous`` array of lagged values, most recent first.

        ``previous`` always has ``n_lags`` elements and is null-padded at the start of a group.
        """
        window = self._in_slice
        row_number = F.row_number().over(window)
        lagged = [
            F.lag(value_col, offset).over(window) for offset in range(1, n_lags + 1)
        ]
        if self.n_slices <= 1:
            return self._adding(
                {"position": row_number.cast("long"), "previous": F.array(*lagged)}
            )
        previous = [
            F.when(row_number > offset, lag).otherwise(
                F.get("_tail", offset - row_number)
            )
            for offset, lag in enumerate(lagged, start=1)
        ]
        position = row_number + F.coalesce("_before", F.lit(0))
        history = {"position": position, "previous": F.array(*previous)}
        return self._adding(history, self._carried_history(value_col, n_lags))

    def with_rank(self, name: str) -> Self:
        """Add each row's SQL ``RANK`` within its group, ascending by the first sort column."""
        value_col = self.order[0]
        rank = (
            F.rank()
            .over(Window.partitionBy(*self.group, _SLICE_COLUMN).orderBy(value_col))
            .cast("long")
        )
        if self.n_slices <= 1:
            return self._adding({name: rank})
        n_prior_ties = F.when(
            F.col(value_col).eqNullSafe(F.col("_last")), F.col("_tied")
        ).otherwise(0)
        rank += F.coalesce(F.col("_before") - n_prior_ties, F.lit(0))
        return self._adding({name: rank}, self._carried_ties(value_col))

    @property
    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.group, _SLICE_COLUMN).orderBy(*self.order)

    @property
    def _at_cuts(self) -> DataFrame:
        """The rows of groups on a range boundary, which may span multiple slices."""
        if not self.group:
            return self.sliced
        boundary_groups = self.cuts.select(F.inline("cuts")).select(*self.group)
        return join_null_safe(
            self.sliced, F.broadcast(boundary_groups), self.group, "left_semi"
        )

    def _carried_sums(self, exprs: dict[str, Column]) -> DataFrame:
        window = Window.partitionBy(*self.group).orderBy(_SLICE_COLUMN)
        prior_window = window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            self._at_cuts.groupBy(*self.group, _SLICE_COLUMN)
            .agg(*(F.sum(expr).alias(name) for name, expr in exprs.items()))
            .select(
                *self.group,
                _SLICE_COLUMN,
                *(
                    F.sum(name).over(prior_window).alias(f"_before_{name}")
                    for name in exprs
                ),
                *(
                    F.sum(name).over(full_window).alias(f"_all_{name}")
                    for name in exprs
                ),
                F.count("*").over(full_window).alias("_n_slices"),
            )
            .filter("_n_slices > 1")
        )

    def _carried_ties(self, value_col: str) -> DataFrame:
        window = Window.partitionBy(*self.group).orderBy(_SLICE_COLUMN)
        tie_window = Window.partitionBy(*self.group, "_end._value").orderBy(
            _SLICE_COLUMN
        )
        prior_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return (
            self._at_cuts.groupBy(
                *self.group, _SLICE_COLUMN, F.col(value_col).alias("_value")
            )
            .count()
            .groupBy(*self.group, _SLICE_COLUMN)
            .agg(
                F.sum("count").alias("_size"),
                F.max(F.struct("_value", "count")).alias("_end"),
            )
            .withColumn("_run", F.sum("_end.count").over(tie_window))
            .select(
                *self.group,
                _SLICE_COLUMN,
                F.sum("_size").over(prior_window).alias("_before"),
                F.lag("_end._value").over(window).alias("_last"),
                F.lag("_run").over(window).alias("_tied"),
            )
            .filter("_before > 0")
        )

    def _carried_history(self, value_col: str, n_lags: int) -> DataFrame:
        tail_rows = top_n_per_group(
            self._at_cuts,
            [_SLICE_COLUMN],
            descending_order(self.group + self.order),
            n_lags,
        )
        row_counts = self._at_cuts.groupBy(*self.group, _SLICE_COLUMN).agg(
            F.count("*").alias("_size")
        )
        tail = F.collect_list(
            F.when(F.isnotnull("place"), F.struct("place", value_col))
        )
        window = Window.partitionBy(*self.group).orderBy(_SLICE_COLUMN)
        lag_window = window.rowsBetween(-n_lags, -1)
        prior_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return (
            union_by_name([tail_rows, row_counts])
            .groupBy(*self.group, _SLICE_COLUMN)
            .agg(
                F.sort_array(tail)[value_col].alias("_tail"),
                F.sum("_size").alias("_size"),
            )
            .select(
                *self.group,
                _SLICE_COLUMN,
                F.flatten(F.reverse(F.collect_list("_tail").over(lag_window))).alias(
                    "_tail"
                ),
                F.sum("_size").over(prior_window).alias("_before"),
            )
            .filter("_before > 0")
        )

    def _adding(
        self, columns: dict[str, Column], carryover: DataFrame | None = None
    ) -> Self:
        rows = self.sliced
        if carryover is not None:
            if not self.is_spread:
                # Use one partition per slice; a window's hash partitioning would cause collisions.
                rows = rows.repartitionById(self.n_slices, _SLICE_COLUMN)
            rows = join_null_safe(
                rows, F.broadcast(carryover), [*self.group, _SLICE_COLUMN], "left"
            )
        new_cols = [column.alias(name) for name, column in columns.items()]
        return replace(
            self, sliced=rows.select(*self.sliced.columns, *new_cols), is_spread=True
        )


def with_prior_sums(
    rows: DataFrame,
    events: DataFrame,
    group: Sequence[str],
    time_col: str,
    **exprs: Column,
) -> DataFrame:
    """Add to each row the sums of ``exprs`` over strictly earlier events in the same group.

    This works like an as-of join without generating row pairs: both sides are aggregated into one
    timeline per group, and running sums are computed over it. Group and time must not be null.
    """
    join_keys = [*group, time_col]
    event_values = events.select(
        *join_keys, *(expr.alias(name) for name, expr in exprs.items())
    )
    timeline = (
        union_by_name([event_values, rows.select(*join_keys)])
        .groupBy(*join_keys)
        .agg(*(F.sum(name).alias(f"_{name}") for name in exprs))
    )
    prior_sums = OrderedGroups.of(timeline, group, [time_col]).with_running_sums(
        including_own=False, **{name: F.col(f"_{name}") for name in exprs}
    )
    return rows.join(prior_sums.rows().select(*join_keys, *exprs), join_keys)
