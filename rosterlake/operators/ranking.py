"""Exact ranks and order statistics within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.predicates import all_not_null
from rosterlake.operators.joins import broadcast_if_small, join_null_safe
from rosterlake.operators.ordering import OrderedGroups
from rosterlake.storage import materialize


def compute_distribution(
    rows: DataFrame, group: Sequence[str], value_col: str
) -> DataFrame:
    """Return the cumulative frequency distribution, one row per group and distinct non-null value.

    ``occurrences`` is the value's frequency and ``at_or_below`` its cumulative frequency.
    ``distinct_above`` counts distinct larger values. ``group_size`` and ``group_mean`` describe
    the whole group. Values are pre-aggregated, so ties add no sorting cost.
    """
    counts = (
        rows.filter(all_not_null(value_col))
        .groupBy(*group, value_col)
        .agg(F.count("*").alias("occurrences"))
    )
    running_sums = OrderedGroups.of(counts, group, [value_col]).with_running_sums(
        at_or_below=F.col("occurrences"),
        steps=F.lit(1),
        mass=F.col(value_col).cast("double") * F.col("occurrences"),
    )
    return running_sums.rows().select(
        *counts.columns,
        "at_or_below",
        (F.col("steps_total") - F.col("steps")).alias("distinct_above"),
        F.col("at_or_below_total").alias("group_size"),
        (F.col("mass_total") / F.col("at_or_below_total")).alias("group_mean"),
    )


def rank_desc() -> Column:
    """Return the descending rank. Ties share a rank and leave a gap after it."""
    return F.col("group_size") - F.col("at_or_below") + 1


def dense_rank_desc() -> Column:
    """Return the descending dense rank. Ties share a rank and leave no gaps."""
    return F.col("distinct_above") + 1


def cumulative_share() -> Column:
    """Return the fraction of the group at or below the value (``CUME_DIST``); 1 for the maximum."""
    return F.col("at_or_below") / F.col("group_size")


def with_rankings(
    rows: DataFrame, group: Sequence[str], value_col: str, **rank_exprs: Column
) -> DataFrame:
    """Add rankings such as ``rank_desc()`` by ``value_col``. Null values get null rankings."""
    rows = materialize(rows)
    ranks = compute_distribution(rows, group, value_col).select(
        *group, value_col, *(expr.alias(name) for name, expr in rank_exprs.items())
    )
    return join_null_safe(rows, ranks, [*group, value_col], "left")


def with_rank_desc(
    rows: DataFrame, group: Sequence[str], value_col: str, id_col: str, output_col: str
) -> DataFrame:
    """Add ``rank_desc()`` by range-partitioning the rows, avoiding a join to their distribution.

    ``id_col`` must be unique within a group, which lets tied values span multiple slices.
    """
    sort_key = F.struct(F.isnull(value_col), ~F.isnan(value_col), -F.col(value_col))
    ordered = OrderedGroups.of(
        rows.withColumn("_merit", sort_key), group, ["_merit", id_col]
    )
    ranked = ordered.with_rank(output_col).rows().drop("_merit")
    return ranked.withColumn(
        output_col, F.when(all_not_null(value_col), F.col(output_col))
    )


def percentile_value(value_col: str, percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile over ``compute_distribution`` output.

    This is the value at position ceil(n * percent / 100).
    """
    return F.min(
        F.when(
            F.col("at_or_below") * 100 >= F.col("group_size") * percent,
            F.col(value_col),
        )
    )


def compute_group_medians(
    rows: DataFrame,
    group: Sequence[str],
    columns: Sequence[str],
    max_sort_rows: int = 10_000,
) -> DataFrame:
    """Return each group's ``group_size`` and the exact median of each of its non-null ``columns``.

    Groups are counted first. Those with at most ``max_sort_rows`` rows are sorted directly, in a
    single shuffle for all columns. Larger groups use ``compute_distribution``.
    """
    rows = materialize(rows.select(*group, *columns))
    large_groups = materialize(
        rows.groupBy(*group).count().filter(F.col("count") > max_sort_rows)
    )
    if large_groups.isEmpty():
        return _medians_by_sorting(rows, group, columns)
    large_groups = broadcast_if_small(large_groups)
    return _medians_by_sorting(
        join_null_safe(rows, large_groups, group, "anti"), group, columns
    ).union(
        _medians_by_counting(
            join_null_safe(rows, large_groups, group, "semi"), group, columns
        )
    )


def _medians_by_sorting(
    rows: DataFrame, group: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    sorted_values = [F.sort_array(F.collect_list(name)).alias(name) for name in columns]
    lower = F.expr("(group_size - 1) DIV 2")
    upper = F.expr("group_size DIV 2")
    medians = [
        (F.col(name)[lower] / 2 + F.col(name)[upper] / 2).alias(name)
        for name in columns
    ]
    groups = rows.groupBy(*group).agg(F.count("*").alias("group_size"), *sorted_values)
    return groups.select(*group, "group_size", *medians)


def _medians_by_counting(
    rows: DataFrame, group: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    unpivoted = rows.unpivot(list(group), list(columns), "column", "value")
    upper_median = F.min(
        F.when(F.col("at_or_below") * 2 > F.col("group_size"), F.col("value"))
    )
    return (
        compute_distribution(unpivoted, [*group, "column"], "value")
        .groupBy(*group, "group_size")
        .pivot("column", list(columns))
        .agg(percentile_value("value", 50) / 2 + upper_median / 2)
    )
