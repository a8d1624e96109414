"""Mix sources to target weights using Poisson resampling.

Sources below their target share are upsampled, and sources above it are downsampled. Both use the
same step: each document's copy count is drawn from a Poisson distribution whose mean is its
source's sampling rate. Draws come from a per-row hash, so no source is ever ranked or collected,
and task retries produce the same rows.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.columns import unique_column_name, uniform, sanitize_text
from rosterlake.llm.salting import salted_join
from rosterlake.llm.tasks import get_shuffle_partitions
from rosterlake.llm.workspace import Workspace, materialize_result

# Counts further from the mean than this many standard deviations are too rare for a 53-bit draw.
_POISSON_TAIL_WIDTH = 10


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """Return target weights by source name. Unlisted sources are excluded from the mix."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    cases = (
        F.when(F.col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def tempered_weights(exponent: float) -> Column:
    """Weight each source by ``size ** exponent``: 1 preserves shares, 0 makes them equal."""
    return F.pow("size", F.lit(exponent))


def mix_sources(
    docs: DataFrame, weight: Column, epochs: float = 1.0, seed: int = 0
) -> DataFrame:
    """Resample documents to each source's target share of characters, in random order.

    ``weight`` is an expression over ``source`` and ``size``; only relative weights matter. The
    expected output size is ``epochs`` times the input size. Input columns are preserved, and three
    are added or replaced: the source's sampling ``rate``, the zero-based ``copy`` index, and the
    ``shuffle_key`` by which the result is globally sorted.

    A null source is treated as a regular source. Null or empty texts have size zero but are still
    sampled at their source's rate. Sources with no text or no weight are excluded. Draws depend on
    ``seed`` and ``doc_id``, or on the text if the id is null, so duplicate rows get the same draw.
    """
    docs = docs.drop("rate", "copy", "shuffle_key")
    key_col = unique_column_name(docs, "source")
    plan_col = unique_column_name(docs, "plan")
    # Wrap the source in a struct to make the join null-safe.
    join_key = F.struct(F.col("source").cast("string").alias("name"))
    rates = (
        _compute_sampling_rates(docs, weight, epochs)
        .select(join_key, F.struct("*"))
        .toDF(key_col, plan_col)
    )
    hash_inputs = [F.lit(seed), "doc_id", F.when(F.isnull("doc_id"), sanitize_text())]
    draw = uniform(F.lit("count"), *hash_inputs)
    n_copies = F.col(plan_col).fewest + F.size(
        F.filter(F.col(plan_col).cdf, lambda p: p <= draw)
    )
    copy_indices = F.slice(F.sequence(F.lit(0), n_copies), 1, n_copies)
    n_partitions = get_shuffle_partitions(docs)
    return (
        salted_join(docs.withColumn(key_col, join_key), rates, [key_col])
        .withColumn("rate", F.col(plan_col).rate)
        .withColumn("copy", F.explode(copy_indices))
        .drop(key_col, plan_col)
        .withColumn("shuffle_key", uniform(F.lit("order"), "copy", *hash_inputs))
        # The key is uniform, so equal-width ranges balance the partitions without a sampling pass.
        .repartitionById(
            n_partitions, (F.col("shuffle_key") * n_partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key")
    )


def _compute_sampling_rates(
    docs: DataFrame, weight: Column, epochs: float
) -> DataFrame:
    """Return each source's sampling ``rate`` and Poisson ``cdf``, starting at ``fewest`` copies."""
    sizes = docs.groupBy(F.col("source").cast("string").alias("source"))
    sizes = sizes.agg(F.sum(F.length(sanitize_text())).alias("size"))
    with Workspace(docs.sparkSession) as workspace:
        sizes = workspace.store(sizes.withColumn("weight", weight.cast("double")))
        weighted = sizes.filter("size > 0 AND weight > 0")
        (total_size,) = sizes.agg(F.sum("size")).first()
        (total_weight,) = weighted.agg(F.sum("weight")).first()
        size_per_weight = epochs * total_size / total_weight if total_weight else 0.0
        rate = F.col("rate")
        tail_width = _POISSON_TAIL_WIDTH * (F.sqrt(rate) + 1)
        min_count = F.greatest(F.floor(rate - tail_width), F.lit(0)).cast("int")
        cdf = _poisson_cdf(rate, min_count, F.ceil(rate + tail_width).cast("int"))
        rates = weighted.withColumn(
            "rate", size_per_weight * F.col("weight") / F.col("size")
        )
        return materialize_result(
            rates.select("source", rate, min_count.alias("fewest"), cdf.alias("cdf"))
        )


def _poisson_cdf(rate: Column, min_count: Column, max_count: Column) -> Column:
    """Build the CDF from masses relative to ``min_count``, since ``exp(-rate)`` can underflow."""

    def accumulate(acc: Column, count: Column) -> Column:
        mass = acc.mass * rate / count
        return make_state(
            mass, F.concat(acc.sums, F.array(F.element_at(acc.sums, -1) + mass))
        )

    def make_state(mass: Column, sums: Column) -> Column:
        return F.struct(mass.alias("mass"), sums.alias("sums"))

    return F.aggregate(
        F.sequence(min_count + 1, max_count),
        make_state(F.lit(1.0), F.array(F.lit(1.0))),
        accumulate,
        lambda acc: F.transform(acc.sums, lambda x: x / F.element_at(acc.sums, -1)),
    )
