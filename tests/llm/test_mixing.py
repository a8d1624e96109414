import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rosterlake.llm.columns import uniform
from rosterlake.llm.mixing import fixed_weights, mix_sources, tempered_weights
from rosterlake.llm.queries import mixed_documents
from tests.llm.corpora import assert_extra_columns_preserved, with_extra_columns
from tests.support import create_df, collect_sorted_rows, override_spark_conf

DOCS_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def uneven(spark):
    source = F.when(F.col("id") < 15_000, "web").when(F.col("id") < 19_000, "books")
    text = F.repeat(F.lit("x"), (F.col("id") % 5 + 1).cast("int"))
    return (
        spark.range(20_000).select("id", text, source).toDF("doc_id", "text", "source")
    )


def compute_source_shares(mixed_df):
    sizes = dict(mixed_df.groupBy("source").agg(F.sum(F.length("text"))).collect())
    total = sum(sizes.values())
    return {source: size / total for source, size in sizes.items()}, total


def poisson_quantile(rate, probability):
    count, cdf = -1, 0.0
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_source_shares_match_target_weights(uneven):
    weights = fixed_weights({"books": 3, None: 1, "absent": 9})
    shares, total_chars = compute_source_shares(
        mix_sources(uneven, weights, epochs=2.0)
    )
    assert shares == pytest.approx({"books": 0.75, None: 0.25}, abs=0.01)
    assert total_chars == pytest.approx(120_000, rel=0.02)
    sqrt_sizes = {"web": 15**0.5, "books": 2, None: 1}
    shares, _ = compute_source_shares(mix_sources(uneven, tempered_weights(0.5)))
    assert shares == pytest.approx(
        {s: w / sum(sqrt_sizes.values()) for s, w in sqrt_sizes.items()}, abs=0.01
    )


@pytest.mark.parametrize("epochs", [0.05, 1.0, 7.5, 2000.0])
def test_copy_counts_match_inverse_poisson_cdf(spark, epochs):
    docs = create_df(spark, [(i, "x", "only") for i in range(100)], DOCS_SCHEMA)
    draws = collect_sorted_rows(
        docs.select("doc_id", uniform(F.lit("count"), F.lit(5), "doc_id"))
    )
    expected = [
        (i, copy) for i, draw in draws for copy in range(poisson_quantile(epochs, draw))
    ]
    assert (
        collect_sorted_rows(
            mix_sources(docs, F.lit(1), epochs, seed=5), "doc_id", "copy"
        )
        == expected
    )


def test_shuffle_order_is_global_and_deterministic_per_seed(
    spark, uneven, like_a_cluster
):
    def collect_mixed_rows(docs, seed=0):
        mixed = mix_sources(docs, tempered_weights(0), seed=seed)
        return mixed.select("shuffle_key", "doc_id", "source").collect()

    mixed = collect_mixed_rows(uneven)
    assert mixed == sorted(mixed)
    assert min(Counter(row.source for row in mixed[:900]).values()) > 240
    assert collect_mixed_rows(uneven, seed=1) != mixed
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert collect_mixed_rows(uneven.repartition(5)) == mixed


def test_handles_edge_case_rows(spark):
    rows = [(1, None, "a"), (2, "x" * 500_000, "a"), (3, "", "blank"), (None, "y", "a")]
    conflicting_columns = ("plan", "size", "weight", "cdf")
    docs = with_extra_columns(
        create_df(spark, rows + [(4, "z", "a")] * 2, DOCS_SCHEMA),
        "copy",
        *conflicting_columns,
    )
    mixed_df = mix_sources(docs, tempered_weights(0), epochs=12.0)
    counts = Counter(collect_sorted_rows(mixed_df, "doc_id", "copy"))
    assert {(doc_id, n) for (doc_id, _), n in counts.items()} == {
        (1, 1),
        (2, 1),
        (4, 2),
        (None, 1),
    }
    assert_extra_columns_preserved(mixed_df, *conflicting_columns)
    assert collect_sorted_rows(mix_sources(docs.limit(0), tempered_weights(0))) == []
    assert collect_sorted_rows(mix_sources(docs, fixed_weights({}))) == []


def test_mixing_preserves_document_contents(spark, corpus, corpus_dir):
    mixed_docs = (
        mixed_documents(spark, corpus_dir).select(*corpus[0]).toArrow().to_pylist()
    )
    docs_by_id = {doc["doc_id"]: doc for doc in corpus}
    assert all(doc == docs_by_id[doc["doc_id"]] for doc in mixed_docs)
    assert len(mixed_docs) == pytest.approx(len(corpus), rel=0.15)
