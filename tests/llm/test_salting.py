"""Test that salting alone distributes hot keys across tasks without changing results."""

import random

import pytest
from pyspark.sql import functions as F

from rosterlake.llm.language import identify_language
from rosterlake.llm.lines import dedup_lines
from rosterlake.llm.mixing import mix_sources, tempered_weights
from rosterlake.llm.queries import read_table
from rosterlake.llm.salting import salted_join
from rosterlake.llm.trigrams import fit_text_model
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_docs,
    random_text,
    with_extra_columns,
)
from tests.support import collect_sorted_rows, override_spark_conf

NO_SKEW_MITIGATION_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "12",
}


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 50 != 1, F.col("id") % 1000
    )
    return spark.range(12_000, numPartitions=3).withColumn("key", key)


@pytest.fixture
def table(spark):
    return spark.range(900, numPartitions=2).selectExpr(
        "id % 890 AS key", "id AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, table, how):
    def get_max_partition_rows(df):
        return max(
            n
            for _, n in collect_sorted_rows(df.groupBy(F.spark_partition_id()).count())
        )

    with override_spark_conf(spark, NO_SKEW_MITIGATION_SETTINGS):
        unsalted_df = skewed.join(table, "key", how)
        salted_df = salted_join(skewed, table, ["key"], how)
        assert salted_df.columns == unsalted_df.columns
        assert collect_sorted_rows(salted_df) == collect_sorted_rows(unsalted_df)
        assert (
            get_max_partition_rows(salted_df) < get_max_partition_rows(unsalted_df) / 3
        )


def test_handles_edge_case_columns_and_empty_inputs(skewed, table, like_a_cluster):
    left_df = with_extra_columns(skewed, "salt", "n_salts", "hot_key", "a.b")
    left_df = left_df.withColumn("tags", F.create_map("id", "key"))
    assert_extra_columns_preserved(
        salted_join(left_df, table, ["key"]), "salt", "n_salts", "hot_key"
    )
    assert salted_join(skewed.limit(0), table, ["key"]).count() == 0
    assert salted_join(skewed, table.limit(0), ["key"], "left").count() == 12_000


def test_salted_and_broadcast_joins_match_for_skewed_null_source(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents")
    docs = docs.withColumn("source", F.when(F.col("doc_id") % 3 != 0, F.col("source")))
    model = fit_text_model(docs)

    def collect_results():
        mixed_df = mix_sources(docs, tempered_weights(0.5)).select(
            "doc_id", "source", "copy"
        )
        language_df = identify_language(docs, model, F.col("source"))
        return collect_sorted_rows(mixed_df), collect_sorted_rows(
            language_df.select("doc_id", "language", "kept")
        )

    with override_spark_conf(spark, NO_SKEW_MITIGATION_SETTINGS):
        salted_results = collect_results()
    assert salted_results == collect_results()


def test_removes_exact_and_near_duplicate_lines_shared_by_all_documents(
    spark, like_a_cluster
):
    rng = random.Random(3)
    footer = random_text(rng, 12)
    notice = random_text(rng, 60)
    bodies = [random_text(rng, 20) for _ in range(150)]
    texts = [f"{body}\n{footer}\n{notice} {n}" for n, body in enumerate(bodies)]
    deduped_df = dedup_lines(make_docs(spark, enumerate(texts))).select(
        "doc_id", "text"
    )
    assert collect_sorted_rows(deduped_df) == list(enumerate([texts[0], *bodies[1:]]))
