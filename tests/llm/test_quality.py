import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from rosterlake.llm.decision_list import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from rosterlake.llm.quality import classify_quality, with_text_statistics, with_verdicts
from rosterlake.llm.queries import quality_verdicts, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_docs,
    random_text,
    split_words,
)
from tests.support import create_df, sort_rows, get_physical_plan, collect_sorted_rows

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id long, quality int"


def base_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, t in enumerate(trigrams)
        if counts[t] > 1
        for offset in range(3)
    }
    return (
        len(words),
        len("".join(words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_corpus_statistics_match_reference(spark, corpus, corpus_dir):
    verdicts_df = quality_verdicts(spark, corpus_dir)
    expected = [(doc["doc_id"], *base_statistics(doc["text"])) for doc in corpus]
    assert collect_sorted_rows(verdicts_df, "doc_id", *BASE_COLUMNS) == expected
    assert verdicts_df.where("base_failed AND kept").isEmpty()
    assert not verdicts_df.where("NOT base_failed AND NOT kept").isEmpty()


def test_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(1)
    half_repeated = (
        " ".join(f"a{i % 15}" for i in range(30)) + " " + random_text(rng, 30, 10**9)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "#<a>\n\n \n#<a>\n \n#<a>\r\n",
        half_repeated,
    ]
    rows = [
        *enumerate(texts),
        (20, random_text(rng, 60_000, 100)),
        (3, "x"),
        (None, random_text(rng, 50)),
    ]
    labels = create_df(
        spark, [(20, 0), (20, 1), (10, None), (None, 0), (99, 0)], LABELS_SCHEMA
    )
    verdicts_df = classify_quality(
        make_docs(spark, rows, "kept", "n_words", "values"), labels
    )
    assert collect_sorted_rows(verdicts_df, "doc_id", *BASE_COLUMNS) == sort_rows(
        (i, *base_statistics(t)) for i, t in rows
    )
    assert collect_sorted_rows(verdicts_df.where("kept"), "doc_id") == [
        (10,),
        (20,),
        (None,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            classify_quality(make_docs(spark, []), create_df(spark, [], LABELS_SCHEMA))
        )
        == []
    )


def test_rules_generalize_to_held_out_documents(spark, data_root):
    docs, labels = (
        read_table(spark, data_root / "sf0.1", t) for t in ("documents", "labels")
    )
    labelled_df = docs.join(labels, "doc_id", "left_semi")
    verdicts_df = classify_quality(labelled_df, labels.where("doc_id % 2 = 0"))
    held_out_df = verdicts_df.join(labels, "doc_id").where(
        "doc_id % 2 = 1 AND NOT base_failed"
    )
    confusion_matrix = Counter(collect_sorted_rows(held_out_df, "quality", "kept"))
    assert (
        confusion_matrix[1, True] + confusion_matrix[0, False]
    ) / confusion_matrix.total() > 0.97
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]


def test_sequential_covering_recovers_true_rules_from_noisy_labels():
    rng = np.random.default_rng(1)
    features = {name: rng.integers(0, 10, 6000).astype(float) for name in "abcd"}
    true_labels = (features["a"] > 7) | ((features["b"] <= 2) & (features["c"] > 5))
    rules = learn_rules(features, true_labels ^ (rng.random(6000) < 0.03))
    assert [sorted(map(str, rule.conditions)) for rule in rules] == [
        ["a > 7.5"],
        ["b <= 2.5", "c > 5.5"],
    ]
    assert learn_rules(features, rng.random(6000) < 0.2) == []


def test_reports_first_matching_rule(spark):
    rules = [Rule((Condition("id", ">", 2.5),)), Rule((Condition("id", ">", 0.5),))]
    result_df = spark.range(4).select(
        "id", first_matching_rule(rules, {"id": F.col("id")})
    )
    assert [rule for _, rule in collect_sorted_rows(result_df)] == [
        None,
        "id > 0.5",
        "id > 0.5",
        "id > 2.5",
    ]


def test_verdict_plan_has_no_python_udfs_or_shuffles(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents").withColumn(
        "statistics", F.lit("statistics")
    )
    rule = Rule((Condition("capital_share", ">", 0.5),))
    verdicts_df = with_verdicts(with_text_statistics(docs), [rule])
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", "\n".join(get_physical_plan(verdicts_df))
    )
    assert_extra_columns_preserved(verdicts_df, "statistics")
