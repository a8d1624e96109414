"""Classify document quality from text statistics: two base rules, then a learned decision list.

Statistics and verdicts are Spark SQL expressions, so no text leaves the JVM or is shuffled.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.columns import (
    WORD_PATTERN,
    evaluate_once,
    unique_column_name,
    uniform,
    sanitize_text,
    words,
)
from rosterlake.llm.decision_list import Rule, first_matching_rule, learn_rules
from rosterlake.llm.workspace import materialize_result

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_TRAINING_ROWS = 50_000

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WINDOW = 3

# Features available to learned rules, as (numerator, denominator) pairs of statistics.
_FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "n_letters"),
    "letter_share": ("n_letters", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def classify_quality(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Return each ``doc_id`` with its statistics and verdict, using rules learned from ``labels``.

    Produces one row per input row, including duplicates and rows with a null id. Other columns are
    ignored. See the three functions below for output columns and edge cases.
    """
    stats_df = materialize_result(
        with_text_statistics(docs.select("doc_id", "text")).drop("text")
    )
    return with_verdicts(
        stats_df, learn_quality_rules(stats_df, labels, max_training_rows)
    )


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add or replace count columns computed over the full ``text``. All are zero for null text.

    - ``n_words``, and the code point counts ``word_chars``, ``n_letters`` and ``n_capitals``;
    - ``n_symbols``: characters in ``#*$%&|<>``;
    - ``n_lines``: lines containing a word, of which ``n_dup_lines`` duplicate an earlier line;
    - ``n_repeat_words``: words in any word trigram that occurs more than once.
    """
    tmp_col = unique_column_name(docs, "statistics")
    stats_df = docs.withColumn(
        tmp_col, evaluate_once(sanitize_text(), _text_statistics)
    )
    fields = stats_df.schema[tmp_col].dataType.names
    return stats_df.withColumns(
        {f: F.col(tmp_col)[f].cast("long") for f in fields}
    ).drop(tmp_col)


def learn_quality_rules(
    stats_df: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> list[Rule]:
    """Learn ordered rejection rules from ``labels`` (``doc_id``, ``quality``: 0 bad, 1 good).

    Rules are fitted on at most ``max_training_rows`` labelled documents that pass the base rules,
    sampled by a hash of their ids. Null labels are skipped, and a document with conflicting labels
    counts as bad. Returns no rules if there are no usable labels.
    """
    features = _feature_columns()
    labelled = labels.groupBy("doc_id").agg(
        (F.min(F.col("quality").cast("int")) == 0).alias("bad")
    )
    examples = (
        stats_df.filter(~_fails_base_rules())
        .select("doc_id", F.array(*features.values()).alias("values"))
        .join(labelled.filter("bad IS NOT NULL"), "doc_id")
    )
    # Downsample first so that each partition does not send a full-size sample to the driver.
    fraction = (max_training_rows + 6 * max_training_rows**0.5) / max(
        examples.count(), 1
    )
    draw = uniform("doc_id")
    sample = (
        examples.filter(draw < fraction)
        .orderBy(draw, "values")
        .limit(max_training_rows)
        .collect()
    )
    matrix = np.array([row["values"] for row in sample]).reshape(-1, len(features))
    return learn_rules(
        dict(zip(features, matrix.T)), np.array([row.bad for row in sample], bool)
    )


def with_verdicts(stats_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``base_failed``, ``rejected_by`` (the first matching learned rule) and ``kept``.

    The base rules reject texts with fewer than 50 words, or with over half in repeated trigrams.
    """
    rejected_by = first_matching_rule(rules, _feature_columns())
    is_accepted = ~_fails_base_rules() & rejected_by.isNull()
    return stats_df.withColumns(
        {
            "base_failed": _fails_base_rules(),
            "kept": is_accepted,
            "rejected_by": rejected_by,
        }
    )


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _feature_columns() -> dict[str, Column]:
    return {
        name: F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))
        for name, (numerator, denominator) in _FEATURES.items()
    }


def _text_statistics(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    letters = F.regexp_replace(text, r"\P{L}+", "")

    def compute_counts(parts: Column) -> Column:
        return F.struct(
            F.size(parts.words).alias("n_words"),
            F.length(F.array_join(parts.words, "")).alias("word_chars"),
            F.regexp_count(text, F.lit(_SYMBOL_PATTERN)).alias("n_symbols"),
            (F.size(parts.lines) - F.size(F.array_distinct(parts.lines))).alias(
                "n_dup_lines"
            ),
            _count_repeat_words(parts.words).alias("n_repeat_words"),
            F.size(parts.lines).alias("n_lines"),
            F.length(parts.letters).alias("n_letters"),
            F.regexp_count(parts.letters, F.lit(r"\p{Lu}")).alias("n_capitals"),
        )

    return evaluate_once(
        F.struct(
            words(text).alias("words"), lines.alias("lines"), letters.alias("letters")
        ),
        compute_counts,
    )


def _count_repeat_words(all_words: Column) -> Column:
    """Count words in repeated n-grams in ``O(n log n)`` by sorting to make duplicates adjacent."""

    def build_ngram(start: Column) -> Column:
        phrase = F.concat_ws(
            " ", *(all_words[start + offset] for offset in range(_REPEAT_WINDOW))
        )
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered(sorted_ngrams: Column) -> Column:
        repeated = F.filter(
            sorted_ngrams,
            lambda ngram, i: (ngram.phrase == F.get(sorted_ngrams, i - 1).phrase)
            | (ngram.phrase == F.get(sorted_ngrams, i + 1).phrase),
        )
        indices = F.transform(
            repeated, lambda x: F.sequence(x.start, x.start + _REPEAT_WINDOW - 1)
        )
        return F.size(F.array_distinct(F.flatten(indices)))

    last_start = F.size(all_words) - _REPEAT_WINDOW
    ngrams = F.transform(F.sequence(F.lit(0), last_start), build_ngram)
    return F.when(
        last_start > 0, evaluate_once(F.sort_array(ngrams), count_covered)
    ).otherwise(0)
