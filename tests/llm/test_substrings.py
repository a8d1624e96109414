import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlake.llm import postings
from rosterlake.llm.factors import BlockIndex, find_duplicate_spans, factorize_greedily
from rosterlake.llm.queries import repeated_passages
from rosterlake.llm.substrings import dedup_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_docs,
    random_text,
    run_sql_specification,
    split_words,
)
from tests.support import assert_same_table, sort_rows, collect_sorted_rows


def brute_force_substring_dedup(rows, width):
    seen_ngrams = set()
    for doc_id, text in sorted(rows):
        words = split_words(text)
        ngrams = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for offset in range(width)
        }
        seen_ngrams.update(ngrams)
        yield doc_id, len(words), len(removed), [
            w for i, w in enumerate(words) if i not in removed
        ]


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("abc", max_size=40), st.text("abcd", max_size=40), st.integers(1, 6))
def test_duplicate_spans_cover_exactly_the_shared_ngrams(block, words, width):
    covered = {
        i
        for span in find_duplicate_spans(words, BlockIndex(block), width)
        for i in range(*span)
    }
    starts = [i for i in range(len(words) - width + 1) if words[i : i + width] in block]
    assert covered == {start + offset for start in starts for offset in range(width)}


def test_finds_duplicate_span_across_factor_boundary():
    index = BlockIndex("xab-abcd")
    assert list(factorize_greedily("xabcd", index)) == [(0, 3), (3, 5)]
    assert list(find_duplicate_spans("xabcd", index, 4)) == [(1, 5)]


def test_repeated_passages_match_sql_specification(spark, corpus_dir):
    expected = run_sql_specification(corpus_dir, "documents", "repeated_passages")
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_same_table(repeated_passages(spark, corpus_dir).toArrow(), expected)


@pytest.mark.parametrize("block_words", [3, 128])
def test_overlapping_duplicates_match_brute_force(
    spark, like_a_cluster, monkeypatch, block_words
):
    monkeypatch.setattr(postings, "POSTINGS_PER_SHARD", 200)
    rng = random.Random(1)
    shared_suffix = random_text(rng, 9)
    texts = [
        f"{random_text(rng, rng.randrange(150), 6)} {shared_suffix * (i % 3 == 0)}"
        for i in range(90)
    ]
    rows = list(zip(rng.sample(range(-(2**61), 2**61), 100), texts + texts[:10]))
    actual = dedup_substrings(make_docs(spark, rows), 6, block_words)
    actual = collect_sorted_rows(actual, "doc_id", "n_words", "n_removed", "text")
    assert [(*counts, split_words(text)) for *counts, text in actual] == list(
        brute_force_substring_dedup(rows, 6)
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(random.Random(1), 50_000)
    cases = [
        *((i, text, text, []) for i, text in enumerate(EDGE_CASE_TEXTS)),
        *[(10, "p q r s p q r", "p q r s p q r", [])] * 2,
        (10, "q r s t", "q r s t", []),
        (11, " é\np\tq  r\n\nz r s t", " é\nz ", [(1, 4), (5, 8)]),
        (11, "P q r u", "P q r u", []),
        (12, long_text, long_text, []),
        (13, f"{long_text} end", "end", [(0, 50_000)]),
        (None, "k q r u", "k ", [(1, 4)]),
    ]
    conflicting_columns = ("found", "cut", "seniority", "version", "block")
    docs = make_docs(
        spark, [case[:2] for case in cases], "n_words", *conflicting_columns
    )
    result_df = dedup_substrings(docs, min_words=3)
    actual = [
        (r.doc_id, r.text, list(map(tuple, r.removed_spans)))
        for r in result_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, *expected) for doc_id, _, *expected in cases
    )
    assert_extra_columns_preserved(result_df, *conflicting_columns)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(dedup_substrings(make_docs(spark, []))) == []
