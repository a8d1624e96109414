import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from rosterlake.llm.queries import section_token_counts
from rosterlake.llm.token_counts import count_tokens, concat_fields
from tests.llm.corpora import EDGE_CASE_TEXTS, make_docs, reference_encode, random_text
from tests.support import create_df, sort_rows, collect_sorted_rows

COLUMNS = [
    "doc_id",
    "section",
    "char_start",
    "char_end",
    "n_tokens",
    "n_crossing",
    "doc_tokens",
]
TOKEN_ASSIGNMENT_RULES = {
    "first": lambda section_ids: section_ids[0],
    "last": lambda section_ids: section_ids[-1],
    "largest_overlap": lambda section_ids: max(section_ids, key=section_ids.count),
}


def expected_section_token_counts(
    tokenizer, doc_id, text, lengths, rule="largest_overlap"
):
    bounds = [min(end, len(text or "")) for end in accumulate(lengths, initial=0)]
    section_by_char = [
        section for section, length in enumerate(lengths) for _ in range(length)
    ]
    section_counts = [[0, 0] for _ in lengths]
    spans = reference_encode(tokenizer, text).offsets
    for start, end in spans:
        counts = section_counts[
            TOKEN_ASSIGNMENT_RULES[rule](section_by_char[start:end])
        ]
        counts[0] += 1
        counts[1] += section_by_char[start] != section_by_char[end - 1]
    return [
        (doc_id, i, *bounds[i : i + 2], *counts, len(spans))
        for i, counts in enumerate(section_counts)
    ]


def expected_paragraph_token_counts(tokenizer, rows):
    return sort_rows(
        row
        for doc_id, text in rows
        for row in expected_section_token_counts(
            tokenizer,
            doc_id,
            text,
            [len(line) + 1 for line in (text or "").split("\n")],
        )
    )


def test_corpus_paragraph_token_counts_match_reference(
    spark, corpus, corpus_dir, byte_tokenizer
):
    expected = expected_paragraph_token_counts(
        byte_tokenizer, [(doc["doc_id"], doc["text"]) for doc in corpus]
    )
    assert (
        collect_sorted_rows(section_token_counts(spark, corpus_dir), *COLUMNS)
        == expected
    )


@pytest.mark.parametrize("rule", TOKEN_ASSIGNMENT_RULES)
def test_boundary_crossing_tokens_follow_assignment_rule(spark, byte_tokenizer, rule):
    rng = random.Random(1)
    text = "Internationalization of 소나무 🌲 forests, understandably.\n\n" * 5
    section_lengths = [[rng.randrange(6) for _ in text] for _ in range(10)]
    rows = [
        (i, text, [("part", n) for n in lengths])
        for i, lengths in enumerate(section_lengths)
    ]
    docs = create_df(
        spark, rows, "doc_id long, text string, parts array<struct<a string, b int>>"
    )
    expected = [
        expected_section_token_counts(byte_tokenizer, i, text, n, rule)
        for i, n in enumerate(section_lengths)
    ]
    result_df = count_tokens(docs, byte_tokenizer, sections=F.col("parts"), rule=rule)
    assert collect_sorted_rows(result_df, *COLUMNS) == sum(expected, [])


@pytest.mark.parametrize("tokenizer", ["byte_tokenizer", "word_tokenizer"])
def test_handles_edge_case_rows(spark, request, tokenizer):
    path = request.getfixturevalue(tokenizer)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "x"),
        (None, "y\n"),
        (9, random_text(random.Random(1), 50_000)),
    ]
    result_df = count_tokens(
        make_docs(spark, rows, "sections", "n_chars", "n_tokens"), path
    )
    assert collect_sorted_rows(result_df, *COLUMNS) == expected_paragraph_token_counts(
        path, rows
    )
    assert collect_sorted_rows(count_tokens(make_docs(spark, []), path)) == []


def test_counts_field_tokens_in_concatenated_text(spark, byte_tokenizer):
    rows = [(1, "under", "standing it"), (2, None, "it")]
    docs = create_df(spark, rows, "doc_id long, title string, body string")
    result_df = count_tokens(
        docs, byte_tokenizer, *concat_fields("title", "body", separator=" ")
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "section", "name", "n_tokens", "n_crossing"
    ) == [
        (1, 0, "title", 1, 0),
        (1, 1, "body", 2, 1),
        (2, 0, "title", 0, 0),
        (2, 1, "body", 1, 1),
    ]


def test_counts_tokens_outside_declared_sections(spark, byte_tokenizer):
    rows = [(1, "a b c", [("head", 1), None, ("void", -4)]), (2, "a b", None)]
    docs = create_df(
        spark, rows, "doc_id long, text string, parts array<struct<a string, b int>>"
    )
    result_df = count_tokens(docs, byte_tokenizer, sections=F.col("parts")).filter(
        "n_tokens > 0"
    )
    expected = [(1, "head", 1), (1, None, 2), (2, None, 2)]
    assert collect_sorted_rows(result_df, "doc_id", "name", "n_tokens") == expected
