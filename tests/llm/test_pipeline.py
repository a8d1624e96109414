import random
from collections import Counter

import pytest

import corpus_pipeline
from rosterlake.llm.workspace import materialize_result
from tests.llm.corpora import EDGE_CASE_TEXTS, reference_encode, with_extra_columns
from tests.support import create_df, collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "language",
    "kept",
    "removed_lines",
    "found",
    "place",
    "copy",
    "rate",
    "offset",
)


def make_document(doc_id, text, lang="en", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


@pytest.fixture(scope="module")
def english(corpus):
    """Return a function that generates a line of random English words from the corpus."""
    rng = random.Random(1)
    words = [
        w for doc in corpus[:200] if doc["lang"] == "en" for w in doc["text"].split()
    ]
    return lambda n_words: " ".join(rng.choices(words, k=n_words))


def test_each_stage_processes_injected_documents(
    spark, corpus, corpus_dir, english, byte_tokenizer
):
    footer = english(30)
    unique_line = english(200)
    article = english(600)
    rewrapped = "\n".join(
        " ".join(article.split()[i : i + 40]) for i in range(0, 600, 40)
    )
    injected_rows = [
        make_document(9001, f"{article}\n{footer}", lang="de"),
        make_document(9002, "소나무 " * 50, lang=None),
        make_document(9003, f"{unique_line}\n{footer}!"),
        make_document(9004, f"{article}\n{footer}"),
        make_document(9005, f"{rewrapped} {footer}"),
    ]
    docs = create_df(
        spark,
        [tuple(doc.values()) for doc in corpus[:300]] + injected_rows,
        DOCUMENTS_SCHEMA,
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize_result(stage(spark, docs, corpus_dir))
        stage_outputs.append(docs)
    language_df, line_deduped_df, deduped_df, mixed_df, packed_df = stage_outputs

    def collect_injected_rows(df, *columns):
        return collect_sorted_rows(df.filter("doc_id > 9000"), "doc_id", *columns)

    assert collect_injected_rows(language_df, "lang") == [
        (i, "en") for i in (9001, 9003, 9004, 9005)
    ]
    assert collect_injected_rows(line_deduped_df) == [(9001,), (9003,), (9005,)]
    assert collect_injected_rows(line_deduped_df, "text", "n_chars")[1] == (
        9003,
        unique_line,
        len(unique_line),
    )
    assert collect_injected_rows(deduped_df) == [(9001,), (9003,)]
    assert set(collect_sorted_rows(mixed_df)) < set(collect_sorted_rows(deduped_df))
    expected_token_counts = Counter()
    packed_token_counts = Counter()
    for doc_id, text in collect_sorted_rows(mixed_df, "doc_id", "text"):
        expected_token_counts[doc_id] += (
            len(reference_encode(byte_tokenizer, text).ids) + 1
        )
    for doc_id, length in collect_sorted_rows(packed_df, "doc_id", "length"):
        packed_token_counts[doc_id] += length
    assert packed_token_counts == expected_token_counts


@pytest.mark.parametrize(
    ("place", "surviving"),
    [
        (0, {10, 11, 12, None}),
        (1, {0, 1, 2, 10, 11, 12, None}),
        (2, {0, 10, 11, 12}),
        (3, None),
        (4, {0, 1, 2, 10, 11, 12, None}),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus_dir, english, place, surviving
):
    _, stage = corpus_pipeline.STAGES[place]
    rows = [make_document(i, text) for i, text in enumerate(EDGE_CASE_TEXTS[:3])]
    rows += [make_document(10, english(40))] * 2 + [(11, english(40), None, None, None)]
    rows += [make_document(12, english(40_000)), make_document(None, english(40))]
    docs = create_df(spark, rows, DOCUMENTS_SCHEMA)
    result_df = stage(spark, with_extra_columns(docs, *CONFLICTING_COLUMNS), corpus_dir)
    if surviving is None:
        assert set() < set(collect_sorted_rows(result_df)) <= set(rows)
    else:
        assert {
            doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")
        } == surviving
    assert place == 4 or result_df.dtypes == docs.dtypes
    assert collect_sorted_rows(stage(spark, docs.limit(0), corpus_dir)) == []


def test_end_to_end_packing_efficiency(spark, data_root):
    packed_df = corpus_pipeline.run(spark, str(data_root / "sf0.001"))
    fills = [
        fill for _, fill in packed_df.groupBy("sequence_id").sum("length").collect()
    ]
    assert max(fills) == 2048
    assert sum(fills) > 0.97 * 2048 * len(fills)
