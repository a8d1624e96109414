import math

import pytest
from pyspark.sql import functions as F

from rosterlake.llm import markup
from rosterlake.llm.language import identify_language
from rosterlake.llm.queries import identified_languages, read_table
from rosterlake.llm.trigrams import fit_text_model
from tests.llm.corpora import assert_extra_columns_preserved, make_docs
from tests.support import create_df, collect_sorted_rows

PAGES_SCHEMA = "doc_id long, text string, host string, declared string"

# Two synthetic languages with two words each. The shared word is ambiguous between them.
ENGLISH, GERMAN, SHARED = "the", "und", "taxi"


@pytest.fixture(scope="module")
def model(spark):
    samples = [
        (f"{ENGLISH} {SHARED}", "en-GB"),
        (f"{GERMAN} {SHARED}", "DE"),
        (None, "fr"),
    ]
    return fit_text_model(
        create_df(spark, [*samples, ("oui", None)], "text string, lang string")
    )


def test_accuracy_on_held_out_documents_and_prefixes(spark, corpus_dir):
    docs_df = read_table(spark, corpus_dir, "documents")
    model = fit_text_model(docs_df.filter("doc_id % 2 = 0"))
    held_out_df = docs_df.filter("doc_id % 2 = 1 AND n_chars > 200")
    prefixes_df = held_out_df.withColumn("text", F.substring("text", 1, 40))
    for df, min_accuracy in ((held_out_df, 0.99), (prefixes_df, 0.95)):
        is_correct = (F.col("language") == F.col("lang")) & F.col("kept")
        assert (
            identify_language(df, model).agg(F.avg(is_correct.cast("int"))).first()[0]
            >= min_accuracy
        )


def test_identifies_languages_of_documents_and_pages(spark, corpus, corpus_dir):
    actual = collect_sorted_rows(
        identified_languages(spark, corpus_dir), "doc_id", "page_id", "language"
    )
    pages = collect_sorted_rows(
        read_table(spark, corpus_dir, "pages"), "page_id", "url"
    )
    expected = [(doc["doc_id"], None, doc["lang"]) for doc in corpus]
    expected += [(None, page_id, url.split("/")[3]) for page_id, url in pages]
    assert sum(a == b for a, b in zip(actual, expected, strict=True)) >= 0.99 * len(
        expected
    )


def test_priors_and_declared_language_resolve_ambiguous_text(
    spark, like_a_cluster, model
):
    context_rows = [
        (None, GERMAN, "a.mixed.com", None),
        (None, ENGLISH, "b.mixed.com", None),
    ] * 30
    context_rows += [(None, GERMAN, "www.german.org", None)] * 30
    context_rows += [(None, ENGLISH, "www.english.org", None)] * 90
    cases = {
        ("a.mixed.com", None, SHARED): "de",
        ("B.Mixed.com", None, SHARED): "en",
        ("new.german.org", None, SHARED): "de",
        ("unknown.org", None, SHARED): "en",
        ("unknown.de", None, SHARED): "de",
        (None, None, SHARED): "en",
        ("unknown.net", "de-AT", SHARED): "de",
        ("unknown.info", "tlh", SHARED): "en",
        ("a.mixed.com", "de", f"{ENGLISH} {ENGLISH}"): "en",
    }
    case_rows = [
        (i, text, host, declared) for i, (host, declared, text) in enumerate(cases)
    ]
    pages_df = create_df(spark, context_rows + case_rows, PAGES_SCHEMA)
    result_df = identify_language(pages_df, model, F.col("host"), F.col("declared"))
    assert collect_sorted_rows(
        result_df.filter("doc_id IS NOT NULL AND kept"), "doc_id", "language"
    ) == list(enumerate(cases.values()))


def test_document_is_excluded_from_its_own_prior(spark, model):
    page_df = create_df(spark, [(1, SHARED, "only.example.com", "de")], PAGES_SCHEMA)
    result_df = identify_language(
        page_df, model, F.col("host"), F.col("declared"), declaration_odds=3.0
    )
    assert math.isclose(result_df.first().confidence, 3 / 4, rel_tol=1e-4)


def test_handles_edge_case_rows_and_column_name_conflicts(spark, model):
    texts = [
        None,
        "",
        "123 !?",
        "소나무 소나무",
        f"{GERMAN} " * 200_000,
        ENGLISH.upper(),
    ]
    conflicting_columns = ("host", "site", "evidence", "posterior", "mass")
    docs_df = make_docs(
        spark,
        [*enumerate(texts), (5, texts[5]), (None, GERMAN)],
        "kept",
        *conflicting_columns,
    )
    result_df = identify_language(docs_df, model)
    assert model.languages == ("de", "en", "und")
    assert collect_sorted_rows(result_df.filter("kept"), "doc_id", "language") == [
        (4, "de"),
        (5, "en"),
        (5, "en"),
        (None, "de"),
    ]
    assert collect_sorted_rows(result_df.filter("NOT kept"), "doc_id", "language")[
        3:
    ] == [(3, "und")]
    assert_extra_columns_preserved(result_df, *conflicting_columns)


def test_tie_resolves_to_first_language_and_is_rejected(spark, model):
    result_df = identify_language(make_docs(spark, [(1, SHARED)]), model)
    assert collect_sorted_rows(result_df, "language", "kept") == [("de", False)]


def test_handles_empty_input_and_empty_training_data(spark, model):
    empty_df = create_df(spark, [], "text string, lang string")
    assert collect_sorted_rows(identify_language(empty_df, model)) == []
    result_df = identify_language(
        make_docs(spark, [(1, "a"), (2, "")]), fit_text_model(empty_df)
    )
    assert collect_sorted_rows(result_df, "doc_id", "language", "kept") == [
        (1, "und", True),
        (2, "und", False),
    ]


def test_extracts_host_declared_language_and_visible_text(spark):
    pages = [
        (
            "HTTP://me@WWW.Example.DE.:80/x",
            "<HTML class=a LANG='de-AT'><p>a&amp;b<!-- c --></p>",
        ),
        (
            "//example.org?q",
            '<html><meta content="fr" http-equiv="Content-Language">a<nav>b</nav>',
        ),
        ("no address", '<p lang="es">a<script>if (b < c) "</p>"'),
        (None, None),
    ]
    url, html = F.col("url"), F.col("html")
    result_df = create_df(spark, pages, "url string, html string").select(
        markup.extract_host(url),
        markup.extract_declared_language(html),
        F.replace(markup.extract_visible_text(html), F.lit(" ")),
    )
    assert [tuple(row) for row in result_df.collect()] == [
        ("www.example.de", "de-AT", "ab"),
        ("example.org", "fr", "a"),
        (None, None, "a"),
        (None, None, None),
    ]
