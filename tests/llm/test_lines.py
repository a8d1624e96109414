import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlake.llm.lines import dedup_lines
from rosterlake.llm.minhash import ShingleSets, SimilarityConfig, compute_band_keys
from rosterlake.llm.queries import line_deduplicated_texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    reference_components,
    make_docs,
    mutate_text,
    random_text,
    split_words,
)
from tests.support import sort_rows, collect_sorted_rows


def shingles(line, width=8):
    return {
        line[start : start + width] for start in range(max(1, len(line) - width + 1))
    }


def jaccard(a, b):
    intersection_size = len(a & b)
    return intersection_size / (len(a) + len(b) - intersection_size)


def brute_force_deduplicate(rows):
    shingle_sets = {
        line: shingles(line)
        for _, text in rows
        for line in text.split("\n")
        if split_words(line)
    }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    components = reference_components(shingle_sets, edges)
    seen = set()
    results = []
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            if line not in seen:
                retained_lines.append(line)
            seen |= components.get(line, set())
        results.append((doc_id, "\n".join(retained_lines)))
    return results


def test_corpus_deduplication_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.001"
    docs = pq.read_table(data_dir / "documents.parquet").to_pylist()
    expected = brute_force_deduplicate([(doc["doc_id"], doc["text"]) for doc in docs])
    assert (
        collect_sorted_rows(
            line_deduplicated_texts(spark, str(data_dir)), "doc_id", "text"
        )
        == expected
    )


@pytest.mark.parametrize("tile_chars", [8000, 1 << 20])
def test_finds_all_near_duplicates_in_skewed_bucket(spark, like_a_cluster, tile_chars):
    rng = random.Random(1)
    lines = [random_text(rng, 40)]
    while len(lines) < 150:
        lines.append(mutate_text(rng, rng.choice(lines), rng.choice([1, 1, 2, 4])))
    lines += [random_text(rng, 12) for _ in range(50)] + [
        "a footer on many pages"
    ] * 100
    rng.shuffle(lines)
    rows = [(-7 * i, "\n".join(lines[i::100])) for i in range(100)]
    result_df = dedup_lines(
        make_docs(spark, rows), SimilarityConfig(bands=24, rows=3), tile_chars
    )
    expected = brute_force_deduplicate(rows)
    assert collect_sorted_rows(result_df, "doc_id", "text") == expected
    assert 70 < sum(len(text.splitlines()) for _, text in expected) < 150


@pytest.mark.parametrize("n_words", [20, 60, 400])
def test_lsh_bands_match_pairs_at_threshold_but_not_unrelated_lines(n_words):
    rng = random.Random(n_words)
    originals = [random_text(rng, n_words) for _ in range(1000)]
    truncated = [line[: 8 + int(0.8 * (len(line) - 7))] for line in originals]
    assert jaccard(shingles(originals[0]), shingles(truncated[0])) == pytest.approx(
        0.8, abs=0.01
    )
    original_keys = compute_band_keys(originals, SimilarityConfig())
    truncated_keys = compute_band_keys(truncated, SimilarityConfig())
    assert (original_keys == truncated_keys).any(axis=1).mean() >= 0.99
    assert len(np.unique(original_keys)) == original_keys.size


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab é🌲", min_size=1), min_size=1), st.sampled_from([1, 3, 8, 40])
)
def test_jaccard_similarity_is_exact_and_within_upper_bounds(lines, width):
    shingle_sets = ShingleSets(lines, width)
    indices = np.arange(len(lines))
    expected = [
        jaccard(shingles(lines[0], width), shingles(line, width)) for line in lines
    ]
    assert [shingle_sets.jaccard(0, i) for i in indices] == expected
    assert (shingle_sets.upper_bounds(0, indices) >= expected).all()


def test_handles_edge_case_rows_and_column_name_conflicts(spark):
    rng = random.Random(1)
    long_line = random_text(rng, 60_000)
    cases = [
        *((i, text, text, []) for i, text in enumerate(EDGE_CASE_TEXTS)),
        (10, "one\n\none\n \n\ntwo", "one\n\n \n\ntwo", [2]),
        *[(11, "two\nthree", "three", [0])] * 2,
        (11, "four\none", "four", [1]),
        (12, long_line, long_line, []),
        (13, mutate_text(rng, long_line, 500), "", [0]),
        (None, "five\nthree", "five", [1]),
    ]
    conflicting_columns = ("found", "seniority", "version", "line")
    result_df = dedup_lines(
        make_docs(
            spark, [case[:2] for case in cases], "removed_lines", *conflicting_columns
        )
    )
    expected = sort_rows(
        (doc_id, *expected_values) for doc_id, _, *expected_values in cases
    )
    assert collect_sorted_rows(result_df, "doc_id", "text", "removed_lines") == expected
    assert_extra_columns_preserved(result_df, *conflicting_columns)


def test_handles_empty_input(spark):
    assert collect_sorted_rows(dedup_lines(make_docs(spark, []))) == []
