import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from rosterlake.llm.queries import near_duplicate_groups
from rosterlake.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    shard_layouts,
    simhash_groups,
)
from rosterlake.llm.workspace import Workspace
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    reference_components,
    make_docs,
    mutate_text,
    random_text,
    split_words,
)
from tests.support import create_df, sort_rows, collect_sorted_rows


def fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    bits = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits))
        or "0",
        2,
    )


def brute_force_clusters(fingerprints, max_distance=4):
    pairs = combinations(set(fingerprints), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return reference_components(fingerprints, edges)


def test_corpus_clusters_match_brute_force(spark, corpus, corpus_dir):
    fingerprints = {doc["doc_id"]: fingerprint(doc["text"]) for doc in corpus}
    clusters = brute_force_clusters(fingerprints.values())
    first_doc_ids = {fp: doc_id for doc_id, fp in reversed(fingerprints.items())}
    expected = [
        (i, f"{fp:016x}", min(map(first_doc_ids.get, clusters[fp])))
        for i, fp in fingerprints.items()
    ]
    assert collect_sorted_rows(near_duplicate_groups(spark, corpus_dir)) == expected
    assert any(len(cluster) > 1 for cluster in clusters.values())


@pytest.mark.parametrize(
    ("distance", "tile_rows"), [(4, 1024), (4, 16), (0, 16), (2, 64), (7, 64)]
)
def test_connects_all_fingerprints_within_hamming_distance(
    spark, like_a_cluster, distance, tile_rows
):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < 600:
        bits_to_flip = rng.sample(
            range(64), rng.choice([1, distance, distance + 1, distance + 2])
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    signed_fingerprints = {fp - 2**63 for fp in fingerprints}
    with Workspace(spark) as workspace:
        nodes_df = create_df(spark, zip(signed_fingerprints), "node long")
        edges = collect_sorted_rows(
            find_near_duplicate_edges(nodes_df, distance, tile_rows, workspace)
        )
    assert reference_components(signed_fingerprints, edges) == brute_force_clusters(
        signed_fingerprints, distance
    )


@pytest.mark.parametrize(("n_keyed", "most"), [(2, 8), (3, 24)])
def test_shard_layouts_cover_any_four_matching_bytes(n_keyed, most):
    layouts = shard_layouts(4, n_keyed)
    assert len(layouts) <= most
    assert all(
        any({*layout} <= {*m} for layout in layouts) for m in combinations(range(8), 4)
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    long_text = random_text(rng, 50_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (11, long_text),
        (10, mutate_text(rng, long_text.upper(), 20)),
    ]
    rows += [(3, "x"), (12, "X\n"), (None, "x"), (None, "alone")]
    conflicting_columns = ("node", "place", "component_id")
    docs = make_docs(spark, rows, *conflicting_columns)
    expected_group_ids = [0, 0, 0, 3, 4, 5, 6, 10, 10, 3, 3, 3, None]
    actual = [
        (i, fp % 2**64, group_id)
        for i, fp, group_id in collect_sorted_rows(simhash_groups(docs))
    ]
    assert sort_rows(actual) == sort_rows(
        (i, fingerprint(t), g) for (i, t), g in zip(rows, expected_group_ids)
    )
    deduped_df = drop_near_duplicates(docs)
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduped_df, "doc_id")] == [
        0,
        3,
        4,
        5,
        6,
        10,
    ]
    assert_extra_columns_preserved(deduped_df, *conflicting_columns)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(drop_near_duplicates(make_docs(spark, []))) == []
