import json
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rosterlake.llm import encoding, postings
from rosterlake.llm.arrays import hash_windows
from rosterlake.llm.components import EDGE_SCHEMA, find_connected_components
from rosterlake.llm.encoding import Encoder
from rosterlake.llm.tasks import rebatch_by_key
from rosterlake.llm.tiles import (
    assign_tiles,
    assign_tiles_around_core,
    required_block_count,
)
from rosterlake.llm.workspace import Workspace
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    reference_components,
    load_reference_tokenizer,
)
from tests.support import create_df, collect_sorted_rows, override_spark_conf

FRAGMENTS = [*"aZ.#'s1 \n\t\r\x1c\x85\xa0 　é́Σ🌲<", "  ", " the", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=5
)


def assert_encodes_like(encoder, tokenizer, texts):
    tokens = encoder.encode(pa.array(texts, pa.string()))
    char_offset = 0
    for text, (start, end) in zip(texts, pairwise(tokens.bounds), strict=True):
        expected = tokenizer.encode(text, add_special_tokens=False)
        assert tokens.ids[start:end].tolist() == expected.ids
        assert (
            list(map(tuple, (tokens.spans[start:end] - char_offset).tolist()))
            == expected.offsets
        )
        char_offset += len(text)


@pytest.mark.parametrize("tokenizer", ["byte_tokenizer", "word_tokenizer"])
def test_memoized_encoding_matches_full_text_encoding(request, monkeypatch, tokenizer):
    path = request.getfixturevalue(tokenizer)
    monkeypatch.setattr(encoding, "_MEMO_WORDS", 300)
    monkeypatch.setattr(encoding, "_MEMO_CELLS", 512)
    encoder = Encoder(Path(path).read_text(encoding="utf-8"), with_spans=True)

    @settings(max_examples=1500, deadline=None, database=None)
    @given(TEXTS)
    def check_encoding(texts):
        assert_encodes_like(encoder, load_reference_tokenizer(path), texts)

    check_encoding()


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding(byte_tokenizer):
    config = json.loads(Path(byte_tokenizer).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    config = json.dumps(config)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["one, two.\nthree"]
    assert_encodes_like(Encoder(config, True), Tokenizer.from_str(config), texts)


@pytest.mark.parametrize("width", [1, 2, 3, 8, 13])
def test_window_hashes_match_iff_windows_are_equal(width):
    values = np.random.default_rng(1).integers(0, 2, 3000).astype(np.uint32)
    windows = [values[start : start + width].tobytes() for start in range(3001 - width)]
    hashes = hash_windows(values, width).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9)), st.integers(1, 7), st.integers(1, 7))
def test_rebatch_by_key_does_not_split_groups(keys, batch_rows, target_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_rows
    )
    rebatched_keys = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(batches, "key", target_size)
    ]
    assert sum(rebatched_keys, []) == sorted(keys)
    assert all(
        previous[-1] < current[0] for previous, current in pairwise(rebatched_keys)
    )
    assert target_size > 1 or len(rebatched_keys) == len(set(keys))


def test_match_postings_bounds_memory_for_hot_key(spark, monkeypatch):
    posting_dtype = np.dtype([("key", "<u8"), ("holder", "<i8")])

    def emit_postings(batches):
        for batch in batches:
            yield from (
                np.array([(7, row_id)], posting_dtype)
                for row_id in batch["id"].to_pylist()
            )

    def split_by_min_id(buffered):
        if len(buffered) > 50:
            raise MemoryError(f"{len(buffered)} postings at once")
        is_min = buffered["holder"] == buffered["holder"].min()
        return buffered[is_min], buffered[~is_min]

    monkeypatch.setattr(postings, "POSTINGS_PER_SHARD", 10)
    matcher = postings.Matcher(
        posting_dtype, posting_dtype, emit_postings, split_by_min_id
    )
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        actual = collect_sorted_rows(
            postings.match_postings(spark.range(1000), matcher, expected=1000)
        )
    assert actual == [(7, row_id) for row_id in range(1, 1000)]


@pytest.mark.parametrize("links_per_task", [150, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, like_a_cluster, links_per_task
):
    rng = random.Random(2)
    edges = [
        *pairwise(rng.sample(range(-(2**62), -(2**62) + 400), 400)),
        *((0, leaf) for leaf in range(1, 400)),
        *(rng.sample(range(1000, 1600), 2) for _ in range(400)),
    ]
    with Workspace(spark) as workspace:
        labels = collect_sorted_rows(
            find_connected_components(
                create_df(spark, edges, EDGE_SCHEMA), workspace, links_per_task
            )
        )
    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(node)
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert {
        node: nodes_by_component[component] for node, component in labels
    } == expected
    assert len(labels) == len(expected)


def colocated_pairs(assignments):
    nodes_by_tile = defaultdict(list)
    for tile, node in assignments:
        nodes_by_tile[tile].append(node)
    return {pair for nodes in nodes_by_tile.values() for pair in combinations(nodes, 2)}


def test_tiles_have_bounded_size_and_cover_all_bucket_pairs(spark):
    members = [(0, node, 200) for node in range(200)] + [
        (1, 500, 2),
        (1, 501, 2),
        (2, 502, None),
    ]
    members_df = create_df(spark, members, "bucket long, node long, size long")
    assignments = collect_sorted_rows(
        assign_tiles(members_df, required_block_count(F.col("size"), 40)),
        "tile",
        "node",
    )
    assert colocated_pairs(assignments) == {*combinations(range(200), 2), (500, 501)}
    assert max(Counter(tile for tile, _ in assignments).values()) < 70


@pytest.mark.parametrize("outer_blocks", [1, 3])
def test_core_nodes_are_replicated_once_per_outer_block(spark, outer_blocks):
    members_df = spark.range(200).selectExpr("0 AS bucket", "id AS node")
    tiles_df = assign_tiles_around_core(
        members_df, F.col("node") >= 10, F.lit(outer_blocks), F.lit(12)
    )
    assignments = collect_sorted_rows(tiles_df, "tile", "node")
    assert colocated_pairs(assignments) >= {
        (a, b) for a, b in combinations(range(200), 2) if a < 10
    }
    assert sum(node >= 10 for _, node in assignments) == 190 * outer_blocks
