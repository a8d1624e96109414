import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlake.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_best_fit,
    plan_best_fit,
)
from rosterlake.llm.queries import packed_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_docs,
    reference_encode,
    random_text,
    with_extra_columns,
)
from tests.support import create_df, sort_rows, collect_sorted_rows, override_spark_conf

PIECE_SCHEMA = "doc_id long, piece int, length long"


def reference_best_fit(lengths, capacity):
    """Pack with best-fit decreasing and return the sequence lengths in ascending order."""
    fills = []
    for length in sorted(lengths, reverse=True):
        candidates = [fill for fill in fills if fill + length <= capacity]
        if candidates:
            fills[fills.index(max(candidates))] += length
        else:
            fills.append(length)
    return sorted(fills)


def get_sequence_fills(packed_df):
    fills = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    assert list(fills) == list(range(len(fills)))
    return sorted(fills.values())


def reference_pieces(doc_id, token_ids, capacity):
    ends = range(len(token_ids), 0, -capacity)[::-1]
    for piece, (start, end) in enumerate(zip([0, *ends], ends)):
        yield doc_id, piece, start, end - start, np.array(
            token_ids[start:end], "<u4"
        ).tobytes()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(1, 40).flatmap(
        lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c)))
    )
)
def test_histogram_plan_matches_best_fit_decreasing(case):
    capacity, lengths = case[0], case[1] * 3
    fills = Counter()
    for placement in plan_best_fit(Counter(lengths), capacity):
        for rank_offset in range(placement.end_rank - placement.first_rank):
            fills[
                placement.first_sequence + rank_offset // placement.each
            ] += placement.length
    assert sorted(fills.values()) == reference_best_fit(lengths, capacity)


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(1)
    counts = {length: rng.randrange(10**9) for length in range(1, 2049)}
    assert len(list(plan_best_fit(counts, 2048))) < 20_000


def test_corpus_packing_matches_sequential_reference(
    spark, corpus, corpus_dir, byte_tokenizer
):
    packed_df = packed_pieces(spark, corpus_dir)
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for doc in corpus
        for piece in reference_pieces(
            doc["doc_id"], reference_encode(byte_tokenizer, doc["text"]).ids + [0], 2048
        )
    ]
    assert (
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    fills = get_sequence_fills(packed_df)
    assert fills == reference_best_fit([piece[3] for piece in expected], 2048)
    assert len(fills) <= math.ceil(sum(fills) / 2048) + 1


def test_edge_case_documents_round_trip_through_sequences(
    spark, like_a_cluster, byte_tokenizer
):
    long_text = random_text(random.Random(1), 5000)
    exact_fit_text = " a" * 15
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, long_text),
        (11, exact_fit_text),
        (11, exact_fit_text),
        (None, "b"),
    ]
    conflicting_columns = ("rank", "salt", "given", "each")
    pieces_df = split_into_pieces(
        make_docs(spark, rows, "length", "piece"), byte_tokenizer, 7, 16
    )
    packed_df = pack_best_fit(
        with_extra_columns(pieces_df, "offset", *conflicting_columns), 16
    )
    expected = [
        p
        for i, t in rows
        for p in reference_pieces(i, reference_encode(byte_tokenizer, t).ids + [7], 16)
    ]
    assert collect_sorted_rows(packed_df, *pieces_df.columns) == sort_rows(expected)
    assert get_sequence_fills(packed_df) == reference_best_fit(
        [piece[3] for piece in expected], 16
    )
    assert_extra_columns_preserved(packed_df, *conflicting_columns)

    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "token_ids")
    )
    for sequence_id, offset, token_ids in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "token_ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(token_ids)


def test_tie_breaking_is_independent_of_partitioning(spark):
    pieces_df = create_df(
        spark, [(i, 0, 3 if i % 3 else i % 7 + 1) for i in range(300)], PIECE_SCHEMA
    )
    expected = collect_sorted_rows(pack_best_fit(pieces_df, 10))
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert (
            collect_sorted_rows(pack_best_fit(pieces_df.repartition(5), 10)) == expected
        )


def test_empty_input_returns_no_pieces(spark, byte_tokenizer):
    assert (
        collect_sorted_rows(
            pack_best_fit(split_into_pieces(make_docs(spark, []), byte_tokenizer, 0))
        )
        == []
    )


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces do not have a length from 1 to 4"):
        pack_best_fit(
            create_df(spark, [(1, 0, n) for n in (None, 0, 4, 5)], PIECE_SCHEMA), 4
        )
