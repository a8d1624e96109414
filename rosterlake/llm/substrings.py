"""Cross-document substring deduplication using relative Lempel-Ziv parsing.

Documents are split into overlapping blocks, and each block is factorized against indexed blocks of
earlier documents. Most block pairs would yield no long match or only a redundant one, so window
fingerprints prune them: a block is paired with one earlier block per potentially shared window.
Fingerprints only select candidates. Every span comes from an exact comparison of words.
"""

import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rosterlake.llm.arrays import (
    to_list,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    hash_windows,
)
from rosterlake.llm.columns import (
    WORD_PATTERN,
    seniority,
    unique_column_name,
    text_version_hash,
    sanitize_text,
    join_doc_results,
)
from rosterlake.llm.factors import BlockIndex, Span, find_duplicate_spans
from rosterlake.llm.postings import Matcher, match_postings, make_records
from rosterlake.llm.salting import salted_join
from rosterlake.llm.tasks import Batches, Columns, map_batches, map_texts, chunk_batches
from rosterlake.llm.workspace import Workspace, materialize_result

MIN_WORDS = 13
BLOCK_WORDS = 128

_POSTING_DTYPE = np.dtype([("key", "<u8"), ("seniority", "<i8"), ("block", "<i4")])
_BLOCK_PAIR_DTYPE = np.dtype(
    [("seniority", "<i8"), ("block", "<i4"), ("source", "<i8"), ("source_block", "<i4")]
)
_BYTES_PER_WORD = 6
_DEDUP_RESULT_SCHEMA = """text string, n_words long, n_removed long,
    removed_spans array<struct<start: long, end: long>>"""


def dedup_substrings(
    docs: DataFrame, min_words: int = MIN_WORDS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Remove runs of at least ``min_words`` words also found in a document with a lower ``doc_id``.

    Matches are computed on the original input, and repeats within a document are kept. Each word is
    removed with its trailing whitespace; the rest of ``text`` is unchanged. Every row is returned
    with ``n_words``, ``n_removed`` and ``removed_spans`` (half-open ranges of word positions),
    replacing any existing columns with those names. ``block_words`` affects only performance.

    Null text has no words and stays null. Rows with a null id rank last, and rows that share an id
    are not deduplicated against each other. A 64-bit fingerprint collision can cause a missed
    window, but never a false removal.
    """
    texts = docs.select(
        seniority().alias("seniority"),
        text_version_hash().alias("version"),
        sanitize_text().cast("binary").alias("text"),
    )
    options = {"min_words": min_words, "block_words": block_words}
    with Workspace(docs.sparkSession) as workspace:
        (n_bytes,) = texts.agg(F.sum(F.length("text"))).first()
        matcher = Matcher(
            _POSTING_DTYPE,
            _BLOCK_PAIR_DTYPE,
            partial(_emit_window_postings, **options),
            _reduce_postings,
        )
        candidates = match_postings(
            texts.drop("version"), matcher, (n_bytes or 0) // _BYTES_PER_WORD
        )
        candidates = workspace.store(candidates.distinct())
        blocks = workspace.store(_get_candidate_blocks(texts, candidates, **options))
        sources = blocks.selectExpr(
            "seniority AS source", "block AS source_block", "words AS known"
        )
        targets = candidates.join(blocks, ["seniority", "block"])
        pairs = salted_join(
            targets, sources, ["source", "source_block"], counted=candidates
        )
        schema = "seniority long, version long, start long, end long"
        spans = materialize_result(
            map_batches(pairs, _match_block_pairs, schema, **options)
            .groupBy("seniority", "version")
            .agg(F.sort_array(F.collect_set(F.array("start", "end"))).alias("found"))
        )
    spans_col = unique_column_name(docs, "found")
    result_col = unique_column_name(docs, "cut")
    stats = {
        name: F.col(result_col)[name]
        for name in ("n_words", "n_removed", "removed_spans")
    }
    return (
        join_doc_results(docs, spans, spans_col)
        .withColumn(
            result_col,
            map_texts(
                _remove_duplicate_spans,
                _DEDUP_RESULT_SCHEMA,
                sanitize_text().cast("binary"),
                F.col(spans_col),
            ),
        )
        .withColumns({"text": F.coalesce(F.col(result_col).text, "text"), **stats})
        .drop(spans_col, result_col)
    )


def _get_candidate_blocks(
    texts: DataFrame, candidates: DataFrame, **options: int
) -> DataFrame:
    """Return the ``words`` of the blocks on both sides of each candidate pair, deduplicated."""
    block_keys = candidates.select("seniority", "block").union(
        candidates.select("source", "source_block")
    )
    blocks_by_doc = block_keys.groupBy("seniority").agg(
        F.collect_set("block").alias("blocks")
    )
    schema = "seniority long, version long, block long, words binary"
    return map_batches(
        texts.join(blocks_by_doc, "seniority"), _extract_blocks, schema, **options
    ).distinct()


def _emit_window_postings(
    batches: Batches, min_words: int, block_words: int
) -> Iterator[np.ndarray]:
    for docs in chunk_batches(batches, "text"):
        words = [text.split() for text in to_list(docs["text"])]
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64
        )
        offsets = lengths_to_offsets(list(map(len, words)))
        n_windows = np.maximum(np.diff(offsets) - min_words + 1, 0)
        yield make_records(
            _POSTING_DTYPE,
            hash_windows(word_hashes, min_words).take(
                concat_ranges(offsets[:-1], n_windows)
            ),
            np.repeat(docs["seniority"].to_numpy(), n_windows),
            concat_ranges(0, n_windows) // block_words,
        )


def _reduce_postings(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pair later occurrences of each window with a block of the earliest document containing it.

    That document's postings are also returned, since they may still match an even earlier one.
    """
    offsets = find_run_offsets(postings["key"])
    min_seniority = np.minimum.reduceat(postings["seniority"], offsets[:-1])
    is_later = postings["seniority"] > np.repeat(min_seniority, np.diff(offsets))
    earliest = postings.compress(~is_later)
    later = postings.compress(is_later)
    sources = earliest.take(np.searchsorted(earliest["key"], later["key"]))
    pair_columns = [
        side[field] for side in (later, sources) for field in ("seniority", "block")
    ]
    return earliest, _dedup_block_pairs(make_records(_BLOCK_PAIR_DTYPE, *pair_columns))


def _dedup_block_pairs(pairs: np.ndarray) -> np.ndarray:
    sorted_pairs = pairs.take(np.lexsort([pairs[name] for name in pairs.dtype.names]))
    return sorted_pairs.take(find_run_offsets(sorted_pairs)[:-1])


def _extract_blocks(
    batches: Batches, min_words: int, block_words: int
) -> Iterator[Columns]:
    for docs in chunk_batches(batches, "text"):
        block_texts = []
        for text, blocks in zip(to_list(docs["text"]), docs["blocks"].to_pylist()):
            words = text.split()
            starts = (block * block_words for block in blocks)
            block_texts += (
                b" ".join(words[i : i + block_words + min_words - 1]) for i in starts
            )
        doc_idx = np.repeat(
            np.arange(len(docs)), docs["blocks"].value_lengths().to_numpy()
        )
        yield {
            "seniority": docs["seniority"].take(doc_idx),
            "version": docs["version"].take(doc_idx),
            "block": docs["blocks"].flatten(),
            "words": block_texts,
        }


def _match_block_pairs(
    batches: Batches, min_words: int, block_words: int
) -> Iterator[Columns]:
    get_index = lru_cache(maxsize=64)(lambda source: BlockIndex(source.split()))
    for pairs in chunk_batches(batches, "words", "known"):
        matches = [
            (pair_idx, *span)
            for pair_idx, (target, source) in enumerate(
                zip(to_list(pairs["words"]), to_list(pairs["known"]))
            )
            for span in _merge_spans(
                sorted(
                    find_duplicate_spans(target.split(), get_index(source), min_words)
                )
            )
        ]
        pair_idx, start, end = np.array(matches, np.int64).reshape(-1, 3).T
        block_offset = pairs["block"].to_numpy()[pair_idx] * block_words
        yield {
            "seniority": pairs["seniority"].take(pair_idx),
            "version": pairs["version"].take(pair_idx),
            "start": start + block_offset,
            "end": end + block_offset,
        }


def _remove_duplicate_spans(texts: pa.Array, found: pa.Array) -> Columns:
    """Remove the ``found`` spans. Unchanged ``text`` is returned as null to avoid serializing it."""
    columns = {"text": [], "n_words": [], "n_removed": [], "removed_spans": []}
    for text, raw_spans in zip(to_list(texts), found.to_pylist()):
        spans = _merge_spans(raw_spans or [])
        columns["text"].append(_remove_spans(text, spans) if spans else None)
        columns["n_words"].append(len(text.split()))
        columns["n_removed"].append(sum(end - start for start, end in spans))
        columns["removed_spans"].append(spans)
    return columns


def _remove_spans(text: bytes, spans: list[Span]) -> bytes:
    word_starts = [
        word.start() for word in re.finditer(WORD_PATTERN.encode(), text)
    ] + [len(text)]
    boundaries = [
        0,
        *(word_starts[position] for span in spans for position in span),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def _merge_spans(sorted_spans: list[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted_spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
