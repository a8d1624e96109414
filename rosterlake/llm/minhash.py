"""MinHash LSH band keys and exact Jaccard similarity over character shingles of short texts.

A text shorter than the shingle width is padded to a single shingle. Newlines are used as padding,
so input texts must not contain them.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from rosterlake.llm.arrays import (
    lengths_to_offsets,
    to_code_points,
    sum_segments,
    find_run_offsets,
    mix_hash64,
    hash_windows,
)

_EMPTY_BIN = np.iinfo(np.uint32).max

# Hashing makes many passes over its arrays, so process text in chunks that fit in the CPU cache.
_CACHED_CHARS = 1 << 15

# 2**64 divided by the golden ratio, for Fibonacci hashing.
_SLOT_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class SimilarityConfig(NamedTuple):
    """Similarity threshold and LSH parameters for near-duplicate line detection.

    Lines with Jaccard similarity ``s`` share a band with probability ``1 - (1 - s**rows)**bands``.
    With the defaults, this is 99.8% at the threshold and above 99.99% for ``s >= 0.85``.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 21
    rows: int = 6


def compute_band_keys(texts: Sequence[str], similarity: SimilarityConfig) -> np.ndarray:
    """Return a 64-bit LSH key for each text and band."""
    shape = (similarity.bands, similarity.rows)
    signatures = _compute_signatures(
        texts, similarity.shingle_chars, shape[0] * shape[1]
    )
    multipliers = mix_hash64(np.arange(1, signatures.shape[1] + 1, dtype=np.uint64)) | 1
    return mix_hash64(
        (signatures * multipliers).reshape(len(texts), *shape).sum(axis=2)
    )


def _compute_signatures(texts: Sequence[str], width: int, n_bins: int) -> np.ndarray:
    """Compute one-permutation MinHash signatures with optimal densification (Shrivastava, 2017).

    Each shingle is hashed once and assigned to one bin, so hashing cost is independent of the bin
    count. Each empty bin copies the first non-empty bin in its own random probe order.
    """
    chunk_ids = np.cumsum(list(map(len, texts))) // _CACHED_CHARS
    chunks = (
        texts[start:end]
        for start, end in pairwise(find_run_offsets(chunk_ids).tolist())
    )
    minima = np.concatenate(
        [_compute_bin_minima(chunk, width, n_bins) for chunk in chunks]
    )
    signatures = minima.copy()
    empty_indices = np.flatnonzero(minima == _EMPTY_BIN)
    bins = empty_indices % n_bins
    probe_hashes = mix_hash64(np.arange(n_bins * n_bins, dtype=np.uint64)).reshape(
        n_bins, n_bins
    )
    for probe_offsets in np.argsort(probe_hashes, axis=0) - np.arange(n_bins):
        signatures[empty_indices] = probed = minima.take(
            empty_indices + probe_offsets.take(bins)
        )
        still_empty = np.flatnonzero(probed == _EMPTY_BIN)
        empty_indices = empty_indices.take(still_empty)
        bins = bins.take(still_empty)
    return signatures.reshape(len(texts), n_bins)


def _compute_bin_minima(texts: Sequence[str], width: int, n_bins: int) -> np.ndarray:
    codes, offsets = _padded_code_points(texts, width)
    hashes = hash_windows(codes, width)
    values = hashes.astype(np.uint32) >> 1
    values[_out_of_bounds_positions(offsets, width)] = _EMPTY_BIN
    bin_indices = np.repeat(np.arange(len(texts)) * n_bins, np.diff(offsets))
    bin_indices += (hashes >> 48).astype(np.uint32) * n_bins >> 16
    minima = np.full(len(texts) * n_bins, _EMPTY_BIN, np.uint32)
    np.minimum.at(minima, bin_indices, values)
    return minima


class ShingleSets:
    """Shingle sets for a batch of texts. Uses collision-free shingle ids, so results are exact."""

    def __init__(self, texts: Sequence[str], width: int):
        codes, offsets = _padded_code_points(texts, width)
        ids = _assign_shingle_ids(codes, width)
        is_new = np.ones(len(ids), bool)
        for start, end in pairwise(offsets.tolist()):
            ids[start : end - width + 1].sort()
        is_new[1:] = ids[1:] != ids[:-1]
        is_new[offsets[:-1]], is_new[_out_of_bounds_positions(offsets, width)] = (
            True,
            False,
        )
        self._sizes = sum_segments(is_new, offsets, np.int64)
        ids, spans = ids[is_new], list(
            pairwise(lengths_to_offsets(self._sizes).tolist())
        )
        slots = (ids.view(np.uint64) * _SLOT_HASH_MULTIPLIER >> 48).view(np.int64)
        self._sets = [ids[start:end] for start, end in spans]
        self._slots = [slots[start:end] for start, end in spans]

    def jaccard(self, left_index: int, right_index: int) -> float:
        """Return the exact Jaccard similarity of the texts at the given indices."""
        merged = np.concatenate([self._sets[left_index], self._sets[right_index]])
        merged.sort(kind="stable")
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return intersection_size / (len(merged) - intersection_size)

    def upper_bounds(
        self, query_index: int, candidate_indices: np.ndarray
    ) -> np.ndarray:
        """Return a cheap upper bound on each candidate's similarity, using a shingle bitmap."""
        bitmap = np.zeros(1 << 16, bool)
        bitmap[self._slots[query_index]] = True
        hits = bitmap.take(
            np.concatenate([self._slots[i] for i in candidate_indices.tolist()])
        )
        query_size = self._sizes[query_index]
        sizes = self._sizes[candidate_indices]
        overlap = np.minimum(
            sum_segments(hits, lengths_to_offsets(sizes), np.int32), query_size
        )
        return overlap / (query_size + sizes - overlap)


def _padded_code_points(
    texts: Sequence[str], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and text offsets, padded so every text position starts a full window."""
    codes, offsets = to_code_points(
        [*(text.ljust(width, "\n") for text in texts), "\n" * (width - 1)]
    )
    return codes, offsets[:-1]


def _out_of_bounds_positions(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the positions whose window extends past the end of its text."""
    return (offsets[1:, None] - np.arange(1, width)).ravel()


def _assign_shingle_ids(codes: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each window into an integer id, remapping to dense ids before 64 bits overflow."""
    code_to_digit = np.cumsum(np.bincount(codes) > 0) - 1
    digits = code_to_digit.take(codes)
    digit_bits = int(code_to_digit[-1]).bit_length()
    ids = np.zeros(len(codes) - width + 1, np.int64)
    used_bits = 0
    for offset in range(width):
        if used_bits + digit_bits > 64:
            distinct_ids, ids = np.unique(ids, return_inverse=True)
            used_bits = len(distinct_ids).bit_length()
        ids <<= digit_bits
        ids |= digits[offset : offset + len(ids)]
        used_bits += digit_bits
    return ids
