"""Encode texts into token ids and character spans using a ``tokenizers`` definition file.

Most tokenization time is spent on repeated words. When a tokenizer's rules guarantee that no token
crosses a word boundary, each worker caches the tokens of the words it has seen. The result is
identical to encoding the full text.
"""

import json
import os
import string
from array import array
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rosterlake.llm.arrays import (
    to_binary_array,
    to_list,
    lengths_to_offsets,
    sum_segments,
    concat_ranges,
    to_byte_buffer,
    mix_hash64,
)

# A worker clears its cache once it exceeds this many words or tokens, about 100 MB.
_MEMO_WORDS, _MEMO_TOKENS = 1_500_000, 8_000_000
_MEMO_CELLS = 1 << 22
_WORDS_PER_CALL = 200

# Pre-tokenizer and normalizer steps that are known to process each word independently.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_WORDWISE_PIPELINES = (
    [_BYTE_LEVEL | {"use_regex": True}],
    [
        {"type": "NFC"},
        _COLLAPSE_WHITESPACE,
        {"type": "Lowercase"},
        _WORD_SPLIT,
        _BYTE_LEVEL,
    ],
)

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


class Tokens(NamedTuple):
    """The concatenated tokens of a batch of texts.

    ``spans`` holds each token's start and end as character offsets into the concatenated texts.
    """

    ids: np.ndarray
    bounds: np.ndarray
    spans: np.ndarray | None = None

    def ended_by(self, end_id: int) -> "Tokens":
        """Return the tokens with ``end_id`` appended to each text."""
        ids = np.insert(self.ids, self.bounds[1:], end_id)
        return Tokens(ids, self.bounds + np.arange(len(self.bounds)))


class Encoder:
    """Encodes texts without adding special tokens, truncating or padding."""

    def __init__(self, definition: str, with_spans: bool = False):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_edges = _word_edges(json.loads(definition))
        self._with_spans = with_spans
        self._forget()

    @property
    def largest_id(self) -> int:
        """The largest token id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> Tokens:
        """Tokenize ``texts``, which must not contain nulls."""
        if len(self._words) > _MEMO_WORDS or len(self._ids) > _MEMO_TOKENS:
            self._forget()
        data, text_offsets = to_byte_buffer(texts)
        split_offsets = self._cuts(data, text_offsets)
        words = to_binary_array(data, split_offsets).view(pa.large_string())
        dict_encoded = words.dictionary_encode()
        word_ids, new_words = self._words.number(dict_encoded.dictionary)
        self._learn(to_list(new_words))
        cache_offsets = np.asarray(self._bounds)
        word_indices = dict_encoded.indices.to_numpy()
        starts, ends = (
            cache_offsets.take(word_ids + shift).take(word_indices) for shift in (0, 1)
        )
        counts = ends - starts
        token_indices = concat_ranges(starts, counts)
        ids = np.asarray(self._ids).take(token_indices)
        token_offsets = lengths_to_offsets(counts)[
            np.searchsorted(split_offsets, text_offsets)
        ]
        if not self._with_spans:
            return Tokens(ids, token_offsets)
        word_starts = np.repeat(
            lengths_to_offsets(pc.utf8_length(words).to_numpy())[:-1], counts
        )
        spans = np.asarray(self._spans).reshape(-1, 2).take(token_indices, axis=0)
        return Tokens(ids, token_offsets, spans + word_starts[:, None])

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return safe split points: byte offsets that no token or tokenizer rule spans."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._word_edges is not None and len(data):
            starts_word, ends_word = self._word_edges
            left, right = data[:-1], data[1:]
            is_boundary[:-2] = (left == ord(" ")) & starts_word[right]
            is_boundary[text_offsets[1:] - 1] = False
            is_letter = ((left | 0x20) >= ord("a")) & ((left | 0x20) <= ord("z"))
            is_boundary[1:-1] |= is_letter & ends_word[right]
            is_boundary[1:-1] |= (
                (left > ord(" ")) & (left <= ord("~")) & (right == ord("\n"))
            )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, words: list[str]) -> None:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            counts = np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=len(batch)
            )
            self._bounds.fromlist((len(self._ids) + np.cumsum(counts)).tolist())
            self._ids.fromlist(encoded.ids)
            if self._with_spans:
                self._spans.extend(chain.from_iterable(encoded.offsets))

    def _forget(self) -> None:
        self._words = _WordIdTable()
        self._ids, self._bounds, self._spans = array("I"), array("q", [0]), array("i")


class _WordIdTable:
    """Assigns sequential word ids. The array-backed hash table uses 25% of a dict's memory."""

    def __init__(self) -> None:
        self._table = np.full(_MEMO_CELLS, -1, np.int32)
        self._spellings = array("B")
        self._bounds = array("q", [0])

    def __len__(self) -> int:
        return len(self._bounds) - 1

    def number(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Look up or assign ids for distinct ``words``; return the ids and new words in order."""
        word_ids, slots = self._find(words)
        missing = np.flatnonzero(word_ids < 0)
        # If two new words collide on a slot, one is not indexed and gets a new id when next seen.
        word_ids[missing] = self._table[slots[missing]] = len(self) + np.arange(
            len(missing)
        )
        new_words = words.take(missing)
        word_bytes, offsets = to_byte_buffer(new_words)
        self._bounds.frombytes((len(self._spellings) + offsets[1:]).tobytes())
        self._spellings.frombytes(word_bytes)
        return word_ids, new_words

    def _find(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's id (-1 if missing) and the slot where linear probing stopped."""
        data, offsets = to_byte_buffer(words)
        indexed_bytes = (concat_ranges(0, np.diff(offsets)) << 8 | data).view(np.uint64)
        slots = (
            sum_segments(mix_hash64(indexed_bytes), offsets, np.uint64).view(np.int64)
            % _MEMO_CELLS
        )
        stored_words = to_binary_array(
            np.asarray(self._spellings), np.asarray(self._bounds)
        ).view(words.type)
        word_ids = np.full(len(words), -1)
        pending = np.arange(len(words))
        while len(pending := pending[self._table[slots[pending]] >= 0]):
            candidate_ids = self._table[slots[pending]]
            is_match = np.asarray(
                pc.equal(stored_words.take(candidate_ids), words.take(pending))
            )
            word_ids[pending[is_match]] = candidate_ids[is_match]
            pending = pending[~is_match]
            slots[pending] = (slots[pending] + 1) % _MEMO_CELLS
        return word_ids, slots


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def broadcast_tokenizer(
    spark: SparkSession, path: str, with_spans: bool = False
) -> Broadcast:
    """Broadcast a tokenizer file to the executors. Its size does not depend on the data."""
    settings = {
        "definition": Path(path).read_text(encoding="utf-8"),
        "with_spans": with_spans,
    }
    return spark.sparkContext.broadcast({"settings": settings})


def get_worker_encoder(tokenizer: Broadcast) -> Encoder:
    """Return the worker's encoder, cached in the broadcast value for reuse across tasks."""
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = Encoder(**tokenizer.value["settings"])
    return tokenizer.value["encoder"]


def _word_edges(definition: dict) -> tuple[np.ndarray, np.ndarray] | None:
    """Return masks of the bytes that always start a word after a space or end one after a letter.

    Return None if the tokenizer cannot safely encode texts word by word.
    """
    steps = _get_pipeline_steps(definition["normalizer"]) + _get_pipeline_steps(
        definition["pre_tokenizer"]
    )
    added_tokens = definition["added_tokens"]
    is_wordwise = any(
        len(steps) == len(pipeline)
        and all(a.items() >= b.items() for a, b in zip(steps, pipeline))
        for pipeline in _WORDWISE_PIPELINES
    )
    is_context_sensitive = any(
        set(token["content"]) & set(" \n")
        or any(
            token[option]
            for option in ("lstrip", "rstrip", "single_word", "normalized")
        )
        for token in added_tokens
    )
    if not is_wordwise or is_context_sensitive or definition["post_processor"]:
        return None
    all_bytes = np.arange(256)
    reserved = [token["content"].encode() for token in added_tokens]
    is_ambiguous = np.isin(
        all_bytes, _MULTIBYTE_SPACE_LEAD_BYTES + [token[0] for token in reserved]
    )
    punctuation = set(string.punctuation.encode()).difference(*reserved)
    return (all_bytes > ord(" ")) & ~is_ambiguous, np.isin(all_bytes, list(punctuation))


def _get_pipeline_steps(config: dict | None) -> list[dict]:
    if config is None:
        return []
    return config.get("normalizers") or config.get("pretokenizers") or [config]
