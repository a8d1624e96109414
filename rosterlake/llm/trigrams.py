"""Naive Bayes language identification using the character trigrams of words."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.arrays import to_list, to_code_points, sum_segments, hash_windows
from rosterlake.llm.columns import sanitize_text
from rosterlake.llm.markup import extract_primary_language
from rosterlake.llm.tasks import Batches, Columns, map_batches, map_texts, chunk_batches

UNDETERMINED = "und"
MAX_LANGUAGES = 200

# Number of trigram hash buckets. One extra bucket is reserved for non-letter positions.
_NUM_BUCKETS = 1 << 16

# Weight of the uniform distribution used for smoothing. Limits the penalty for unseen trigrams.
_NOISE_SHARE = 0.01

# Each letter appears in three trigrams but should contribute to the score only once.
_OVERLAP = 3


@dataclass(frozen=True)
class TextModel:
    """Log-likelihoods by language and bucket, at most 53 MB. The last language is ``und``.

    ``und`` has a uniform trigram distribution, so it scores highest when no known language fits.
    """

    languages: tuple[str, ...]
    weights: Broadcast

    def evidence(self, text: Column) -> Column:
        """Score the full text, returning ``n_letters`` and ``log_likelihoods`` in language order."""
        schema = "n_letters long, log_likelihoods array<double>"
        return map_texts(_score, schema, sanitize_text(text), weights=self.weights)


def fit_text_model(docs: DataFrame, label_col: str = "lang") -> TextModel:
    """Fit a model by counting the trigrams in ``text`` for each language in ``label_col``.

    Rows with a null label or text are ignored. If no rows remain, the model contains only ``und``.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct languages.
    """
    labelled = docs.select(
        extract_primary_language(F.col(label_col)).alias("language"), "text"
    )
    labelled = labelled.filter(F.col("language") != UNDETERMINED)
    language_rows = (
        labelled.select("language").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} names more than {MAX_LANGUAGES} languages")
    languages = sorted(row.language for row in language_rows)
    language_idx = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("language")) - 1
    )
    indexed = labelled.select(
        language_idx.alias("language"), sanitize_text().alias("text")
    )
    partial_counts = map_batches(
        indexed, _count_trigrams, "cell long, n long", n_languages=len(languages)
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), _NUM_BUCKETS + 1))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    has_trigrams = counts[:, :_NUM_BUCKETS].any(axis=1)
    weights = _compute_log_likelihoods(counts[has_trigrams, :_NUM_BUCKETS])
    fitted_languages = [
        language for language, has_text in zip(languages, has_trigrams) if has_text
    ]
    return TextModel(
        (*fitted_languages, UNDETERMINED),
        docs.sparkSession.sparkContext.broadcast(weights),
    )


def _compute_log_likelihoods(counts: np.ndarray) -> np.ndarray:
    """Compute log-likelihoods relative to a uniform distribution, so ``und`` always scores zero."""
    lift = _NUM_BUCKETS * counts / counts.sum(axis=1, keepdims=True)
    weights = np.log((1 - _NOISE_SHARE) * lift + _NOISE_SHARE) / _OVERLAP
    return np.pad(weights, [(0, 0), (0, 1)]).astype(np.float32)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centered on each character, and the text offsets."""
    code_points, offsets = to_code_points([f"{text} " for text in to_list(texts)])
    lowercase_lookup = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(lowercase_lookup).tolist():
        is_letter = unicodedata.category(chr(code_point))[0] in "LM"
        lowercase_lookup[code_point] = (
            ord(chr(code_point).lower()[0]) if is_letter else 0
        )
    letters = lowercase_lookup.take(code_points)
    buckets = (hash_windows(np.pad(letters, 1), 3) & (_NUM_BUCKETS - 1)).view(np.int64)
    return np.where(letters > 0, buckets, _NUM_BUCKETS), offsets


def _count_trigrams(batches: Batches, n_languages: int) -> Iterator[Columns]:
    counts = np.zeros(n_languages * (_NUM_BUCKETS + 1), np.int64)
    for docs in chunk_batches(batches, "text"):
        buckets, offsets = _hash_trigrams(docs["text"])
        buckets += np.repeat(
            docs["language"].to_numpy() * (_NUM_BUCKETS + 1), np.diff(offsets)
        )
        np.add.at(counts, buckets, 1)
    cells = np.flatnonzero(counts)
    yield {"cell": cells, "n": counts[cells]}


def _score(texts: pa.Array, weights: Broadcast) -> Columns:
    buckets, offsets = _hash_trigrams(texts)
    scores = [
        sum_segments(row.take(buckets), offsets, np.float64) for row in weights.value
    ]
    return {
        "n_letters": sum_segments(buckets < _NUM_BUCKETS, offsets, np.int64),
        "log_likelihoods": np.column_stack([*scores, np.zeros(len(texts))]).tolist(),
    }
