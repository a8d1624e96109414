"""Token counts per field or section that sum to the document's total.

Tokenizing each section separately produces different tokens than a model will see. Instead, each
document is encoded once and token character spans are joined to section spans. Both are sorted, so
the interval join is a merge within the task and tokens are never shuffled.
"""

from collections.abc import Iterator
from typing import Literal, get_args

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.arrays import lengths_to_offsets, concat_ranges
from rosterlake.llm.columns import evaluate_once, sanitize_text
from rosterlake.llm.encoding import broadcast_tokenizer, get_worker_encoder
from rosterlake.llm.tasks import Batches, Columns, map_batches, chunk_batches

BoundaryRule = Literal["largest_overlap", "first", "last"]

_SECTIONS_TYPE = "array<struct<name: string, length: long>>"
_COUNTS_SCHEMA = """doc_id long, section int, name string, char_start long, char_end long,
    n_tokens long, n_crossing long, doc_tokens long"""


def paragraph_sections(text: Column | str = "text") -> Column:
    """Return one section per line, newline included. The first is ``lead``, the rest ``body``."""
    return F.transform(
        F.split(sanitize_text(text), "\n"),
        lambda line, i: _section_struct(
            F.when(i == 0, "lead").otherwise("body"), F.length(line) + 1
        ),
    )


def concat_fields(*cols: str, separator: str = "\n") -> tuple[Column, Column]:
    """Return the concatenated text and one section per column, including its trailing separator."""
    sections = [
        _section_struct(F.lit(c), F.length(sanitize_text(c)) + len(separator))
        for c in cols
    ]
    return F.concat_ws(separator, *map(sanitize_text, cols)), F.array(*sections)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    text: Column | str = "text",
    sections: Column | None = None,
    rule: BoundaryRule = "largest_overlap",
) -> DataFrame:
    """Return one row per ``doc_id`` and ``section``, with its ``name``, span and ``n_tokens``.

    ``sections`` gives the name and character length of consecutive parts of the text, and defaults
    to ``paragraph_sections``. ``rule`` assigns a token that crosses a boundary to the section with
    its first character, its last character or the largest overlap (ties go to the earlier section).
    ``n_crossing`` counts these tokens, and ``doc_tokens`` is the document's total token count.

    Sections are clipped to the text, and any remaining text becomes an extra unnamed section. Null
    or negative lengths are treated as zero. Null or empty text produces a row with zero tokens. All
    rows are counted, including duplicates and rows with a null id. Other columns are ignored.
    """
    if rule not in get_args(BoundaryRule):
        raise ValueError(f"rule must be one of {', '.join(get_args(BoundaryRule))}")
    sections = paragraph_sections(text) if sections is None else sections
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        sanitize_text(text).alias("text"),
        F.coalesce(sections.cast(_SECTIONS_TYPE), F.array()).alias("sections"),
    ).withColumn("n_chars", F.length("text"))
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file, with_spans=True)
    sectioned_df = input_df.withColumn(
        "sections", _fit_sections_to_text(F.col("sections"), F.col("n_chars"))
    )
    return map_batches(
        sectioned_df,
        _count_section_tokens,
        _COUNTS_SCHEMA,
        tokenizer=tokenizer,
        rule=rule,
    )


def _section_struct(name: Column, length: Column) -> Column:
    return F.struct(
        name.cast("string").alias("name"), length.cast("long").alias("length")
    )


def _fit_sections_to_text(sections: Column, n_chars: Column) -> Column:
    def append_remainder(parts: Column) -> Column:
        total = F.aggregate(
            parts, F.lit(0).cast("long"), lambda acc, part: acc + part["length"]
        )
        remainder = F.array(_section_struct(F.lit(None), n_chars - total))
        is_complete = (total >= n_chars) & (F.size(parts) > 0)
        return F.when(is_complete, parts).otherwise(F.concat(parts, remainder))

    clamped = F.transform(
        sections,
        lambda s: _section_struct(s["name"], F.greatest(s["length"], F.lit(0))),
    )
    return evaluate_once(clamped, append_remainder)


def _count_section_tokens(
    batches: Batches, tokenizer: Broadcast, rule: BoundaryRule
) -> Iterator[Columns]:
    for docs in chunk_batches(batches, "text"):
        tokens = get_worker_encoder(tokenizer).encode(docs["text"])
        n_chars = docs["n_chars"].to_numpy()
        sections = docs["sections"].flatten()
        n_sections = docs["sections"].value_lengths().to_numpy()
        doc_idx = np.repeat(np.arange(len(docs)), n_sections)
        raw_offsets = lengths_to_offsets(sections.field("length").to_numpy())
        doc_offsets = raw_offsets[lengths_to_offsets(n_sections)[doc_idx]]
        start = np.minimum(raw_offsets[:-1] - doc_offsets, n_chars[doc_idx])
        end = np.minimum(raw_offsets[1:] - doc_offsets, n_chars[doc_idx])
        assignments, crossing = _assign_tokens_to_sections(
            tokens.spans, lengths_to_offsets(end - start), rule
        )
        yield {
            "doc_id": docs["doc_id"].take(doc_idx),
            "section": concat_ranges(0, n_sections),
            "name": sections.field("name"),
            "char_start": start,
            "char_end": end,
            "n_tokens": np.bincount(assignments, minlength=len(doc_idx)),
            "n_crossing": np.bincount(assignments[crossing], minlength=len(doc_idx)),
            "doc_tokens": np.diff(tokens.bounds)[doc_idx],
        }


def _assign_tokens_to_sections(
    spans: np.ndarray, section_offsets: np.ndarray, rule: BoundaryRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's section index and the indices of tokens that cross a section boundary."""
    first = np.searchsorted(section_offsets, spans[:, 0], "right") - 1
    crossing = np.flatnonzero(spans[:, 1] > section_offsets[first + 1])
    last = np.searchsorted(section_offsets, spans[crossing, 1], "left") - 1
    assignments = first.copy()
    if rule == "last":
        assignments[crossing] = last
    elif rule == "largest_overlap":
        n_spanned = last - first[crossing] + 1
        token = np.repeat(crossing, n_spanned)
        section = concat_ranges(first[crossing], n_spanned)
        overlap = np.minimum(spans[token, 1], section_offsets[section + 1])
        overlap -= np.maximum(spans[token, 0], section_offsets[section])
        assignments[crossing] = section[
            np.lexsort((-overlap, token))[lengths_to_offsets(n_spanned)[:-1]]
        ]
    return assignments, crossing
