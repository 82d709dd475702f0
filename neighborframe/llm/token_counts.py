"""Count document tokens by field or section.

Encoding sections separately produces different tokens than a model sees, and counts that don't sum
to the document total. Instead, each document is encoded once in full, and token character spans are
joined to section spans. Both are in the same row, so the join is two binary searches with no
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    regexp_extract,
    size,
    struct,
    substring_index,
    when,
)

from neighborframe.llm.documents import select_texts
from neighborframe.llm.subwords import Encoder, Vocabulary
from neighborframe.llm.words import lengths_to_offsets, iter_chunks, ranges
from neighborframe.operators.batches import column_to_numpy

ALLOCATION_RULES = ("first", "middle", "last", "split")

_SECTIONS_TYPE = "array<struct<name: string, start: bigint, end: bigint>>"
_RESULT_SCHEMA = (
    "doc_id bigint, section string, start bigint, end bigint, "
    "tokens double, crossing_tokens bigint, document_tokens bigint"
)


def count_tokens(
    docs: DataFrame, sections: Column, vocabulary: Vocabulary, rule: str = "middle"
) -> DataFrame:
    """Return one row per section with ``tokens``, ``crossing_tokens`` and ``document_tokens``.

    ``sections`` is an array of (name, start, end) in code points, with ``end`` exclusive. Depending
    on ``rule``, a token that crosses a boundary is assigned to the section containing its "first",
    "middle" or "last" character, or is "split" in proportion to its characters. If there are two
    middle characters, the later one is used. A token containing only some of a character's bytes
    spans that character. Under every rule, counts for sections that partition a text sum to the
    document total. Sections may also overlap or leave gaps.

    Null text is treated as empty. Bounds are clipped to the text, null bounds default to the text's
    start or end, and a section that ends before it starts is empty. A document with no sections
    gets one unnamed row covering its full text. Ids are passed through, so duplicate rows and null
    ids are processed like any other. Texts are never truncated. Empty input gives an empty result,
    and other columns are ignored unless ``sections`` references them.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {ALLOCATION_RULES}")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for chunk in iter_chunks(batches):
            yield _count_chunk_tokens(chunk, encoder, rule)

    default_sections = expr("array(struct(null, null, null))").cast(_SECTIONS_TYPE)
    texts = select_texts(
        docs, array_compact(sections.cast(_SECTIONS_TYPE)).alias("sections")
    )
    sections_col = when(size("sections") > 0, col("sections")).otherwise(
        default_sections
    )
    return texts.withColumn("sections", sections_col).mapInArrow(
        count_partition, _RESULT_SCHEMA
    )


def lead_body_footer_sections() -> Column:
    """Split ``text`` into lead (first sentence), body and footer (last line) sections."""
    text = coalesce("text", lit(""))
    length = F.length(text)
    lead_end = F.length(regexp_extract(text, r"\A[^.!?\n]*+[.!?]*+\s*+", 0))
    body_end = greatest(lead_end, length - F.length(substring_index(text, "\n", -1)))
    spans = (
        ("lead", lit(0), lead_end),
        ("body", lead_end, body_end),
        ("footer", body_end, length),
    )
    return array(
        *(
            struct(lit(n).alias("name"), s.alias("start"), e.alias("end"))
            for n, s, e in spans
        )
    )


def _count_chunk_tokens(
    chunk: pa.RecordBatch, encoder: Encoder, rule: str
) -> pa.RecordBatch:
    """Count tokens per section in a chunk, using offsets into its concatenated texts."""
    texts = chunk["text"].to_pylist()
    encoded = [encoder.encode(text) for text in texts]
    token_starts, token_ends = _spans(
        "".join(texts), encoder.token_bytes[np.concatenate(encoded)]
    )

    sections = pa.RecordBatch.from_struct_array(chunk["sections"].flatten())
    doc_indices = np.repeat(np.arange(len(texts)), chunk["sections"].value_lengths())
    text_lengths = np.array([len(text) for text in texts])
    length = text_lengths[doc_indices]
    offset = lengths_to_offsets(text_lengths)[doc_indices]
    starts = np.minimum(np.fmax(column_to_numpy(sections, "start"), 0), length).astype(
        np.int64
    )
    ends = np.maximum(np.fmin(column_to_numpy(sections, "end"), length), starts).astype(
        np.int64
    )
    counts, num_crossing = _allocate_tokens(
        token_starts, token_ends, starts + offset, ends + offset, rule
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "section": sections["name"],
            "start": starts,
            "end": ends,
            "tokens": counts,
            "crossing_tokens": num_crossing,
            "document_tokens": np.array([len(ids) for ids in encoded])[doc_indices],
        }
    )


def _spans(text: str, token_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's start (inclusive) and end (exclusive) character offsets."""
    is_char_start = np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
    char_counts = np.cumsum(is_char_start, dtype=np.int32)
    offsets = lengths_to_offsets(token_bytes)
    return char_counts[offsets[:-1]].astype(np.int64) - 1, char_counts[
        offsets[1:] - 1
    ].astype(np.int64)


def _allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Interval-join tokens to sections.

    Returns each section's token count under ``rule`` and the number of tokens crossing its bounds.
    """
    first_overlap = np.searchsorted(token_ends, starts, "right")
    num_overlapping = np.where(
        starts < ends, np.searchsorted(token_starts, ends) - first_overlap, 0
    )
    first_inside = np.minimum(
        np.searchsorted(token_starts, starts), first_overlap + num_overlapping
    )
    num_inside = np.maximum(
        np.searchsorted(token_ends, ends, "right") - first_inside, 0
    )
    num_crossing = num_overlapping - num_inside

    section = np.repeat(np.arange(len(starts)), num_crossing)
    token = ranges(first_overlap, num_crossing)
    token += np.where(token >= first_inside[section], num_inside[section], 0)
    low = token_starts[token]
    high = token_ends[token]
    start = starts[section]
    end = ends[section]
    if rule == "split":
        weights = (np.minimum(high, end) - np.maximum(low, start)) / (high - low)
    else:
        anchor = {"first": low, "middle": (low + high) // 2, "last": high - 1}[rule]
        weights = (start <= anchor) & (anchor < end)
    return (
        num_inside.astype(np.float64) + np.bincount(section, weights, len(starts)),
        num_crossing,
    )
