"""Detect benchmark items in training documents, including edited or reworded copies.

Every word n-gram of an item is a seed. A join on the seeds finds candidate passages in the
documents, and a Smith-Waterman alignment against the item verifies each candidate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from neighborframe.llm.documents import (
    filter_by_doc_ids,
    text_key,
    select_texts,
    without,
)
from neighborframe.llm.words import Words, iter_chunks
from neighborframe.operators.keyed import null_safe_join
from neighborframe.operators.small import broadcast_if_small
from neighborframe.sources.shared import checkpoint_df

MATCH, MISMATCH, GAP = 2, -1, -1
LOT_WORDS = 20_000

# The Bloom filter of item n-grams has a fixed size of 8 MiB. It drops most of the corpus before
# the join; a more saturated filter passes more false positives but doesn't change the result.
_SIEVE_BITS = 26


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds that decide whether a passage matches a benchmark item.

    A match must share ``seed_words`` consecutive words with the item, however common that n-gram
    is. Its alignment must also score at least ``similarity`` times a perfect alignment. That
    threshold is capped at the score of ``enough_words`` consecutive matching words, and floored at
    the score of ``fewest_words`` words, or of the whole item if it is shorter.
    """

    seed_words: int = 3
    similarity: float = 0.5
    fewest_words: int = 6
    enough_words: int = 13

    def needed_score(self, item_words: Column) -> Column:
        required_words = greatest(item_words * self.similarity, lit(self.fewest_words))
        return MATCH * least(required_words, item_words, lit(self.enough_words))


def find_contamination_matches(
    docs: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    lot_words: int = LOT_WORDS,
) -> DataFrame:
    """Return the best alignment of each item (``item_id``, ``text``) in each matching document.

    The output has ``doc_id``, ``text_key``, ``item_id``, ``score``, ``similarity`` (1 for a full,
    exact match) and the passage's zero-based word offsets ``start_word`` and ``end_word``
    (exclusive). Words are lowercased alphanumeric runs, so matching ignores punctuation and
    whitespace.

    Texts are never truncated. Documents and items that are null or shorter than a seed match
    nothing. Null ids are treated like any other id, duplicate rows are reported once, and ties go
    to the earliest alignment. The result is empty if either input is empty, and extra columns are
    ignored. ``lot_words`` is the batch size in words; it bounds task memory and doesn't affect the
    result.
    """
    texts = select_texts(docs, text_key().alias("text_key"))
    items = items.select("item_id", col("text").cast("string")).where(
        "text IS NOT NULL"
    )
    items = checkpoint_df(
        items.distinct().withColumn("item", monotonically_increasing_id())
    )
    item_ngrams = checkpoint_df(
        _extract_ngrams(items.select("item", "text"), rule.seed_words)
    )
    doc_ngrams = _extract_ngrams(
        texts, rule.seed_words, _build_bloom_filter(item_ngrams)
    )
    passages = checkpoint_df(_find_candidate_passages(doc_ngrams, item_ngrams, rule))

    candidates = passages.join(items.withColumnRenamed("text", "item_text"), "item")
    batches = _batch_passages(
        candidates.withColumn("needed", rule.needed_score(col("item_words"))), lot_words
    )
    candidate_texts = filter_by_doc_ids(texts, passages).union(
        texts.where("doc_id IS NULL")
    )
    matches = _aligned(null_safe_join(candidate_texts, batches, ["doc_id", "text_key"]))
    best_match = expr(
        "min(struct(-score AS loss, start_word, end_word, item_words)) AS best"
    )
    return (
        matches.groupBy("doc_id", "text_key", "item_id")
        .agg(best_match)
        .selectExpr(
            "doc_id",
            "text_key",
            "item_id",
            "-best.loss AS score",
            f"-best.loss / ({MATCH} * best.item_words) AS similarity",
            "best.start_word",
            "best.end_word",
        )
    )


def flag_contamination(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return a ``contaminated`` flag, ``n_items`` matched and the best match per row of ``docs``.

    The best match columns come from ``find_contamination_matches`` and are null for clean
    documents.
    """
    match_cols = ["item_id", "score", "similarity", "start_word", "end_word"]
    best_match = min_by(struct(*match_cols), expr("struct(-score, item_id)")).alias(
        "best"
    )
    matches_by_doc = find_contamination_matches(docs, items, rule).groupBy(
        col("doc_id").alias("found_id"), col("text_key").alias("found_key")
    )
    joined = select_texts(docs, text_key().alias("text_key")).join(
        matches_by_doc.agg(count("*").alias("copies"), best_match),
        expr("doc_id <=> found_id AND text_key = found_key"),
        "left",
    )
    return joined.selectExpr(
        "doc_id",
        "copies IS NOT NULL AS contaminated",
        "coalesce(copies, 0) AS n_items",
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows of ``docs`` that match a benchmark item, preserving all columns."""
    return without(docs, find_contamination_matches(docs, items, rule))


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end offsets in the passage."""
    score, item_end, end = _find_best_cell(item, passage)
    length = _find_best_cell(item[:item_end][::-1], passage[:end][::-1])[2]
    return score, end - length, end


def _find_best_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score, row and column of the first maximum in the scoring matrix.

    Only one row is held in memory at a time.
    """
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for row_index, word in enumerate(item, 1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        # With a linear gap penalty, horizontal gaps reduce to a running maximum.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        if row[col_index := int(row.argmax())] > best[0]:
            best = (int(row[col_index]), row_index, col_index)
    return best


def _extract_ngrams(
    texts: DataFrame, n: int, bloom: np.ndarray | None = None
) -> DataFrame:
    """Return one row per n-gram with ``gram``, ``position`` and the text's n-gram count ``grams``.

    If a Bloom filter is given, only the n-grams that pass it are returned.
    """
    id_schema = texts.drop("text").schema

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            grams, offsets = Words.alphanumeric(chunk["text"]).ngrams(n)
            indices = (
                np.arange(len(grams))
                if bloom is None
                else _probe_bloom_filter(grams, bloom)
            )
            row_indices = np.searchsorted(offsets, indices, "right") - 1
            yield pa.record_batch(
                {
                    **{name: chunk[name].take(row_indices) for name in id_schema.names},
                    "gram": grams[indices].view(np.int64),
                    "position": indices - offsets[row_indices],
                    "grams": np.diff(offsets)[row_indices],
                }
            )

    schema = ", ".join(
        f"{name} bigint" for name in (*id_schema.names, "gram", "position", "grams")
    )
    return texts.mapInArrow(extract_partition, schema)


def _build_bloom_filter(grams: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which each n-gram sets two bits of one 64-bit block."""
    bitmask = (
        "shiftleft(1L, int(gram & 63)) | shiftleft(1L, int(shiftright(gram, 6) & 63))"
    )
    by_block = grams.groupBy(shiftrightunsigned("gram", 70 - _SIEVE_BITS).alias("cell"))
    blocks = by_block.agg(expr(f"bit_or({bitmask}) AS bits")).toArrow()
    bloom = np.zeros(1 << _SIEVE_BITS - 6, np.int64)
    bloom[blocks["cell"].to_numpy()] = blocks["bits"].to_numpy()
    return bloom.view(np.uint64)


def _probe_bloom_filter(grams: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    blocks = bloom[grams >> 70 - _SIEVE_BITS]
    return np.flatnonzero((blocks >> (grams & 63)) & (blocks >> (grams >> 6 & 63)) & 1)


def _find_candidate_passages(
    doc_ngrams: DataFrame, item_ngrams: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Locate each item's candidate passages from its seed hits, padded on both sides for edits.

    The padding covers as many inserted words as a perfect score can offset, so no alignment through
    a seed is truncated. Seeds that imply a similar start position are merged into one passage.
    """
    seeds = item_ngrams.selectExpr(
        "gram", "item", "position item_position", "grams item_grams"
    )
    seed_hits = doc_ngrams.join(broadcast_if_small(seeds), "gram").selectExpr(
        "doc_id",
        "text_key",
        "grams",
        "item",
        "position - item_position AS start",
        f"item_grams + {rule.seed_words - 1} AS item_words",
    )
    start_bucket = expr("floor(start / item_words) AS stretch")
    padding = f"{MATCH // -GAP} * item_words"
    return seed_hits.groupBy(
        "doc_id", "text_key", "grams", "item", "item_words", start_bucket
    ).agg(
        expr(f"greatest(min(start) - {padding}, 0) AS first_word"),
        expr(f"max(start) + item_words + {padding} AS last_word"),
    )


def _batch_passages(passages: DataFrame, lot_words: int) -> DataFrame:
    """Group each text's ``passages`` into batches, each aligned against one copy of the text.

    The items in a batch total about ``lot_words`` words, or the text's length if that is greater.
    This bounds the batch size and keeps the replicated copies of a long text from taking more
    space than its passages.
    """
    window = Window.partitionBy("doc_id", "text_key").orderBy(
        "first_word", "item", "last_word"
    )
    cum_words = F.sum("item_words").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    batched = passages.withColumn(
        "lot", floor(cum_words / greatest("grams", lit(lot_words)))
    )
    passage = struct("item_id", "item_text", "first_word", "last_word", "needed")
    by_batch = batched.groupBy("doc_id", "text_key", "lot")
    return by_batch.agg(collect_list(passage).alias("passages"))


def _aligned(lots: DataFrame) -> DataFrame:
    """Return ``score``, ``start_word`` and ``end_word`` for passages that meet their threshold."""
    id_schema = lots.selectExpr(
        "doc_id", "text_key", "get(passages, 0).item_id AS item_id"
    ).schema
    match_ddl = "item_words bigint, score bigint, start_word bigint, end_word bigint"
    schema = StructType([*id_schema, *StructType.fromDDL(match_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            doc_keys = chunk.select(["doc_id", "text_key"]).to_pylist()
            items = _tokenize_items(chunk["passages"].flatten())
            for key, words, batch in zip(
                doc_keys, _tokenize_texts(chunk["text"]), chunk["passages"]
            ):
                passages = zip(batch.values.to_pylist(), islice(items, len(batch)))
                if matches := [
                    key | match for match in _align_passages(words, passages)
                ]:
                    yield pa.RecordBatch.from_pylist(matches, arrow_schema)

    return lots.select("doc_id", "text_key", "text", "passages").mapInArrow(
        align_partition, schema
    )


def _tokenize_items(passages: pa.StructArray) -> Iterator[np.ndarray]:
    """Yield the word hashes of each passage's item.

    Many passage batches are tokenized together to amortize the tokenizer's per-call overhead.
    """
    for chunk in iter_chunks([pa.record_batch({"text": passages.field("item_text")})]):
        yield from _tokenize_texts(chunk["text"])


def _align_passages(
    words: np.ndarray, passages: Iterator[tuple[dict, np.ndarray]]
) -> Iterator[dict]:
    for passage, item in passages:
        offset = passage["first_word"]
        passage_words = words[offset : passage["last_word"]]
        if _score_upper_bound(item, passage_words) < passage["needed"]:
            continue
        score, start, end = smith_waterman(item, passage_words)
        if score >= passage["needed"]:
            yield {
                "item_id": passage["item_id"],
                "item_words": len(item),
                "score": score,
                "start_word": offset + start,
                "end_word": offset + end,
            }


def _score_upper_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """Return the best score if every passage word found in the item matched, ignoring order."""
    prefix_sums = np.cumsum(np.where(np.isin(passage, item), MATCH, max(MISMATCH, GAP)))
    return int(
        (prefix_sums - np.minimum.accumulate(np.minimum(prefix_sums, 0))).max(initial=0)
    )


def _tokenize_texts(texts: pa.Array) -> list[np.ndarray]:
    """Return the word hashes of each text. Duplicate texts are tokenized only once."""
    encoded = texts.dictionary_encode()
    words = Words.alphanumeric(encoded.dictionary)
    hashes_by_text = np.split(words.hashes(), words.bounds[1:-1])
    return [hashes_by_text[index] for index in encoded.indices.to_numpy()]
