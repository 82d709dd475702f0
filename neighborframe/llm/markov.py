"""Classify strings as random or ordinary identifiers with two character-level Markov chains."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from neighborframe.llm.documents import select_texts
from neighborframe.operators.small import hash_sample

SAMPLE_DOCUMENTS = 1_000

_ALPHABET = string.ascii_letters + string.digits + "+/_-"
# Symbol 0 represents characters outside the alphabet and the padding at the start of a string.
_BYTE_TO_SYMBOL = bytes(_ALPHABET.find(chr(byte)) + 1 for byte in range(256))
_NUM_SYMBOLS = len(_ALPHABET) + 1
_COUNTS_SHAPE = (2, _NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS)
# Number of observations a context needs to outweigh the next lower-order estimate.
_BACKOFF_WEIGHT = 32


@dataclass(frozen=True)
class RandomnessModel:
    """Per-trigram log ratios of P(third | first two) in random versus ordinary strings."""

    log_ratios: np.ndarray

    @classmethod
    def fit(cls, samples: DataFrame) -> RandomnessModel:
        """Count transitions over all ``samples`` (``token``, ``is_random``), ignoring nulls.

        A class with no samples gets uniform probabilities, so empty input gives log ratios of 0.
        """

        def count_trigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((2, _NUM_SYMBOLS**3), np.int64)
            for batch in batches:
                trigrams, token_indices = _extract_trigrams(batch["token"].to_pylist())
                np.add.at(
                    totals, (batch["kind"].to_numpy()[token_indices], trigrams), 1
                )
            yield pa.record_batch(
                {"cell": np.flatnonzero(totals), "count": totals[totals > 0]}
            )

        labeled = samples.selectExpr("token", "int(is_random) AS kind").dropna()
        trigram_counts = (
            labeled.mapInArrow(count_trigrams, "cell bigint, count bigint")
            .groupBy("cell")
            .sum("count")
        )
        flat_indices, counts = (
            column.to_numpy() for column in trigram_counts.toArrow().columns
        )
        ordinary, random = np.bincount(
            flat_indices, counts, np.prod(_COUNTS_SHAPE)
        ).reshape(_COUNTS_SHAPE)
        return cls(
            np.log(
                _smoothed_transition_probs(random)
                / _smoothed_transition_probs(ordinary)
            )
            .astype(np.float32)
            .ravel()
        )

    def log_likelihood_ratios(self, tokens: Sequence[str]) -> np.ndarray:
        """Return each token's log-likelihood ratio in nats; positive favors the random chain."""
        trigrams, token_indices = _extract_trigrams(tokens)
        return np.bincount(token_indices, self.log_ratios[trigrams], len(tokens))


def generate_training_samples(
    docs: DataFrame, num_docs: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate synthetic labeled samples from a hash-based sample of ``num_docs`` documents.

    Use this when no labeled data is available. Each pair of adjacent words yields two ordinary
    samples: the first word, and the pair formatted in a common identifier style. The pair's digest,
    in a common key encoding, yields one random sample.
    """
    sampled_ids = hash_sample(
        select_texts(docs).select("doc_id").dropna(), "doc_id", num_docs
    )
    words_expr = r"regexp_extract_all(text, '\\b[A-Za-z]+\\b', 0)"
    texts = select_texts(docs).join(broadcast(sampled_ids), "doc_id", "left_semi")
    pairs = texts.selectExpr(f"{words_expr} AS words").selectExpr(
        "inline(arrays_zip(words, slice(words, 2, size(words)))) AS (first, second)"
    )
    pairs = pairs.filter("second IS NOT NULL").withColumns(
        {
            "digest": expr("sha2(first || second, 256)"),
            "draw": expr("crc32(first || second)"),
        }
    )
    identifier_expr = """elt(int(1 + draw % 8),
        lower(first) || initcap(second), initcap(first) || initcap(second),
        lower(first || '_' || second), upper(first || '_' || second), lower(first || '-' || second),
        first || '/' || second, first || draw % 1000,
        first || '_' || draw % 3000 || '-' || second)"""
    key_expr = """elt(int(1 + draw % 5),
        left(digest, 32), upper(left(digest, 32)), left(base64(unhex(digest)), 40),
        translate(left(base64(unhex(digest)), 40), '+/', '-_'), conv(left(digest, 16), 16, 36))"""
    samples_expr = f"stack(3, first, false, {identifier_expr}, false, {key_expr}, true) AS (token, is_random)"
    return pairs.selectExpr(samples_expr)


def _extract_trigrams(tokens: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the integer-encoded trigram ending at each character, and the index of its token."""
    text = "".join(f"  {token}" for token in tokens).encode("ascii", "replace")
    symbols = np.frombuffer(text.translate(_BYTE_TO_SYMBOL), np.uint8).astype(np.int64)
    token_indices = np.repeat(np.arange(len(tokens)), [len(token) for token in tokens])
    starts = np.arange(len(token_indices)) + 2 * token_indices
    return (
        symbols[starts] * _NUM_SYMBOLS + symbols[starts + 1]
    ) * _NUM_SYMBOLS + symbols[starts + 2], token_indices


def _smoothed_transition_probs(counts: np.ndarray) -> np.ndarray:
    """Return probabilities over the last axis, smoothing each order toward the next lower one."""
    lower_order_probs = (
        _smoothed_transition_probs(counts.sum(0))
        if counts.ndim > 1
        else 1 / _NUM_SYMBOLS
    )
    return (counts + _BACKOFF_WEIGHT * lower_order_probs) / (
        counts.sum(-1, keepdims=True) + _BACKOFF_WEIGHT
    )
