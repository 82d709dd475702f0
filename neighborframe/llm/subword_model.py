"""Executor-side training and scoring of the subword language model on chunks of texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from neighborframe.llm.adam import Adam
from neighborframe.llm.attention import (
    WINDOW,
    ForwardPass,
    Weights,
    init_weights,
    build_token_table,
)
from neighborframe.llm.subwords import Encoder, Vocabulary
from neighborframe.llm.words import Words, lengths_to_offsets, ranges

CLASSES = 64

_STEP_TOKENS = 2000
_SMOOTHING = 0.01


def encode_words(words: pa.Array, encoder: Encoder) -> tuple[np.ndarray, np.ndarray]:
    """Encode each word with a leading space; return the subword ids and per-word offsets."""
    word_list = pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string()))
    ids = encoder.encode(f" {pc.binary_join(word_list, ' ')[0]}" if len(words) else "")
    byte_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    return ids, np.searchsorted(
        lengths_to_offsets(encoder.token_bytes[ids]), byte_offsets
    )


@dataclass(frozen=True)
class Lexicon:
    """Common words keyed by ``hashes``, with their ``counts`` and precomputed subword ids."""

    vocabulary: Vocabulary
    hashes: np.ndarray
    counts: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, word_counts: pa.Table, vocabulary: Vocabulary) -> Lexicon:
        # Sort by frequency so that most lookups hit a few cached pages.
        word_counts = word_counts.sort_by([("count", "descending")])
        words = word_counts["word"].combine_chunks()
        hashes = Words.between_spaces(words).hashes()
        counts = word_counts["count"].to_numpy()
        return cls(
            vocabulary, hashes, counts, *encode_words(words, Encoder(vocabulary))
        )


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts.

    Each text in ``tokens`` is terminated by the end-of-text id. ``entries`` holds each word's
    lexicon index, or -1 if the word is not in the lexicon.
    """

    words: Words
    entries: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray


class LexiconTokenizer:
    """Tokenize texts by lexicon lookup, running the encoder only on out-of-lexicon words."""

    def __init__(self, lexicon: Lexicon) -> None:
        self.lexicon = lexicon
        self.encoder = Encoder(lexicon.vocabulary)
        self.index = pd.Index(lexicon.hashes)

    def __call__(self, texts: pa.Array) -> TokenizedTexts:
        words = Words.between_spaces(texts)
        lexicon = self.lexicon
        entries = self.index.get_indexer(words.hashes())
        rare = np.flatnonzero(entries < 0)
        rare_ids, rare_bounds = encode_words(words.strings(rare), self.encoder)
        starts = lexicon.bounds[entries]
        lengths = lexicon.bounds[entries + 1] - starts
        starts[rare], lengths[rare] = len(lexicon.ids) + rare_bounds[:-1], np.diff(
            rare_bounds
        )
        subwords = np.concatenate([lexicon.ids, rare_ids])[ranges(starts, lengths)]
        text_offsets = lengths_to_offsets(lengths)[words.bounds]
        tokens = np.insert(subwords, text_offsets[1:], lexicon.vocabulary.size)
        return TokenizedTexts(
            words, entries, tokens, text_offsets + np.arange(len(text_offsets))
        )


@dataclass(frozen=True)
class SubwordModel:
    """Class-based language model: P(token | context) = P(class | context) * P(token | class).

    The probabilities sum to 1. The attention network provides the first factor and corpus counts
    the second. Tokens are binned into classes by frequency (Mikolov et al., 2011), which avoids a
    softmax over the full vocabulary. The last id is the end-of-text token, and also serves as the
    context for each text's first token. Each token seen in training has its own input embedding;
    unseen tokens share one.
    """

    input_of: np.ndarray
    class_of: np.ndarray
    log_in_class: np.ndarray
    weights: Weights

    @classmethod
    def from_counts(cls, counts: np.ndarray, seed: int) -> SubwordModel:
        """Initialize an untrained model that approximates the unigram model of ``counts``."""
        probs = (counts + _SMOOTHING) / (counts + _SMOOTHING).sum()
        order = np.argsort(-probs, kind="stable")
        rank = np.argsort(order)
        bins = ((np.cumsum(probs[order]) - probs[order]) * CLASSES).astype(np.int64)
        class_of = np.unique(np.minimum(bins, CLASSES - 1), return_inverse=True)[1][
            rank
        ]
        class_probs = np.bincount(class_of, probs)
        num_seen = np.count_nonzero(counts)
        weights = init_weights(num_seen + 1, class_probs, seed)
        input_ids = np.minimum(rank, num_seen)
        return cls(input_ids, class_of, np.log(probs / class_probs[class_of]), weights)

    def learn(self, texts: TokenizedTexts, optimizer: Adam) -> None:
        """Train the optimizer's weights for one epoch over ``texts``.

        Embedding updates are sparse: each step updates only the embeddings it reads, so its cost
        doesn't grow with the table size. The embeddings come first in ``optimizer.values``.
        """
        embeddings = optimizer.weights["embeddings"]
        row_offsets = np.arange(0, embeddings.size, embeddings.shape[1])[:, None]
        dense_indices = np.arange(embeddings.size, len(optimizer.values))
        local_ids = np.empty(embeddings.shape[1], np.int64)
        for inputs, positions, classes in self._steps(texts):
            is_active = np.zeros(len(local_ids), bool)
            is_active[inputs] = True
            active_ids = np.flatnonzero(is_active)
            local_ids[active_ids] = np.arange(len(active_ids))
            inputs = local_ids.take(inputs)
            weights = optimizer.weights | {
                "embeddings": embeddings.take(active_ids, axis=1)
            }
            indices = np.concatenate(
                [row_offsets + active_ids, dense_indices], axis=None
            )
            optimizer.step_at(
                indices, ForwardPass(weights, inputs, positions).gradients(classes)
            )

    def score(self, texts: TokenizedTexts) -> np.ndarray:
        """Return the log10 probability of each text."""
        token_table = build_token_table(self.weights)
        log_probs = [
            ForwardPass(self.weights, inputs, positions, token_table).log_probabilities(
                classes
            )
            for inputs, positions, classes in self._steps(texts)
        ]
        log_probs = np.concatenate(log_probs) + self.log_in_class.take(texts.tokens)
        return np.add.reduceat(log_probs, texts.bounds[:-1]) / np.log(10)

    def _steps(
        self, texts: TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield mini-batches of input ids, token positions within each text, and target classes."""
        tokens = np.concatenate([np.full(WINDOW, len(self.class_of) - 1), texts.tokens])
        inputs = self.input_of.take(tokens[:-1])
        classes = self.class_of.take(tokens[WINDOW:])
        lengths = np.diff(texts.bounds)
        positions = ranges(np.zeros_like(lengths), lengths)
        for start in range(0, len(positions), _STEP_TOKENS):
            end = start + _STEP_TOKENS
            yield inputs[start : end + WINDOW - 1], positions[start:end], classes[
                start:end
            ]
