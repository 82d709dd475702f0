"""A convolutional text classifier over hashed word embeddings (after Kim, 2014)."""

from __future__ import annotations

import io
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from neighborframe.llm.adam import Adam
from neighborframe.llm.words import Words, lengths_to_offsets, ranges

WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 8
STEM_BYTES = (5, 7)

_REACH = max(WIDTHS) - 1
_BLOCK_WORDS = 1 << 14
# Minimum document frequency. Rarer keys would only overfit to the texts that contain them.
_FEWEST_TEXTS = 3
# Exponent applied to key scores, so that many weak keys in a long text don't outweigh a strong one.
_CONTRAST = 4
_BATCH_TEXTS = 32
_LEARNING_RATE = 0.01
_EMBEDDING_RATE = 0.05
_EMBEDDING_DECAY = 0.001


def hash_word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of 32-bit hash keys per word (the word and its stems) and the text offsets."""
    words = Words.alphanumeric(texts)
    keys = [
        words.hashes(),
        *(words.hashes(stem_bytes) >> stem_bytes for stem_bytes in STEM_BYTES),
    ]
    return np.stack(keys, axis=1).astype(np.uint32), words.bounds


@dataclass(frozen=True)
class ConvolutionalClassifier:
    """A text CNN with embeddings, multi-width filters, global max pooling and a logistic output.

    A word's vector is the sum of its keys' embeddings. Of the 2**32 possible keys, only those in
    ``keys`` are stored. Out-of-vocabulary keys map to the last row, which is all zeros, so unseen
    words don't collide with known ones.
    """

    keys: pd.Index
    embeddings: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        steps: int = 300,
        seed: int = 0,
    ) -> ConvolutionalClassifier:
        """Train on texts encoded with ``hash_word_features``.

        If either class is missing from ``labels``, training is skipped and all scores are near 0.
        """
        rng = np.random.default_rng(seed)
        keys, key_scores = _compute_key_scores(texts, labels)
        model = cls(pd.Index(keys), *_init_weights(key_scores, rng))
        if not 0 < labels.sum() < len(labels):
            return model
        optimizer = Adam(model.weights, _LEARNING_RATE)
        for batch in rng.integers(0, len(texts), (steps, _BATCH_TEXTS)):
            samples = [texts[index] for index in batch]
            offsets = lengths_to_offsets(np.array([len(text) for text in samples]))
            model._learn(
                *model._rows(np.concatenate(samples), offsets), labels[batch], optimizer
            )
        return model

    @classmethod
    def from_bytes(cls, data: bytes) -> ConvolutionalClassifier:
        arrays = dict(np.load(io.BytesIO(data)))
        return cls(pd.Index(arrays.pop("keys")), arrays.pop("embeddings"), arrays)

    def to_bytes(self) -> bytes:
        """Serialize the model in .npz format."""
        buffer = io.BytesIO()
        np.savez(buffer, keys=self.keys, embeddings=self.embeddings, **self.weights)
        return buffer.getvalue()

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of label 1.

        Long texts are convolved in blocks rather than truncated.
        """
        rows, offsets = self._rows(*hash_word_features(texts))
        pooled = np.zeros((len(WIDTHS) * FILTERS, len(texts)), np.float32)
        for start in range(0, offsets[-1], _BLOCK_WORDS):
            conv_out = self._responses(
                self._vectors(rows[start : start + _BLOCK_WORDS + _REACH])
            )
            first_text = np.searchsorted(offsets, start, "right") - 1
            in_block = slice(
                first_text, np.searchsorted(offsets, start + conv_out.shape[1])
            )
            maxima = np.maximum.reduceat(
                conv_out, np.maximum(offsets[in_block] - start, 0), axis=1
            )
            pooled[:, in_block] = np.maximum(pooled[:, in_block], maxima)
        return self._probabilities(pooled.T)

    def _rows(
        self, keys: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return embedding row indices and text offsets, padded so no filter spans two texts."""
        indices = self.keys.get_indexer(keys.ravel()).reshape(keys.shape)
        padded_offsets = offsets + _REACH * np.arange(len(offsets))
        rows = np.full((padded_offsets[-1] + _REACH, keys.shape[1]), -1)
        rows[ranges(padded_offsets[:-1], np.diff(offsets))] = indices
        return rows, padded_offsets

    def _vectors(self, rows: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(column, axis=0) for column in rows.T)

    def _responses(self, vectors: np.ndarray) -> np.ndarray:
        """Return the convolution output, with shape (filters, positions)."""
        num_positions = len(vectors) - _REACH
        windows = np.hstack(
            [vectors[shift : shift + num_positions] for shift in range(_REACH + 1)]
        )
        return self.weights["filters"] @ windows.T + self.weights["offsets"][:, None]

    def _probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = (
            pooled.astype(np.float64) @ self.weights["output"] + self.weights["prior"]
        )
        return np.exp(-np.logaddexp(0, -logits))

    def _learn(
        self, rows: np.ndarray, offsets: np.ndarray, labels: np.ndarray, adam: Adam
    ) -> None:
        """Take one gradient step on the log loss.

        With max pooling, the gradient flows only through each filter's argmax position.
        """
        vectors = self._vectors(rows)
        conv_out = self._responses(vectors)
        argmax = np.array(
            [conv_out[:, a:b].argmax(1) + a for a, b in zip(offsets, offsets[1:])]
        )
        pooled = np.maximum(conv_out[np.arange(len(conv_out)), argmax], 0)
        grad_logits = ((self._probabilities(pooled) - labels) / len(labels)).astype(
            np.float32
        )
        grad_conv = grad_logits[:, None] * self.weights["output"] * (pooled > 0)
        window_indices = argmax[:, :, None] + np.arange(_REACH + 1)
        windows = vectors[window_indices].reshape(*argmax.shape, -1)
        grad_vectors = (grad_conv[:, :, None] * self.weights["filters"]).reshape(
            -1, DIMENSIONS
        )
        # Weight decay shrinks the embeddings of words that only co-occur with predictive words
        # and so are never selected by max pooling.
        self.embeddings[:] *= 1 - _EMBEDDING_DECAY
        for row_indices in rows[window_indices.ravel()].T:
            np.subtract.at(self.embeddings, row_indices, _EMBEDDING_RATE * grad_vectors)
        self.embeddings[-1] = 0
        adam.step(
            {
                "filters": np.einsum("tf,tfw->fw", grad_conv, windows)
                * _build_filter_mask(),
                "offsets": grad_conv.sum(0),
                "output": grad_logits @ pooled,
                "prior": grad_logits.sum(keepdims=True),
            }
        )


def _build_filter_mask() -> np.ndarray:
    """Return a mask that limits each filter's weights to the first ``width`` words of a window."""
    return (
        np.arange((_REACH + 1) * DIMENSIONS)
        < np.repeat(WIDTHS, FILTERS)[:, None] * DIMENSIONS
    )


def _compute_key_scores(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys that meet the minimum document frequency, and their scores from 0 to 1.

    A score measures how strongly a key predicts label 1. It is based on how far the positive rate
    of the texts containing the key, smoothed with two negative pseudo-counts, exceeds the base
    rate.
    """
    key_sets = [np.unique(text) for text in texts]
    empty = np.empty(0, np.uint32)
    keys, doc_freqs = np.unique(np.concatenate([empty, *key_sets]), return_counts=True)
    pos_keys = np.concatenate(
        [empty, *(text for text, label in zip(key_sets, labels) if label)]
    )
    pos_counts = np.bincount(np.searchsorted(keys, pos_keys), minlength=len(keys))
    base_rate = (len(pos_keys) + 1) / (doc_freqs.sum() + 2)
    excess_rate = np.maximum(pos_counts / (doc_freqs + 2) - base_rate, 0) / (
        1 - base_rate
    )
    is_frequent = doc_freqs >= _FEWEST_TEXTS
    return keys[is_frequent], excess_rate[is_frequent] ** _CONTRAST


def _init_weights(
    key_scores: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Initialize the weights randomly, with the key scores as the first embedding dimension.

    Every filter starts with a large weight on that dimension. With a purely random initialization,
    max pooling would seldom select a rare predictive word in a long text.
    """
    mask = _build_filter_mask()
    embeddings = np.zeros((len(key_scores) + 1, DIMENSIONS), np.float32)
    embeddings[:-1] = rng.normal(0, 0.01, (len(key_scores), DIMENSIONS))
    embeddings[:-1, 0] = key_scores
    filters = rng.normal(0, 0.1, mask.shape) * mask
    filters[:, 0] += 1
    weights = {
        "filters": filters,
        "offsets": np.zeros(len(filters)),
        "output": np.full(len(filters), 0.3),
        "prior": np.array([-5.0]),
    }
    return embeddings, {
        name: value.astype(np.float32) for name, value in weights.items()
    }
