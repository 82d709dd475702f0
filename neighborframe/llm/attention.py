"""A small causal self-attention network in numpy, with forward and backward passes.

Each token attends to a sliding window of the last ``WINDOW`` tokens, including itself. The windows
are overlapping views of one array, so a batch takes only a few array operations and no token is
scored twice. Tokens lie along the last axis of each array, where numpy's loops are fastest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WINDOW = 16
EMBEDDING_DIM = 16
HEAD_DIM = 8

Weights = dict[str, np.ndarray]

# Distance from each window position to the query token.
_LAGS = np.arange(WINDOW - 1, -1, -1, dtype=np.int32)[:, None]
# Tokens per softmax batch, sized so that the logits stay in the CPU cache.
_SOFTMAX_BATCH_TOKENS = 672
_COLUMNS = np.arange(_SOFTMAX_BATCH_TOKENS)


def init_weights(vocab_size: int, class_priors: np.ndarray, seed: int) -> Weights:
    """Initialize a network for ``vocab_size`` token ids that roughly predicts the class priors."""
    rng = np.random.default_rng(seed)
    weights = {
        "embeddings": rng.normal(0, 0.5, (EMBEDDING_DIM, vocab_size)),
        "heads": rng.normal(0, 0.2, (3 * HEAD_DIM, EMBEDDING_DIM)),
        "lag_bias": -0.3 * _LAGS,
        "mix": rng.normal(0, 0.2, (EMBEDDING_DIM, HEAD_DIM)),
        "output": rng.normal(0, 0.01, (len(class_priors), EMBEDDING_DIM)),
        "class_bias": np.log(class_priors),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def build_token_table(weights: Weights) -> np.ndarray:
    """Precompute the context-independent embedding, query, key and value, one column per token."""
    embeddings = weights["embeddings"]
    return np.concatenate([embeddings, np.tanh(weights["heads"] @ embeddings)])


class ForwardPass:
    """Forward pass over a token sequence: embedding, masked attention, residual sum and softmax.

    ``inputs`` holds ``WINDOW - 1`` context tokens followed by the query tokens. ``positions`` gives
    each query token's zero-based position within its own text. Tokens from other texts are masked,
    so texts can be packed into one sequence. Activations pass through tanh, which keeps exponents
    small. Passes with the same weights can share a ``token_table`` from ``build_token_table``.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        positions: np.ndarray,
        token_table: np.ndarray | None = None,
    ) -> None:
        self.weights, self.inputs = weights, inputs
        token_features = _columns(
            build_token_table(weights) if token_table is None else token_table, inputs
        )
        self.vectors = token_features[:EMBEDDING_DIM]
        self.heads = token_features[EMBEDDING_DIM:]
        queries, keys, values = self.heads.reshape(3, HEAD_DIM, -1)
        self.queries = _drop_context(queries)
        self.keys = _sliding_windows(keys)
        self.values = _sliding_windows(values)

        attention = np.einsum("dt,wdt->wt", self.queries, self.keys)
        attention += weights["lag_bias"]
        np.exp(attention, out=attention)
        for start in {0, *(positions == 0).nonzero()[0].tolist()}:
            if positions[start] < WINDOW:
                attention[:, start : start + WINDOW] *= (
                    _LAGS <= positions[start : start + WINDOW]
                )
        attention *= 1 / attention.sum(axis=0)
        self.attention = attention

        self.context = _weighted_window_sum(attention, self.values)
        self.state = weights["mix"] @ self.context
        self.state += _drop_context(self.vectors)
        np.tanh(self.state, out=self.state)
        self.class_odds = np.exp(weights["class_bias"])

    def log_probabilities(self, targets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of the target (next-token) class at each position."""
        scores = [
            exp_logits.take(indices) / normalizers
            for _, exp_logits, indices, normalizers in self._softmax(targets)
        ]
        return np.log(np.concatenate(scores) * self.class_odds.take(targets))

    def _softmax(
        self, targets: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each batch's slice, exponentiated logits, target indices and softmax normalizers.

        The logits exclude the class bias, and the target indices refer to the flattened logits.
        The logits buffer is reused, so the next batch overwrites it.
        """
        output = self.weights["output"]
        buffer = np.empty(len(output) * _SOFTMAX_BATCH_TOKENS, self.state.dtype)
        for start in range(0, len(targets), _SOFTMAX_BATCH_TOKENS):
            batch = slice(start, start + _SOFTMAX_BATCH_TOKENS)
            exp_logits = buffer[: len(output) * len(targets[batch])].reshape(
                len(output), -1
            )
            np.exp(
                np.matmul(output, self.state[:, batch], out=exp_logits), out=exp_logits
            )
            target_indices = (
                targets[batch] * exp_logits.shape[1] + _COLUMNS[: exp_logits.shape[1]]
            )
            yield batch, exp_logits, target_indices, self.class_odds @ exp_logits

    def gradients(self, targets: np.ndarray) -> Weights:
        """Compute the gradient of the mean log loss with respect to the weights."""
        weights = self.weights
        class_odds = self.class_odds[:, None]
        # The gradient of the logits is ``errors`` scaled per class and per token. The scale factors
        # are applied to the smaller operand of each product.
        scaled_output_t = np.ascontiguousarray((weights["output"] * class_odds).T)
        grad_residual = np.empty_like(self.state)
        token_scales = np.empty_like(self.state[0])
        grad_output = grad_class_bias = 0
        for batch, errors, target_indices, normalizers in self._softmax(targets):
            np.subtract.at(
                errors.ravel(),
                target_indices,
                normalizers / self.class_odds.take(targets[batch]),
            )
            scale = np.divide(1 / len(targets), normalizers, out=token_scales[batch])
            np.matmul(scaled_output_t, errors, out=grad_residual[:, batch])
            grad_output += errors @ (self.state[:, batch] * scale).T
            grad_class_bias += errors @ scale
        grad_residual *= _tanh_derivative(self.state)
        grad_residual *= token_scales

        grad_context = weights["mix"].T @ grad_residual
        grad_scores = np.einsum("dt,wdt->wt", grad_context, self.values)
        grad_scores -= np.einsum("dt,dt->t", grad_context, self.context)
        grad_scores *= self.attention
        grad_heads = _tanh_derivative(self.heads)
        grad_queries, grad_keys, grad_values = grad_heads.reshape(3, HEAD_DIM, -1)
        grad_queries[:, : WINDOW - 1] = 0
        grad_queries[:, WINDOW - 1 :] *= _weighted_window_sum(grad_scores, self.keys)
        grad_keys *= _scatter_window_sums(grad_scores, self.queries)
        grad_values *= _scatter_window_sums(self.attention, grad_context)
        grad_vectors = weights["heads"].T @ grad_heads
        grad_vectors[:, WINDOW - 1 :] += grad_residual

        grad_embeddings = np.zeros_like(weights["embeddings"])
        for grad_row, token_grads in zip(grad_embeddings, grad_vectors):
            np.add.at(grad_row, self.inputs, token_grads)
        return {
            "embeddings": grad_embeddings,
            "heads": grad_heads @ self.vectors.T,
            "lag_bias": grad_scores.sum(axis=1, keepdims=True),
            "mix": grad_residual @ self.context.T,
            "output": grad_output * class_odds,
            "class_bias": grad_class_bias * self.class_odds,
        }


def _columns(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Gather the columns for ``ids``. Ids are always in range; wrap mode is just the fastest."""
    return table.take(ids, axis=1, mode="wrap")


def _drop_context(rows: np.ndarray) -> np.ndarray:
    """Drop the leading context columns, leaving those of the query tokens."""
    return rows[:, WINDOW - 1 :]


def _tanh_derivative(tanh_output: np.ndarray) -> np.ndarray:
    squares = np.square(tanh_output)
    return np.subtract(1, squares, out=squares)


def _sliding_windows(rows: np.ndarray) -> np.ndarray:
    """Return a strided view whose element ``[w, d, t]`` is ``rows[d, t + w]``."""
    shape = (WINDOW, len(rows), rows.shape[1] - WINDOW + 1)
    return np.ndarray(shape, rows.dtype, rows, strides=(rows.itemsize, *rows.strides))


def _weighted_window_sum(window_weights: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return each window's weighted sum. Fortran order makes einsum loop along the token axis."""
    return np.einsum("wt,wdt->td", window_weights, windows, order="F").T


def _scatter_window_sums(window_weights: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Scatter-add ``window_weights[w, t] * vectors[d, t]`` to the attended token ``[d, t + w]``."""
    padded = np.zeros(
        (WINDOW + len(vectors), vectors.shape[1] + 2 * WINDOW - 2), vectors.dtype
    )
    np.concatenate(
        [window_weights[::-1], vectors], out=padded[:, WINDOW - 1 : 1 - WINDOW]
    )
    lookahead_windows = _sliding_windows(padded)
    return _weighted_window_sum(
        lookahead_windows[:, :WINDOW].diagonal().T, lookahead_windows[:, WINDOW:]
    )
