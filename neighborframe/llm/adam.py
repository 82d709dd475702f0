"""Adam optimizer for the small networks trained in this package."""

from __future__ import annotations

import math

import numpy as np

_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.99


class Adam:
    """Adam (Kingma and Ba, 2015). Weights become views of ``values`` and are updated in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float) -> None:
        self.weights = weights
        self.rate = rate
        self.steps = 0
        self.values = np.concatenate(list(weights.values()), axis=None)
        self.mean, self.square = np.zeros_like(self.values), np.zeros_like(self.values)
        weights.update(unflatten_weights(weights, self.values))

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self._update(gradients, self.values, self.mean, self.square)

    def step_at(self, indices: np.ndarray, gradients: dict[str, np.ndarray]) -> None:
        """Apply a sparse update to the given ``indices`` of ``values``, leaving the rest as is."""
        state_arrays = self.values, self.mean, self.square
        subsets = [array.take(indices) for array in state_arrays]
        self._update(gradients, *subsets)
        for array, subset in zip(state_arrays, subsets):
            array[indices] = subset

    def _update(
        self,
        gradients: dict,
        values: np.ndarray,
        first_moment: np.ndarray,
        second_moment: np.ndarray,
    ) -> None:
        self.steps += 1
        buffer = np.concatenate([gradients[name] for name in self.weights], axis=None)
        first_moment *= _MOMENTUM
        first_moment += buffer
        second_moment *= _SCALE_MOMENTUM
        second_moment += np.square(buffer, out=buffer)
        np.sqrt(second_moment, out=buffer)
        buffer += 1e-7
        np.divide(first_moment, buffer, out=buffer)
        buffer *= (
            self.rate * math.sqrt(self._terms(_SCALE_MOMENTUM)) / self._terms(_MOMENTUM)
        )
        values -= buffer

    def _terms(self, momentum: float) -> float:
        """Return the divisor that turns an exponentially decayed sum into a bias-corrected mean."""
        return (1 - momentum**self.steps) / (1 - momentum)


def unflatten_weights(
    weights: dict[str, np.ndarray], values: np.ndarray
) -> dict[str, np.ndarray]:
    """Split a flat array into views with the names and shapes of ``weights``."""
    parts = np.split(values, np.cumsum([value.size for value in weights.values()])[:-1])
    return {
        name: part.reshape(value.shape)
        for (name, value), part in zip(weights.items(), parts)
    }
