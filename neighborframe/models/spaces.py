"""Learned feature transforms for distance computation: feature weighting and PCA."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from neighborframe.functions.vectors import dot, sql_array, sql_double
from neighborframe.models.saving import ScaledModel
from neighborframe.models.sums import least_squares, second_moments, with_intercept
from neighborframe.operators.scaling import fit_ranges, fit_winsorized_scaler

# Clip standardized values to this magnitude so that a few outliers cannot distort the fit.
_MAX_DEVIATION = 4.0


@dataclass(frozen=True)
class FeatureWeights(ScaledModel):
    """Weights for the squared differences of min-max scaled features, normalized to mean 1."""

    weights: Sequence[float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, num_features: int, penalty: float = 10.0
    ) -> FeatureWeights:
        """Weight each feature by the label's mean squared partial derivative with respect to it.

        These are gradient weights (Kpotufe and Boularias, 2012). The gradients come from a
        quadratic regression on the labels, so no neighbor search is needed.
        """
        ranges = fit_ranges(train_df, num_features)
        min_max_scaler = ranges.scaler
        standard_scaler = fit_winsorized_scaler(train_df, ranges.shape)
        squared_gradients = _sum_squared_gradients(
            standard_scaler.apply(train_df), num_features, penalty
        )
        scale_ratios = [
            a / b if b else 0.0
            for a, b in zip(min_max_scaler.divisors, standard_scaler.divisors)
        ]
        weights = squared_gradients * np.square(scale_ratios)
        weights = (
            weights / weights.mean()
            if 0 < weights.mean() < math.inf
            else np.ones(num_features)
        )
        return cls(min_max_scaler, weights.tolist())

    def transform(self, df: DataFrame) -> DataFrame:
        """Scale and weight ``features`` so that Euclidean distance equals the weighted distance."""
        terms = (
            f"features[{i}] * {sql_double(math.sqrt(w))}"
            for i, w in enumerate(self.weights)
        )
        return self.scaler.apply(df).withColumn("features", expr(sql_array(terms)))


@dataclass(frozen=True)
class PrincipalComponents(ScaledModel):
    """PCA on min-max scaled features. Components are unit vectors."""

    components: Sequence[Sequence[float]]
    explained_share: float | None

    @classmethod
    def fit(
        cls, train_df: DataFrame, num_features: int, num_components: int
    ) -> PrincipalComponents:
        """Fit the leading components. ``explained_share`` is None if the total variance is zero."""
        ranges = fit_ranges(train_df, num_features)
        gram_matrix = second_moments(
            ranges.scaler.apply(train_df), with_intercept, num_features + 1
        )
        moments = gram_matrix / max(ranges.rows, 1)
        means = moments[0, 1:]
        variances, eigenvectors = np.linalg.eigh(
            moments[1:, 1:] - np.outer(means, means)
        )
        explained_ratio = (
            float(variances[-num_components:].sum() / variances.sum())
            if variances.sum() > 0
            else None
        )
        return cls(
            ranges.scaler,
            eigenvectors.T[::-1][:num_components].tolist(),
            explained_ratio,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with their scaled projection onto the principal components."""
        projection = array(*(dot(component) for component in self.components))
        return self.scaler.apply(df).withColumn("features", projection)


def _sum_squared_gradients(
    standardized_df: DataFrame, num_features: int, penalty: float
) -> np.ndarray:
    """Sum each feature's squared partial derivative of a quadratic ridge fit over all rows."""
    row_idx, col_idx = np.triu_indices(num_features)

    def linear_basis(vectors: np.ndarray) -> np.ndarray:
        return with_intercept(np.clip(vectors, -_MAX_DEVIATION, _MAX_DEVIATION))

    def quadratic_basis(vectors: np.ndarray) -> np.ndarray:
        terms = linear_basis(vectors)
        return np.column_stack([terms, terms[:, row_idx + 1] * terms[:, col_idx + 1]])

    coefs = least_squares(
        standardized_df, quadratic_basis, 1 + num_features + len(row_idx), penalty
    )
    quadratic_coefs = np.zeros((num_features, num_features))
    quadratic_coefs[row_idx, col_idx] = coefs[num_features + 1 :]
    # The gradient is linear in the features, so its sums of squares follow from their second moments.
    gradient_coefs = np.column_stack(
        [coefs[1 : num_features + 1], quadratic_coefs + quadratic_coefs.T]
    )
    moments = second_moments(standardized_df, linear_basis, num_features + 1)
    return np.maximum(
        np.einsum("ia,ab,ib->i", gradient_coefs, moments, gradient_coefs), 0.0
    )
