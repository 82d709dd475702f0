"""Support vector regression with an RBF kernel, scaling linearly with the number of rows.

The kernel uses the Nystroem approximation with a fixed number of landmark rows (Williams and
Seeger, 2001), and the squared epsilon-insensitive loss is minimized in the primal (Chapelle, 2007).
Every training row contributes to the loss.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import DoubleType, StructField

from neighborframe.models.saving import ScaledModel
from neighborframe.models.sums import Objective, minimize, with_intercept
from neighborframe.operators.batches import append_column_by_group, column_to_matrix
from neighborframe.operators.labeling import TableShape, repartition_across_cores
from neighborframe.operators.scaling import fit_winsorized_scaler
from neighborframe.operators.search.block import distance
from neighborframe.sources.shared import checkpoint_df

_EIGENVALUE_TOLERANCE = 1e-8
_KERNEL_BATCH_ROWS = 256


@dataclass(frozen=True)
class SupportVectorModel(ScaledModel):
    """SVR with an intercept and one weighted RBF term ``exp(-gamma * distance**2)`` per landmark."""

    gamma: float
    landmarks: Sequence[Sequence[float]]
    intercept: float
    weights: Sequence[float]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        num_features: int,
        num_landmarks: int = 256,
        epsilon: float = 0.1,
        penalty: float = 2.0,
    ) -> SupportVectorModel:
        """Fit the model, with zero loss for errors up to ``epsilon``.

        ``penalty`` is the regularization weight on the fitted function's squared norm.
        """
        shape = TableShape(train_df.count(), num_features)
        scaler = fit_winsorized_scaler(train_df, shape)
        gamma = 0.5 / num_features
        scaled_df = checkpoint_df(
            repartition_across_cores(scaler.apply(train_df), shape)
        )
        sampled_rows = scaled_df.orderBy(xxhash64("id"), "id").take(num_landmarks)
        centers = np.array([row.features for row in sampled_rows]).reshape(
            -1, num_features
        )
        eigenvalues, eigenvectors = np.linalg.eigh(_rbf_kernel(centers, centers, gamma))
        above_tolerance = eigenvalues > _EIGENVALUE_TOLERANCE
        whitening = eigenvectors[:, above_tolerance] / np.sqrt(
            eigenvalues[above_tolerance]
        )

        def basis(vectors: np.ndarray) -> np.ndarray:
            return with_intercept(_rbf_kernel(vectors, centers, gamma) @ whitening)

        def loss(fitted: np.ndarray, labels: np.ndarray):
            error = fitted - labels
            excess = error - np.clip(error, -epsilon, epsilon)
            return np.square(excess), 2 * excess, 2.0 * (excess != 0)

        objective = Objective(basis, whitening.shape[1] + 1, loss, penalty)
        solution = minimize(scaled_df, objective, tolerance=1e-3)
        weights = whitening @ solution[1:]
        return cls(
            scaler, gamma, centers.tolist(), float(solution[0]), weights.tolist()
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Scale the features and add a ``prediction`` column."""
        centers = np.array(self.landmarks).reshape(-1, len(self.scaler.offsets))
        gamma = self.gamma
        intercept = self.intercept
        weights = np.array(self.weights)

        def predict_batch(batch: pa.RecordBatch) -> pa.Array:
            # Avoid a matrix product, which could round differently for identical vectors.
            weighted_kernel = (
                _rbf_kernel(column_to_matrix(batch), centers, gamma) * weights
            )
            return pa.array(weighted_kernel.sum(axis=1) + intercept)

        field = StructField("prediction", DoubleType())
        return append_column_by_group(
            self.scaler.apply(df), (), field, lambda _: predict_batch
        )


def _rbf_kernel(vectors: np.ndarray, centers: np.ndarray, gamma: float) -> np.ndarray:
    centers = np.asfortranarray(centers)
    with np.errstate(over="ignore"):
        chunks = np.array_split(vectors, len(vectors) // _KERNEL_BATCH_ROWS + 1)
        return np.vstack(
            [
                np.exp(-gamma * distance(chunk[:, None], centers) ** 2)
                for chunk in chunks
            ]
        )
