"""Distributed aggregations and solvers for fitting the parametric models."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neighborframe.operators.batches import column_to_matrix, column_to_numpy

Basis = Callable[[np.ndarray], np.ndarray]
# Maps fitted values and labels to each row's loss and its first and second derivatives.
Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

_MAX_PASSES = 100


def sum_over_batches(
    df: DataFrame, statistic: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum ``statistic(features, labels)``, an array of ``size`` elements, over all batches."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += statistic(
                column_to_matrix(batch), column_to_numpy(batch, "label")
            ).ravel()
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"slot": nonzero_indices, "value": total[nonzero_indices]}
        )

    partial_sums_df = df.select("features", "label").mapInArrow(
        sum_partition, "slot bigint, value double"
    )
    sums = partial_sums_df.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["slot"].to_numpy()] = sums["value"].to_numpy()
    return total


def with_intercept(vectors: np.ndarray) -> np.ndarray:
    """Prepend a column of ones to build the design matrix of a linear model."""
    return np.column_stack([np.ones(len(vectors)), vectors])


def second_moments(df: DataFrame, basis: Basis, num_terms: int) -> np.ndarray:
    """Return the Gram matrix (sum of outer products) of the ``num_terms`` basis functions."""

    def compute_gram_matrix(vectors: np.ndarray, _labels: np.ndarray) -> np.ndarray:
        design = basis(vectors)
        return design.T @ design

    return sum_over_batches(df, compute_gram_matrix, num_terms * num_terms).reshape(
        num_terms, num_terms
    )


def squared_loss(fitted: np.ndarray, labels: np.ndarray):
    """Return each row's squared error and its first and second derivatives."""
    return np.square(fitted - labels), 2 * (fitted - labels), np.full(len(labels), 2.0)


class Objective(NamedTuple):
    """An L2-regularized objective function.

    Defined as ``sum(loss(basis(x) @ w, label)) + penalty * sum(w[1:] ** 2)``, where ``w[0]`` is
    the intercept.
    """

    basis: Basis
    size: int
    loss: Loss
    penalty: float


def newton_step(
    df: DataFrame, objective: Objective, weights: np.ndarray
) -> tuple[float, np.ndarray, float]:
    """Compute the objective at ``weights``, the Newton step and its predicted decrease in one pass."""
    basis, num_terms, loss, penalty = objective

    def compute_derivatives(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
        design = basis(vectors)
        losses, first_derivative, second_derivative = loss(design @ weights, labels)
        hessian = (design.T * second_derivative) @ design
        return np.concatenate(
            [[losses.sum()], first_derivative @ design, hessian.ravel()]
        )

    sums = sum_over_batches(
        df, compute_derivatives, 1 + num_terms + num_terms * num_terms
    )
    l2_penalties = np.array([0.0] + [penalty] * (num_terms - 1))
    gradient = sums[1 : num_terms + 1] + 2 * l2_penalties * weights
    hessian = sums[num_terms + 1 :].reshape(num_terms, num_terms) + 2 * np.diag(
        l2_penalties
    )
    step = -np.linalg.lstsq(hessian, gradient)[0]
    return sums[0] + l2_penalties @ np.square(weights), step, -gradient @ step / 2


def least_squares(
    df: DataFrame, basis: Basis, num_terms: int, penalty: float
) -> np.ndarray:
    """Solve for the ridge regression weights in a single pass."""
    return newton_step(
        df, Objective(basis, num_terms, squared_loss, penalty), np.zeros(num_terms)
    )[1]


def minimize(df: DataFrame, objective: Objective, tolerance: float) -> np.ndarray:
    """Minimize ``objective`` with Newton's method and return the weights.

    This takes a few passes over the data, where gradient methods take dozens. Iteration stops
    once the predicted relative decrease is at most ``tolerance``. A step that increases the
    objective is halved and retried.
    """
    best_weights = np.zeros(objective.size)
    best_value = np.inf
    step = np.zeros(objective.size)
    for _ in range(_MAX_PASSES):
        value, next_step, predicted_decrease = newton_step(
            df, objective, best_weights + step
        )
        if value > best_value:
            step = step / 2
            continue
        best_weights = best_weights + step
        best_value = value
        step = next_step
        if predicted_decrease <= tolerance * value + np.finfo(float).eps:
            return best_weights + step
    raise ArithmeticError(f"the fit did not converge in {_MAX_PASSES} passes")
