"""Linear and logistic regression on min-max scaled features."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, exp

from neighborframe.functions.vectors import dot
from neighborframe.models.saving import ScaledModel
from neighborframe.models.sums import Objective, least_squares, minimize, with_intercept
from neighborframe.operators.scaling import fit_ranges


@dataclass(frozen=True)
class LinearModel(ScaledModel):
    """Ridge regression with an intercept and one weight per scaled feature."""

    intercept: float
    weights: Sequence[float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, num_features: int, penalty: float = 1e-6
    ) -> LinearModel:
        """Minimize the mean squared error plus ``penalty`` times the sum of squared weights."""
        ranges = fit_ranges(train_df, num_features)
        scaled_df = ranges.scaler.apply(train_df)
        solution = least_squares(
            scaled_df, with_intercept, num_features + 1, penalty * ranges.rows
        ).tolist()
        return cls(ranges.scaler, solution[0], solution[1:])

    def predict(self, df: DataFrame) -> DataFrame:
        """Scale the features and add a ``prediction`` column."""
        return self.scaler.apply(df).withColumn(
            "prediction", dot(self.weights, self.intercept)
        )


@dataclass(frozen=True)
class LogisticModel(ScaledModel):
    """Binary logistic regression on scaled features, predicting the probability of label 1."""

    intercept: float
    weights: Sequence[float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, num_features: int, penalty: float = 1e-4
    ) -> LogisticModel:
        """Minimize the mean log loss plus ``penalty`` times the sum of squared weights.

        Labels must be 0 or 1. If only one class is present, it is predicted with probability 1.
        """
        ranges = fit_ranges(train_df, num_features)
        positive_rate = train_df.agg(avg("label")).first()[0] or 0.0
        if positive_rate in (0.0, 1.0):
            return cls(
                ranges.scaler,
                math.inf if positive_rate else -math.inf,
                [0.0] * num_features,
            )
        objective = Objective(
            with_intercept, num_features + 1, _log_loss, penalty * ranges.rows
        )
        solution = minimize(
            ranges.scaler.apply(train_df), objective, tolerance=1e-11
        ).tolist()
        return cls(ranges.scaler, solution[0], solution[1:])

    def predict(self, df: DataFrame) -> DataFrame:
        """Scale the features and add a ``probability`` column."""
        log_odds = dot(self.weights, self.intercept)
        return self.scaler.apply(df).withColumn("probability", 1 / (1 + exp(-log_odds)))


def _log_loss(log_odds: np.ndarray, labels: np.ndarray):
    normalizer = np.logaddexp(0.0, log_odds)
    probability = np.exp(log_odds - normalizer)
    return (
        normalizer - labels * log_odds,
        probability - labels,
        probability * (1 - probability),
    )
