"""Random forest regression backed by MLlib."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame

from neighborframe.operators.labeling import (
    repartition_deterministically,
    compute_shape,
)
from neighborframe.sources.folders import Folder


@dataclass(frozen=True)
class ForestModel:
    """A random forest regressor. Scoring needs neither feature scaling nor the training data."""

    forest: RandomForestRegressionModel

    @classmethod
    def fit(
        cls, train_df: DataFrame, trees: int = 32, depth: int = 9, seed: int = 0
    ) -> ForestModel:
        """Train all trees together, with one pass per level. ``train_df`` must not be empty."""
        estimator = RandomForestRegressor(
            featuresCol="_vector",
            numTrees=trees,
            maxDepth=depth,
            minInstancesPerNode=8,
            featureSubsetStrategy="0.5",
            seed=seed,
        )
        return cls(
            estimator.fit(
                _with_ml_vector(
                    repartition_deterministically(train_df, compute_shape(train_df))
                )
            )
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        return self.forest.transform(_with_ml_vector(df)).drop("_vector")

    def save(self, folder: Folder) -> None:
        """Save the model as a new version in ``folder``."""
        with folder.new_version() as version:
            self.forest.save(version.path)

    @classmethod
    def load(cls, folder: Folder) -> ForestModel:
        """Load the latest model version from ``folder``."""
        return cls(RandomForestRegressionModel.load(folder.latest().path))


def _with_ml_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("_vector", array_to_vector("features"))
