"""A nearest-neighbor model whose training set is reduced to k-means centroids (prototypes)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from neighborframe.functions.vectors import aggregate_per_feature
from neighborframe.models.neighbor import NeighborModel
from neighborframe.operators.batches import column_to_matrix
from neighborframe.operators.labeling import repartition_deterministically
from neighborframe.operators.scaling import FeatureRanges, fit_ranges
from neighborframe.operators.search.block import SearchBlock
from neighborframe.operators.small import create_local_df
from neighborframe.sources.shared import checkpoint_df

_PROTOTYPE_SCHEMA = (
    "id bigint, features array<double>, label double, members bigint, cost double"
)
_INITIAL_ITERATIONS = 10


def fit_prototypes(
    train_df: DataFrame,
    num_features: int,
    count: int = 64,
    tolerance: float = 0.005,
    seed: int = 0,
) -> NeighborModel:
    """Fit a 1-NN model on cluster centers, each labeled with its cluster's mean label.

    Each prototype also stores its cluster size (``members``) and sum of squared distances
    (``cost``). Iteration stops once the relative cost reduction would be at most ``tolerance``.
    """
    ranges = fit_ranges(train_df, num_features)
    repartitioned_df = repartition_deterministically(train_df, ranges.shape)
    scaled_df = checkpoint_df(
        ranges.scaler.apply(repartitioned_df.select("features", "label"))
    )
    centers = np.zeros((1, num_features))
    if any(ranges.scaler.divisors):
        estimator = KMeans(k=count, maxIter=_INITIAL_ITERATIONS, seed=seed)
        kmeans_model = estimator.fit(
            scaled_df.select(array_to_vector("features").alias("features"))
        )
        centers = np.array(kmeans_model.clusterCenters())
    while not _has_converged(
        clusters := _summarize_clusters(scaled_df, centers), centers, tolerance
    ):
        centers = np.array([cluster.mean for cluster in clusters])
    prototypes = [
        (c.id, centers[c.id].tolist(), c.label, c.members, c.cost) for c in clusters
    ]
    return NeighborModel(
        features=list(range(num_features)),
        ranges=FeatureRanges(len(prototypes), ranges.low, ranges.high),
        k=1,
        train=create_local_df(train_df.sparkSession, prototypes, _PROTOTYPE_SCHEMA),
    )


def _summarize_clusters(scaled_df: DataFrame, centers: np.ndarray) -> list[Row]:
    """Assign rows to their nearest center and return statistics for each non-empty cluster."""

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = SearchBlock(centers, copies=1)
        for batch in batches:
            pairs = block.nearest(column_to_matrix(batch), 1)
            cluster_ids = pairs.row.astype(np.int64)
            yield batch.append_column("id", cluster_ids).append_column(
                "distance", pairs.distance
            )

    schema = "features array<double>, label double, id bigint, distance double"
    clusters_df = (
        scaled_df.mapInArrow(assign_clusters, schema)
        .groupBy("id")
        .agg(
            expr("avg(label) AS label"),
            expr("count(*) AS members"),
            expr("sum(distance * distance) AS cost"),
            aggregate_per_feature("avg", centers.shape[1]).alias("mean"),
        )
    )
    return sorted(clusters_df.collect())


def _has_converged(clusters: list[Row], centers: np.ndarray, tolerance: float) -> bool:
    squared_shifts = [
        np.square(np.array(cluster.mean) - centers[cluster.id]).sum()
        for cluster in clusters
    ]
    cost_reduction = sum(
        cluster.members * shift for cluster, shift in zip(clusters, squared_shifts)
    )
    within_epsilon = max(squared_shifts, default=0.0) < np.finfo(float).eps
    return within_epsilon or not cost_reduction > tolerance * sum(
        cluster.cost for cluster in clusters
    )
