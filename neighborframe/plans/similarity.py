"""Jobs on the k-nearest-neighbor graph of graded and ungraded wines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from neighborframe.operators.graph import (
    find_distance_outliers,
    local_outlier_factors,
    propagate_labels,
)
from neighborframe.operators.labeling import TableShape
from neighborframe.operators.scaling import fit_ranges
from neighborframe.operators.search import ListIndex, calibrated_lists, neighbor_rows
from neighborframe.sources.records import read_measured
from neighborframe.wine import DEFAULT_K, WIDTH

__all__ = [
    "approx_knn_graph",
    "grade_propagation",
    "local_outlier_factor",
    "neighbor_distance_outliers",
]

DENSITY_NEIGHBORS = 20
PROPAGATION_STEPS = 20
GRAPH_RECALL = 0.95


def approx_knn_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an approximate 10-nearest-neighbor graph of the samples with complete features.

    Returns one row per edge with its exact distance. Accepting a small loss of recall avoids most
    of the search cost.
    """
    samples, shape = _read_scaled_samples(spark, data_dir)
    # Each sample also matches itself, so search for k + 1 neighbors.
    inverted_lists = calibrated_lists(
        samples, samples, DEFAULT_K + 1, GRAPH_RECALL, shape
    )
    neighbors = ListIndex(samples, inverted_lists, shape).nearest_others(
        samples, DEFAULT_K
    )
    return neighbor_rows(neighbors).selectExpr(
        "id AS sample_id", "neighbor_rank", "neighbor_id", "distance"
    )


def neighbor_distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sample by the mean distance to its 10 nearest neighbors, excluding itself.

    The top 1% are flagged for review, as they are either unusual wines or measurement errors.
    """
    outliers = find_distance_outliers(*_read_scaled_samples(spark, data_dir), DEFAULT_K)
    return outliers.withColumnRenamed("id", "sample_id")


def local_outlier_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's local outlier factor: its neighbors' density relative to its own.

    A ``lof`` near 1 indicates an inlier, even within a rare wine style where a distance-based
    score would flag every sample.
    """
    lof_scores = local_outlier_factors(
        *_read_scaled_samples(spark, data_dir), DENSITY_NEIGHBORS
    )
    return lof_scores.withColumnRenamed("id", "sample_id")


def grade_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate grades for ungraded samples by label propagation over the neighbor graph.

    This also covers wine styles where a sample has no graded neighbors. Returns one row per
    ungraded sample.
    """
    estimates = propagate_labels(
        *_read_scaled_samples(spark, data_dir), DEFAULT_K, PROPAGATION_STEPS
    )
    return estimates.withColumnRenamed("id", "sample_id")


def _read_scaled_samples(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TableShape]:
    samples = read_measured(spark, data_dir)
    ranges = fit_ranges(samples, WIDTH)
    return ranges.scaler.apply(samples), ranges.shape
