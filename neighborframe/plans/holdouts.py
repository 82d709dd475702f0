"""Jobs that hold out the last 10% of the archive and predict it with several neighbor methods."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, asc_nulls_last, col, inline, lit

from neighborframe.functions import neighbors
from neighborframe.functions.grades import grade_class, is_good, round_to_class
from neighborframe.functions.vectors import is_valid_vector
from neighborframe.models.neighbor import NeighborModel
from neighborframe.operators.holdout import (
    Holdout,
    find_split_points,
    ordered_split,
    train_size,
)
from neighborframe.operators.labeling import to_labeled_vectors
from neighborframe.operators.ordering import RankQuery, compute_order_statistics
from neighborframe.operators.prediction import attach_labels, predict_pooled
from neighborframe.operators.search import (
    ListIndex,
    calibrated_lists,
    neighbor_rows,
    summarize_within,
)
from neighborframe.sources.records import read_graded
from neighborframe.sources.shared import checkpoint_df
from neighborframe.sources.tables import read_table
from neighborframe.wine import DEFAULT_K, FEATURES, PRESETS, WIDTH

__all__ = [
    "approx_wide_knn_join",
    "distance_weighted_predictions",
    "knn_join",
    "neighbor_vote_classifier",
    "ordered_holdout_split",
    "pooled_versus_row_predictions",
    "prediction_intervals",
    "radius_predictions",
    "wide_vector_holdout",
]

RADIUS = 0.15
COVERAGE = 0.9
PROPER_TRAIN_FRACTION = 0.8
EMBEDDING_WIDTH = 64
WIDE_RECALL = 0.85


def build_archive_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    """Scale the whole graded archive and split it into train and test in registration order."""
    return Holdout.split(read_graded(spark, data_dir), WIDTH)


def select_sample_columns(rows: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``id`` as ``sample_id`` and ``label`` as ``quality``, followed by the given columns."""
    return rows.select(
        col("id").alias("sample_id"), col("label").alias("quality"), *columns
    )


def ordered_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the graded samples to train or test by measurement time.

    Returns each sample's row index and split. Null timestamps sort last. Testing on the latest
    samples mirrors how a model is used in production.
    """
    samples_df = read_graded(spark, data_dir, keep=["measured_at"])
    sort_keys_df = samples_df.selectExpr("id AS sample_id", "measured_at")
    return ordered_split(
        sort_keys_df, [asc_nulls_last("measured_at"), "sample_id"]
    ).drop("measured_at")


def knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact 10 nearest training samples for each test sample.

    Returns one row per pair with its rank, distance and the neighbor's grade, which can serve as
    input to any neighbor model.
    """
    return neighbor_rows(
        build_archive_holdout(spark, data_dir).neighbors(DEFAULT_K)
    ).selectExpr(
        "id AS sample_id",
        "neighbor_rank",
        "neighbor_id",
        "distance",
        "neighbor_label AS neighbor_quality",
    )


def pooled_versus_row_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the white model's pooled and unpooled predictions.

    With only three coarse features, duplicate test vectors are common. The higher ``test_copies``,
    the fewer distinct neighbors a pooled prediction uses. Returns one row per test sample of any color.
    """
    preset = PRESETS["white"]
    feature_cols = [FEATURES[index] for index in preset.features]
    samples_df = read_table(spark, data_dir, "wine_samples")
    labeled_df = to_labeled_vectors(
        samples_df, "sample_id", feature_cols, "quality", skip_bad=True
    )
    holdout = Holdout.split(labeled_df, len(feature_cols))
    predictions_df = (
        predict_pooled(holdout.index, holdout.test, preset.k)
        .filter(neighbors.has_neighbors())
        .select(
            "features",
            col("copies").alias("test_copies"),
            neighbors.mean_label(preset.k).alias("row_prediction"),
            col("prediction").alias("pooled_prediction"),
        )
    )
    scored_df = attach_labels(predictions_df, holdout.test, ["features"])
    return select_sample_columns(
        scored_df, "test_copies", "row_prediction", "pooled_prediction"
    )


def distance_weighted_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test sample using inverse distance weighting.

    If any neighbors are at distance 0, only those are used. They are counted in ``exact_matches``.
    """
    return select_sample_columns(
        build_archive_holdout(spark, data_dir).neighbors(DEFAULT_K),
        neighbors.exact_matches().alias("exact_matches"),
        neighbors.distance_weighted_label().alias("prediction"),
    )


def neighbor_vote_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test sample's integer grade by majority vote of its neighbors.

    Unlike a mean, a vote isn't biased towards the middle grades. Also returns the predicted class's
    ``votes`` and the fraction of neighbors graded good.
    """
    neighbors_df = build_archive_holdout(spark, data_dir).neighbors(DEFAULT_K)
    return neighbors_df.withColumn("classes", neighbors.neighbor_classes()).select(
        col("id").alias("sample_id"),
        grade_class(col("label")).alias("actual_class"),
        inline(array(neighbors.majority_vote("classes"))),
    )


def radius_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test sample from all training samples within a fixed radius.

    If there are none, ``neighbors`` is 0 and the prediction is null rather than an estimate from
    distant samples.
    """
    holdout = build_archive_holdout(spark, data_dir)
    return select_sample_columns(
        summarize_within(holdout.test, holdout.train, RADIUS, holdout.train_shape),
        col("neighbor_count").alias("neighbors"),
        col("mean_label").alias("prediction"),
    )


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% prediction interval for each test sample.

    The margin is split-conformal: a high quantile of the absolute errors on a calibration set (the
    80-90% slice of the archive) that is excluded from training. It is null if that set is too small.
    """
    samples_df = read_graded(spark, data_dir)
    row_count = samples_df.count()
    train_end, calibration_end = find_split_points(
        samples_df,
        row_count,
        [train_size(row_count, PROPER_TRAIN_FRACTION), train_size(row_count)],
    )
    model = NeighborModel.fit(samples_df.filter(train_end.before), WIDTH, DEFAULT_K)
    scored_df = checkpoint_df(
        model.predict(samples_df.filter(~train_end.before))
        .filter(neighbors.has_neighbors())
        .selectExpr("id", "label", "prediction", "abs(prediction - label) AS error")
    )
    calibration_size = calibration_end.rows - train_end.rows
    rank_query = RankQuery(
        col("error"), math.ceil(COVERAGE * (calibration_size + 1)) - 1, calibration_size
    )
    margin = lit(
        compute_order_statistics(
            scored_df.filter(calibration_end.before), [rank_query]
        )[0]
    ).cast("double")
    return select_sample_columns(
        scored_df.filter(~calibration_end.before),
        "prediction",
        (col("prediction") - margin).alias("lower_bound"),
        (col("prediction") + margin).alias("upper_bound"),
        (col("error") <= margin + 1e-9).alias("covered"),
    )


def wide_vector_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the holdout on 64-dimensional embeddings, to show that the pipeline isn't wine-specific.

    Returns each test vector's label, prediction and predicted class.
    """
    labeled_df = _read_embeddings(spark, data_dir).filter("label IS NOT NULL")
    return (
        Holdout.split(labeled_df, EMBEDDING_WIDTH)
        .predictions(DEFAULT_K)
        .select(
            col("id").alias("vec_id"),
            "label",
            "prediction",
            round_to_class("prediction").alias("predicted_class"),
            is_good("prediction").alias("is_positive"),
        )
    )


def approx_wide_knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate 10 nearest training embeddings for each test embedding.

    In 64 dimensions an exact search can prune almost nothing, so this one trades recall for speed.
    The returned distances are exact.
    """
    holdout = Holdout.split(_read_embeddings(spark, data_dir), EMBEDDING_WIDTH)
    train_df = holdout.train
    shape = holdout.train_shape
    inverted_lists = calibrated_lists(
        train_df, holdout.test, DEFAULT_K, WIDE_RECALL, shape
    )
    neighbors_df = ListIndex(train_df, inverted_lists, shape).nearest(
        holdout.test, DEFAULT_K
    )
    return neighbor_rows(neighbors_df).selectExpr(
        "id AS vec_id", "neighbor_rank", "neighbor_id", "distance"
    )


def _read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    embeddings_df = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id AS id",
        "cast(embedding AS array<double>) AS features",
        "double(label) AS label",
    )
    return embeddings_df.filter(is_valid_vector(EMBEDDING_WIDTH))
