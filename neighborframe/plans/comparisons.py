"""Jobs that compare variants of the k-nearest-neighbors model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, explode, lit, when

from neighborframe.functions.cleaning import clean_color
from neighborframe.functions.neighbors import mean_label
from neighborframe.operators.holdout import (
    find_split_points,
    find_group_split_points,
    ordered_split,
    train_size,
)
from neighborframe.operators.labeling import TableShape
from neighborframe.operators.metrics import compute_error_metrics, regression_aggregates
from neighborframe.operators.prediction import predict
from neighborframe.operators.scaling import (
    FeatureRanges,
    Scaler,
    fit_ranges,
    fit_ranges_by_key,
    fit_robust_scaler,
    fit_standard_scaler,
    scale_by_key,
    scale_within_groups,
)
from neighborframe.operators.search import METRICS, NeighborIndex
from neighborframe.operators.small import create_local_df
from neighborframe.plans.holdouts import build_archive_holdout
from neighborframe.sources.records import read_graded
from neighborframe.wine import COLORS, DEFAULT_K, PRESETS, WIDTH

__all__ = [
    "cross_color_transfer",
    "distance_metric_comparison",
    "per_lab_models",
    "scaler_comparison",
]

CUSTOMARY_KS = [DEFAULT_K, *(preset.k for preset in PRESETS.values())]


def distance_metric_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Manhattan and Chebyshev distance against Euclidean distance.

    Returns the holdout errors per metric for the default and preset k, using one search per metric.
    """
    holdout = build_archive_holdout(spark, data_dir)
    neighbor_dfs = (
        holdout.neighbors(max(CUSTOMARY_KS), metric=metric).withColumn(
            "metric", lit(metric)
        )
        for metric in METRICS
    )
    scored_df = (
        reduce(DataFrame.union, neighbor_dfs)
        .withColumn("k", explode(lit(CUSTOMARY_KS)))
        .withColumn("prediction", mean_label("k"))
    )
    variants = [(metric, k) for metric in METRICS for k in CUSTOMARY_KS]
    return _compute_variant_errors(
        create_local_df(spark, variants, "metric string, k int"),
        scored_df,
        ["metric", "k"],
    )


def scaler_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare min-max scaling against standard, robust and no scaling.

    With min-max scaling, a single outlier compresses all other values of its feature. The standard
    and robust scalers are less sensitive to this. Returns the holdout errors per scaler.
    """
    graded_df = read_graded(spark, data_dir)
    ranges = fit_ranges(graded_df, WIDTH)
    scalers = {
        "none": Scaler([0.0] * WIDTH, [1.0] * WIDTH),
        "min_max": ranges.scaler,
        "standard": fit_standard_scaler(graded_df, WIDTH),
        "robust": fit_robust_scaler(graded_df, ranges.shape),
    }
    (split_point,) = find_split_points(
        graded_df, ranges.rows, [train_size(ranges.rows)]
    )
    exploded_df = graded_df.withColumn("scaler", explode(lit(list(scalers))))
    scaled_df = scale_by_key(exploded_df, WIDTH, "scaler", scalers)
    shape = TableShape(split_point.rows * len(scalers), WIDTH)
    index = NeighborIndex(scaled_df.filter(split_point.before), ["scaler"], shape)
    scored_df = predict(index, scaled_df.filter(~split_point.before), DEFAULT_K)
    return _compute_variant_errors(
        create_local_df(spark, zip(scalers), "scaler string"), scored_df, ["scaler"]
    )


def per_lab_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale, split and evaluate a separate model for each laboratory.

    Returns row counts and errors per laboratory, for comparison with a shared model. All
    laboratories run in one grouped search, which splits up oversized groups to handle skew.
    """
    graded_df = read_graded(spark, data_dir, keep=["lab_id"])
    split_df = scale_within_groups(
        ordered_split(graded_df, ["id"], by=["lab_id"]), WIDTH, ["lab_id"]
    )
    index = NeighborIndex(split_df.filter("side = 'train'"), ["lab_id"])
    test_df = split_df.filter("side = 'test'").selectExpr(
        "lab_id", "features", "label", "row_idx - query_idx AS train_rows"
    )
    return (
        predict(index, test_df, DEFAULT_K)
        .groupBy("lab_id", "train_rows")
        .agg(count("*").alias("test_rows"), *regression_aggregates("mae", "rmse"))
    )


def cross_color_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether red and white wines need separate models.

    Returns the errors on each color's test set for models trained on red, on white and on both.
    """
    graded_df = (
        read_graded(spark, data_dir, keep=["color"])
        .withColumn("color", clean_color())
        .filter(col("color").isin(*COLORS))
    )
    counts = dict.fromkeys(COLORS, 0) | dict(
        graded_df.groupBy("color").count().collect()
    )
    split_points = find_group_split_points(
        graded_df, "color", [(c, counts[c], train_size(counts[c])) for c in COLORS]
    )
    is_train = coalesce(
        *(
            when(col("color") == c, point.before)
            for c, point in zip(COLORS, split_points)
        )
    )
    fitted_ranges = fit_ranges_by_key(graded_df.filter(is_train), WIDTH, "color")
    ranges = dict.fromkeys(COLORS, FeatureRanges.empty(WIDTH)) | fitted_ranges
    ranges["both"] = FeatureRanges.spanning(fitted_ranges.values(), WIDTH)
    scalers = {color: color_ranges.scaler for color, color_ranges in ranges.items()}

    train_df = graded_df.filter(is_train).selectExpr(
        "*", "explode(array(color, 'both')) AS train_color"
    )
    test_df = graded_df.filter(~is_train).withColumnRenamed("color", "test_color")
    test_df = test_df.withColumn("train_color", explode(lit(list(ranges))))
    index = NeighborIndex(
        scale_by_key(train_df, WIDTH, "train_color", scalers),
        ["train_color"],
        TableShape(2 * ranges["both"].rows, WIDTH),
    )
    scored_df = predict(
        index, scale_by_key(test_df, WIDTH, "train_color", scalers), DEFAULT_K
    )
    variants_df = create_local_df(
        spark,
        [
            (src, dst, ranges[src].rows, counts[dst] - ranges[dst].rows)
            for src in ranges
            for dst in COLORS
        ],
        "train_color string, test_color string, train_rows bigint, test_rows bigint",
    )
    return _compute_variant_errors(
        variants_df, scored_df, ["train_color", "test_color"]
    )


def _compute_variant_errors(
    variants_df: DataFrame, scored_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Left join error metrics onto each variant. Variants without predictions get nulls."""
    return variants_df.join(compute_error_metrics(scored_df, keys), keys, "left")
