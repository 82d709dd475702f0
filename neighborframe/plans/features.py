"""Jobs that measure feature importance, sensitivity and correlation."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from neighborframe.functions.cleaning import clean_color
from neighborframe.operators.correlation import pairwise_correlations
from neighborframe.operators.importance import NO_FEATURE, permuted_errors, sensitivity
from neighborframe.operators.scaling import fit_ranges
from neighborframe.operators.small import create_local_df
from neighborframe.plans.holdouts import build_archive_holdout
from neighborframe.sources.records import read_graded
from neighborframe.sources.tables import read_table
from neighborframe.wine import COLORS, DEFAULT_K, FEATURES, WIDTH

__all__ = ["feature_correlations", "feature_sensitivity", "permutation_importance"]


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permute one feature of the test set at a time and measure the increase in RMSE.

    This measures how much the fitted model relies on a feature, whereas dropping the feature
    measures whether a model could do without it. Returns one row per feature.
    """
    return (
        permuted_errors(build_archive_holdout(spark, data_dir), DEFAULT_K)
        .filter(col("feature") != NO_FEATURE)
        .selectExpr(
            "feature AS feature_index",
            "baseline_rmse",
            "rmse AS permuted_rmse",
            "delta",
        )
    )


def feature_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vary each feature from its minimum to its maximum, holding the others at their medians.

    Returns the prediction at eleven levels per feature, which shows the direction of a feature's
    effect as well as its magnitude.
    """
    samples_df = read_graded(spark, data_dir)
    ranges = fit_ranges(samples_df, WIDTH)
    return sensitivity(ranges.scaler.apply(samples_df), ranges.shape, DEFAULT_K)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the features with each other and with quality, per color.

    Returns the Pearson and Spearman coefficients for each pair of variables; quality has index 11.
    Strongly correlated features are effectively counted twice in a distance.
    """
    variables = [*FEATURES, "quality"]
    samples_df = (
        read_table(spark, data_dir, "wine_samples")
        .withColumnRenamed("sample_id", "id")
        .withColumn("color", clean_color())
        .filter(col("color").isin(*COLORS))
    )
    pairs_df = create_local_df(
        spark,
        [
            (color, *pair)
            for color in COLORS
            for pair in combinations(range(len(variables)), 2)
        ],
        "color string, index_a int, index_b int",
    )
    correlations_df = pairwise_correlations(samples_df, variables, ["color"])
    return pairs_df.join(correlations_df, pairs_df.columns, "left").fillna(
        {"pair_rows": 0}
    )
