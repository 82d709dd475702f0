"""Ranking and calibration metrics that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, desc, expr

from neighborframe.functions.grades import GOOD_GRADE_THRESHOLD, is_good
from neighborframe.operators.keyed import null_safe_join
from neighborframe.operators.metrics import (
    regression_aggregates,
    with_classification_metrics,
)
from neighborframe.operators.ordering import with_row_index, with_running_sums
from neighborframe.operators.small import broadcast_if_small


def confusion_counts_by_cutoff(
    scored_df: DataFrame, by: Sequence[str], threshold: int = GOOD_GRADE_THRESHOLD
) -> DataFrame:
    """Compute confusion counts using each distinct prediction as the ``cutoff``.

    Rows at or above the cutoff are predicted positive. ``good`` and ``other`` count the actual
    positives and negatives exactly at the cutoff.
    """
    is_positive = is_good("label", threshold)
    counts_df = scored_df.groupBy(*by, col("prediction").alias("cutoff")).agg(
        count_if(is_positive).alias("good"), count_if(~is_positive).alias("other")
    )
    return with_running_sums(
        counts_df, [desc("cutoff")], ["good", "other"], by
    ).selectExpr(
        *counts_df.columns,
        "running_good AS tp",
        "running_other AS fp",
        "total_good - running_good AS fn",
        "total_other - running_other AS tn",
    )


def precision_recall_curve(
    scored_df: DataFrame, by: Sequence[str], threshold: int = GOOD_GRADE_THRESHOLD
) -> DataFrame:
    """Compute precision, recall and F1 per cutoff.

    ``is_best`` marks the lowest cutoff that maximizes F1.
    """
    curve = with_classification_metrics(
        confusion_counts_by_cutoff(scored_df, by, threshold)
    )
    best_cutoffs = curve.groupBy(*by).agg(
        expr("min_by(cutoff, struct(-f1, cutoff)) AS best_cutoff")
    )
    return (
        null_safe_join(curve, broadcast_if_small(best_cutoffs), by)
        .withColumn("is_best", col("cutoff") == col("best_cutoff"))
        .select(*by, "cutoff", "tp", "fp", "fn", "precision", "recall", "f1", "is_best")
    )


def compute_ranking_metrics(
    scored_df: DataFrame, by: Sequence[str], threshold: int = GOOD_GRADE_THRESHOLD
) -> DataFrame:
    """Compute ROC AUC, counting tied pairs as half, and average precision per group."""
    concordant_pairs = "sum(good * (tn + other / 2))"
    return (
        confusion_counts_by_cutoff(scored_df, by, threshold)
        .groupBy(*by)
        .agg(
            expr("sum(good) AS good_rows"),
            expr("sum(other) AS other_rows"),
            expr(
                f"try_divide({concordant_pairs}, double(sum(good)) * sum(other)) AS roc_auc"
            ),
            expr(
                "try_divide(sum(good * (tp / (tp + fp))), sum(good)) AS average_precision"
            ),
        )
    )


def calibration_curve(
    scored_df: DataFrame, by: Sequence[str], tiebreak: str, num_bins: int = 10
) -> DataFrame:
    """Compare predictions with labels in equal-frequency bins, numbered from 1 in ``bin``."""
    return (
        with_row_index(scored_df, ["prediction", tiebreak], by)
        .groupBy(*by, expr(f"int({num_bins} * row_idx div group_rows) + 1 AS bin"))
        .agg(
            *regression_aggregates("row_count"),
            expr("min(prediction) AS min_prediction"),
            expr("max(prediction) AS max_prediction"),
            expr("avg(prediction) AS mean_prediction"),
            *regression_aggregates("mean_actual", "rmse"),
        )
    )
