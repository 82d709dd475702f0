"""Metrics over *scored rows*, which have a ``prediction`` and a ``label``.

A row with a null prediction or label contributes only to ``row_count``. Each function runs a
single aggregation, so only one partial row per group and task is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, lit

from neighborframe.functions.grades import GOOD_GRADE_THRESHOLD, grade_class, is_good

_SQUARED_ERROR = "(prediction - label) * (prediction - label)"
_SCORED_LABEL = "if(prediction IS NULL, null, label)"
_SS_TOTAL = f"var_pop({_SCORED_LABEL}) * count({_SCORED_LABEL})"

_REGRESSION_METRICS = {
    "row_count": "count(*)",
    "scored_rows": "count(prediction - label)",
    "mae": "avg(abs(prediction - label))",
    "mse": f"avg({_SQUARED_ERROR})",
    "rmse": f"sqrt(avg({_SQUARED_ERROR}))",
    "mean_actual": f"avg({_SCORED_LABEL})",
    "ss_total": _SS_TOTAL,
    "ss_residual": f"sum({_SQUARED_ERROR})",
    "r2": (
        f"if(min({_SCORED_LABEL}) < max({_SCORED_LABEL}),"
        f" 1 - try_divide(sum({_SQUARED_ERROR}), {_SS_TOTAL}), null)"
    ),
}

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
_CLASSIFICATION_METRICS = (
    "try_divide(tp + tn, tp + fp + fn + tn) AS accuracy",
    "coalesce(try_divide(tp, tp + fp), 0D) AS precision",
    "coalesce(try_divide(tp, tp + fn), 0D) AS recall",
    "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D) AS f1",
)


def regression_aggregates(*names: str) -> list[Column]:
    """Return the named regression aggregates, or all of them if no names are given."""
    return [
        expr(f"{_REGRESSION_METRICS[name]} AS {name}")
        for name in names or _REGRESSION_METRICS
    ]


def confusion_counts(threshold: int = GOOD_GRADE_THRESHOLD) -> list[Column]:
    """Return ``tp``, ``fp``, ``fn`` and ``tn`` aggregates; classes >= ``threshold`` are positive."""
    predicted_pos = is_good("prediction", threshold)
    actual_pos = is_good("label", threshold)
    conditions = (
        predicted_pos & actual_pos,
        predicted_pos & ~actual_pos,
        ~predicted_pos & actual_pos,
        ~predicted_pos & ~actual_pos,
    )
    return [
        count_if(condition).alias(name)
        for name, condition in zip(CONFUSION_COLUMNS, conditions)
    ]


def with_classification_metrics(counts_df: DataFrame) -> DataFrame:
    """Add ``accuracy``, ``precision``, ``recall`` and ``f1``; the last three are never null."""
    return counts_df.selectExpr("*", *_CLASSIFICATION_METRICS)


def compute_error_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``mae`` and ``rmse`` per group."""
    return scored_df.groupBy(*by).agg(*regression_aggregates("mae", "rmse"))


def regression_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute all regression metrics per group. ``r2`` is ``1 - ss_residual / ss_total``."""
    return scored_df.groupBy(*by).agg(*regression_aggregates())


def classification_metrics(
    scored_df: DataFrame, by: Sequence[str] = (), threshold: int = GOOD_GRADE_THRESHOLD
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 per group."""
    return with_classification_metrics(
        scored_df.groupBy(*by).agg(*confusion_counts(threshold))
    )


def evaluate(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    threshold: int = GOOD_GRADE_THRESHOLD,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute regression and classification metrics and the ``also`` aggregates in one pass."""
    return with_classification_metrics(
        scored_df.groupBy(*by).agg(
            *regression_aggregates(), *confusion_counts(threshold), *also
        )
    )


def confusion_matrix_with_tolerance(
    scored_df: DataFrame, tolerances: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute a grade-class confusion matrix per tolerance; predictions within it count as correct."""
    exploded_df = scored_df.withColumn(
        "error_tolerance", explode(lit([*map(float, tolerances)]))
    )
    adjusted_prediction = expr(
        "if(abs(prediction - label) <= error_tolerance, label, prediction)"
    )
    counts_df = exploded_df.groupBy(
        *by,
        "error_tolerance",
        grade_class(col("label")).alias("actual_class"),
        grade_class(adjusted_prediction).alias("predicted_class"),
    ).agg(*regression_aggregates("row_count"))
    class_window = Window.partitionBy(*by, "error_tolerance", "actual_class")
    return counts_df.withColumn(
        "class_share", col("row_count") / F.sum("row_count").over(class_window)
    )
