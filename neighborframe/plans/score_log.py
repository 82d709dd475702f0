"""Jobs that evaluate external models from their logged predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from neighborframe.functions.vectors import all_finite
from neighborframe.operators import metrics, ranking
from neighborframe.operators.bootstrap import rmse_interval
from neighborframe.operators.keyed import latest_per_key
from neighborframe.sources.records import filter_usable_scores
from neighborframe.sources.tables import read_table

__all__ = [
    "bootstrap_rmse_interval",
    "calibration_deciles",
    "classification_metrics",
    "paired_model_comparison",
    "ranking_quality",
    "regression_metrics",
    "threshold_sweep",
    "tolerance_confusion_matrix",
]

PER_MODEL = ["model_name"]
ERROR_TOLERANCES = (0.0, 0.25, 0.5, 1.0)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for each model's predictions against the actual grades.

    Returns one row per model, including models whose rows were all skipped.
    """
    return metrics.regression_metrics(
        _read_all_scores(spark, data_dir), PER_MODEL
    ).selectExpr(
        "model_name",
        "scored_rows",
        "row_count - scored_rows AS skipped_rows",
        "* EXCEPT (model_name, row_count, scored_rows)",
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's binary classification metrics, with good wines as the positive class.

    Good wines are rare, so precision and recall are more informative than accuracy. Returns one
    row per model.
    """
    return metrics.classification_metrics(_read_all_scores(spark, data_dir), PER_MODEL)


def tolerance_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix of actual versus predicted grades.

    Tasters also disagree with each other, so the matrix is computed at increasing error
    tolerances. Returns one row per non-empty cell.
    """
    return metrics.confusion_matrix_with_tolerance(
        _read_usable_scores(spark, data_dir), ERROR_TOLERANCES, PER_MODEL
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each distinct prediction of a model as its threshold for classifying a wine as good.

    Returns precision, recall and F1 per threshold. Models that predict by averaging tend to
    perform best below the nominal threshold of 6.5.
    """
    return ranking.precision_recall_curve(
        _read_usable_scores(spark, data_dir), PER_MODEL
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC and average precision for each model.

    Both depend only on the order of the predictions, so a model that consistently underpredicts
    can still score well.
    """
    return ranking.compute_ranking_metrics(
        _read_usable_scores(spark, data_dir), PER_MODEL
    )


def calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean prediction with the mean actual grade per model and prediction decile.

    A gap between them indicates a bias that post-hoc calibration could correct.
    """
    calibration = ranking.calibration_curve(
        _read_usable_scores(spark, data_dir), PER_MODEL, tiebreak="score_id"
    )
    return calibration.withColumnRenamed("bin", "decile")


def bootstrap_rmse_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's RMSE with a 95% confidence interval.

    The interval is estimated by bootstrap resampling of the model's scores.
    """
    return rmse_interval(_read_usable_scores(spark, data_dir), PER_MODEL)


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the wines that both scored.

    Overall error metrics favor a model that was given easier wines. Scores are first deduplicated
    to the latest per wine and model, so each wine contributes at most once to each output row.
    """
    scores = (
        read_table(spark, data_dir, "score_log")
        .filter(all_finite("prediction", "actual"))
        .selectExpr(
            "* EXCEPT (prediction, actual)", "abs(prediction - actual) AS error"
        )
    )
    latest_scores = latest_per_key(
        scores, ["query_id", "model_name"], ["scored_at", "score_id"]
    )
    return (
        latest_scores.groupBy("query_id")
        .agg(expr("sort_array(collect_list(struct(model_name, error))) AS entries"))
        .selectExpr("entries", "posexplode(entries) AS (place, a)")
        .selectExpr("a", "explode(slice(entries, place + 2, size(entries))) AS b")
        .groupBy(expr("a.model_name AS model_a"), expr("b.model_name AS model_b"))
        .agg(
            expr("count(*) AS shared_queries"),
            expr("sqrt(avg(a.error * a.error)) AS rmse_a"),
            expr("sqrt(avg(b.error * b.error)) AS rmse_b"),
            expr("count_if(a.error < b.error) AS wins_a"),
            expr("count_if(b.error < a.error) AS wins_b"),
            expr("count_if(a.error = b.error) AS draws"),
        )
    )


def _read_usable_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_usable_scores(read_table(spark, data_dir, "score_log"))


def _read_all_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated scores, keeping unusable rows with a null prediction and label."""
    is_usable = all_finite("prediction", "actual")
    return (
        read_table(spark, data_dir, "score_log")
        .select(
            "score_id",
            "model_name",
            when(is_usable, col("prediction")).alias("prediction"),
            when(is_usable, col("actual")).alias("label"),
        )
        .distinct()
    )
