"""Streaming aggregations over assays and scores. Late rows update the group they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, when

from neighborframe.functions.cleaning import MICROS_PER_HOUR, micros_between, utc_date
from neighborframe.functions.vectors import is_valid_vector, aggregate_per_feature
from neighborframe.operators.keyed import deduplicate_by_key
from neighborframe.operators.metrics import (
    confusion_counts,
    regression_aggregates,
    with_classification_metrics,
)
from neighborframe.operators.scaling import FeatureRanges, fit_ranges
from neighborframe.sources.folders import resolve_output_folder
from neighborframe.sources.records import read_panel, filter_usable_scores, valid_assays
from neighborframe.sources.tables import stream_table
from neighborframe.streaming.running import start_summary_stream
from neighborframe.wine import WIDTH

__all__ = ["stream_daily_metrics", "stream_range_alerts", "stream_running_ranges"]

LATE_AFTER_HOURS = 24
# Alert if more than one in this many of a day's assays are invalid or out of range.
ALERT_ONE_IN = 10


def compute_lab_ranges(feed: DataFrame) -> DataFrame:
    """Compute the count, minimum, maximum and mean per laboratory and feature."""
    return (
        valid_assays(feed, keep=["lab_id"])
        .groupBy("lab_id")
        .agg(
            count("*").alias("assays"),
            aggregate_per_feature("min", WIDTH).alias("low"),
            aggregate_per_feature("max", WIDTH).alias("high"),
            aggregate_per_feature("avg", WIDTH).alias("mean"),
        )
        .selectExpr("*", "posexplode(low) AS (feature_index, min_value)")
        .selectExpr(
            "lab_id",
            "feature_index",
            "assays",
            "min_value",
            "high[feature_index] AS max_value",
            "mean[feature_index] AS mean_value",
        )
    )


def compute_daily_alerts(feed: DataFrame, ranges: FeatureRanges) -> DataFrame:
    """Count invalid, late and out-of-range assays per day and add an ``alert`` flag."""
    is_valid = is_valid_vector(WIDTH)
    delay_micros = micros_between("measured_at", "received_at")
    flagged_df = feed.select(
        "assay_id",
        utc_date("coalesce(measured_at, received_at)").alias("measured_day"),
        (~is_valid).alias("invalid"),
        (delay_micros > LATE_AFTER_HOURS * MICROS_PER_HOUR).alias("late"),
        when(is_valid, ranges.count_outside() > 0).alias("outside"),
    )
    return (
        deduplicate_by_key(flagged_df, ["assay_id"])
        .groupBy("measured_day")
        .agg(
            count("*").alias("assays"),
            count_if("invalid").alias("invalid_assays"),
            count_if("late").alias("late_assays"),
            count_if("outside").alias("out_of_range"),
        )
        .selectExpr(
            "*", f"(invalid_assays + out_of_range) * {ALERT_ONE_IN} > assays AS alert"
        )
    )


def compute_daily_metrics(score_log: DataFrame) -> DataFrame:
    """Compute error metrics, confusion counts and accuracy per model and day."""
    scores = filter_usable_scores(
        score_log.withColumn("scored_day", utc_date("scored_at")), keep=["scored_day"]
    )
    metrics_df = scores.groupBy("model_name", "scored_day").agg(
        *regression_aggregates("scored_rows", "mae", "rmse"), *confusion_counts()
    )
    return with_classification_metrics(metrics_df).select(
        *metrics_df.columns, "accuracy"
    )


def stream_running_ranges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each laboratory's feature ranges from the assay stream.

    Returns one row per laboratory and feature, from which a scaler can be built without rescanning
    the feed.
    """
    return _run_summary_to_completion(
        compute_lab_ranges(stream_table(spark, data_dir, "assay_feed")),
        output,
        "ranges",
    )


def stream_range_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count, per day, the assays that are invalid, late or outside the panel's feature ranges.

    Nearest-neighbor predictions are unreliable for out-of-distribution wines, so a day with many
    invalid or out-of-range assays is flagged with ``alert``.
    """
    ranges = fit_ranges(read_panel(spark, data_dir), WIDTH)
    feed = stream_table(spark, data_dir, "assay_feed")
    return _run_summary_to_completion(
        compute_daily_alerts(feed, ranges), output, "alerts"
    )


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain daily metrics for each external model from the score stream.

    Returns one row per model and UTC day, so that model degradation can be detected early.
    """
    score_log = stream_table(spark, data_dir, "score_log")
    return _run_summary_to_completion(
        compute_daily_metrics(score_log), output, "metrics"
    )


def _run_summary_to_completion(
    summary_df: DataFrame, output: str | None, table_name: str
) -> DataFrame:
    folder = resolve_output_folder(summary_df.sparkSession, output)
    start_summary_stream(summary_df, folder, table_name).awaitTermination()
    return (folder / table_name).read()
