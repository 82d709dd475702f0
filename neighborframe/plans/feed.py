"""Jobs that validate, profile and scale the feed of new assays."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, expr, get, lit

from neighborframe.functions.cleaning import clean_color, utc_month
from neighborframe.functions.vectors import (
    is_valid_vector,
    sql_array,
    vector_validation_error,
)
from neighborframe.operators.drift import population_stability_index
from neighborframe.operators.scaling import FeatureRanges, fit_ranges, aggregate_ranges
from neighborframe.sources.folders import resolve_output_folder
from neighborframe.sources.records import read_graded, read_valid_assays, valid_assays
from neighborframe.sources.tables import read_table
from neighborframe.wine import PRESETS, WIDTH

__all__ = [
    "approx_feature_quantiles",
    "feature_drift",
    "feature_ranges",
    "min_max_scale",
    "subset_scale_saved_ranges",
    "vector_shape_audit",
]

FAULTS = ("missing_vector", "wrong_width", "null_value", "non_finite")
PERCENT_POINTS = (1, 5, 25, 50, 75, 95, 99)
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_500


def vector_shape_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count each laboratory's assays by vector validation result.

    This shows which laboratories send unusable data. Invalid assays are written to ``quarantine``.
    """
    feed_df = read_table(spark, data_dir, "assay_feed").withColumn(
        "reason", vector_validation_error(WIDTH)
    )
    invalid_df = feed_df.filter("reason IS NOT NULL").dropDuplicates(["assay_id"])
    (resolve_output_folder(spark, output) / "quarantine").write(invalid_df)
    return (
        feed_df.groupBy(
            "lab_id", "assay_id", "reason", array_size("features").alias("width")
        )
        .count()
        .groupBy("lab_id")
        .agg(
            F.sum("count").alias("deliveries"),
            count("*").alias("assays"),
            F.min("width").alias("min_width"),
            F.max("width").alias("max_width"),
            *(expr(f"count_if(reason = '{reason}') AS {reason}") for reason in FAULTS),
            expr("count_if(reason IS NULL) AS valid_assays"),
        )
    )


def feature_ranges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and save each feature's minimum and maximum over the valid assays of each color.

    Returns one row per color and feature. Constant features are flagged, since they scale to 0.
    """
    assays_df = read_valid_assays(spark, data_dir, keep=["color"]).withColumn(
        "color", clean_color()
    )
    ranges_df = (
        aggregate_ranges(assays_df, WIDTH, ["color"])
        .selectExpr("*", "posexplode(low) AS (feature_index, min_value)")
        .selectExpr(
            "color",
            "feature_index",
            "rows AS assays",
            "min_value",
            "high[feature_index] AS max_value",
            "min_value = max_value AS is_constant",
        )
    )
    return (resolve_output_folder(spark, output) / "ranges").write(ranges_df).read()


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the features of all valid assays to [0, 1].

    Without scaling, features with large values would dominate every distance. Returns each assay's
    scaled vector.
    """
    feed_df = read_table(spark, data_dir, "assay_feed")
    # Duplicate deliveries cannot change a min or max, so fit without deduplicating to avoid a shuffle.
    scaler = fit_ranges(feed_df.filter(is_valid_vector(WIDTH)), WIDTH).scaler
    return valid_assays(feed_df).select(
        col("id").alias("assay_id"), scaler.scaled().alias("scaled")
    )


def scale_for_presets(assays_df: DataFrame, ranges: FeatureRanges) -> DataFrame:
    """Scale each assay's red and white preset features and count its out-of-range values."""
    return assays_df.filter(lit(ranges.rows > 0)).select(
        col("id").alias("assay_id"),
        ranges.scaler.scaled(PRESETS["red"].features).alias("nine_features"),
        ranges.scaler.scaled(PRESETS["white"].features).alias("three_features"),
        ranges.count_outside().alias("out_of_range"),
    )


def subset_scale_saved_ranges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Scale each valid assay for the red and white models using the archive's feature ranges.

    The ranges are fitted only if ``output`` has none saved yet, so later feeds are scaled
    consistently with earlier ones.
    """
    ranges_folder = resolve_output_folder(spark, output) / "archive_ranges"
    if not ranges_folder.versions():
        ranges_folder.write(
            settings=asdict(fit_ranges(read_graded(spark, data_dir), WIDTH))
        )
    return scale_for_presets(
        read_valid_assays(spark, data_dir),
        FeatureRanges(**ranges_folder.latest().settings),
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven percentiles of each feature over the valid assays.

    Percentiles are more robust scaling bounds than the minimum and maximum. Each feature needs one
    small mergeable sketch, and no sort.
    """
    probabilities = sql_array(f"{percentile / 100}D" for percentile in PERCENT_POINTS)
    quantiles_expr = sql_array(
        f"percentile_approx(features[{i}], {probabilities}, {QUANTILE_ACCURACY})"
        for i in range(WIDTH)
    )
    return (
        read_valid_assays(spark, data_dir)
        .selectExpr("count(*) AS assays", f"{quantiles_expr} AS quantiles")
        .selectExpr("assays", "posexplode(quantiles) AS (feature_index, estimates)")
        .selectExpr("*", "posexplode(estimates) AS (place, estimate)")
        .withColumn("percent_point", get(lit(list(PERCENT_POINTS)), "place"))
        .select("feature_index", "percent_point", "assays", "estimate")
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between each month's assays and the graded archive.

    Returns the population stability index ``psi``. As a rule of thumb, above 0.25 the model should
    be refitted.
    """
    baseline_df = read_graded(spark, data_dir)
    scaler = fit_ranges(baseline_df, WIDTH).scaler
    feed_df = read_table(spark, data_dir, "assay_feed").filter(
        "measured_at IS NOT NULL"
    )
    assays_df = valid_assays(
        feed_df.withColumn("month_start", utc_month("measured_at")), ["month_start"]
    )
    drift_df = population_stability_index(
        scaler.apply(baseline_df), scaler.apply(assays_df), ["month_start"]
    )
    return drift_df.withColumnRenamed("rows", "assays")
