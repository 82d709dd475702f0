"""Filter the wine tables to valid rows and convert them to labeled feature vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from neighborframe.functions.cleaning import clean_color
from neighborframe.functions.vectors import (
    all_finite,
    is_valid_vector,
    vector_from_columns,
)
from neighborframe.operators.keyed import deduplicate_by_key
from neighborframe.operators.labeling import to_labeled_vectors
from neighborframe.sources.tables import read_table
from neighborframe.wine import FEATURES, WIDTH


def filter_graded_samples(samples: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return labeled vectors for the samples that have all features and a grade."""
    return to_labeled_vectors(
        samples, "sample_id", FEATURES, "quality", keep=keep, skip_bad=True
    )


def measured(samples: DataFrame, id_column: str = "sample_id") -> DataFrame:
    """Return samples with all features. ``label`` is null if the grade is missing or non-finite."""
    return samples.filter(all_finite(*FEATURES)).select(
        col(id_column).alias("id"),
        vector_from_columns(FEATURES).alias("features"),
        when(all_finite("quality"), col("quality")).alias("label"),
    )


def filter_graded_panel(panel: DataFrame) -> DataFrame:
    """Return panel wines that have all features and a grade, with ``color`` normalized."""
    cleaned_df = panel.withColumn("color", clean_color())
    return to_labeled_vectors(
        cleaned_df, "panel_id", FEATURES, "quality", keep=["color"], skip_bad=True
    )


def deduplicate_assays(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the ``id`` and ``features`` of each assay, dropping duplicate deliveries."""
    return deduplicate_by_key(
        feed.selectExpr("assay_id AS id", "features", *keep), ["id"]
    )


def valid_assays(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the deduplicated assays that have a complete, finite feature vector."""
    return deduplicate_assays(feed.filter(is_valid_vector(WIDTH)), keep)


def filter_usable_scores(score_log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the deduplicated scores that have a finite ``prediction`` and ``label``."""
    valid_df = score_log.filter(all_finite("prediction", "actual"))
    scores = valid_df.selectExpr(
        "score_id", "model_name", "prediction", "actual AS label", *keep
    )
    # Including the string column in the key lets Spark use hash instead of sort aggregation.
    return deduplicate_by_key(scores, ["score_id", "model_name"])


def read_graded(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Read the graded samples from ``wine_samples``."""
    return filter_graded_samples(read_table(spark, data_dir, "wine_samples"), keep)


def read_measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the samples that have all features from ``wine_samples``, graded or not."""
    return measured(read_table(spark, data_dir, "wine_samples"))


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the graded wines from ``panel_wines``."""
    return filter_graded_panel(read_table(spark, data_dir, "panel_wines"))


def read_valid_assays(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Read the valid, deduplicated assays from ``assay_feed``."""
    return valid_assays(read_table(spark, data_dir, "assay_feed"), keep)
