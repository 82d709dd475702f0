"""Jobs that predict grades for ungraded wines and evaluate the predictions once grades arrive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    broadcast,
    col,
    count,
    expr,
    median,
    size,
)

from neighborframe.functions.cleaning import clean_color
from neighborframe.functions.grades import MAX_GRADE, MIN_GRADE, is_good, round_to_class
from neighborframe.functions.neighbors import farthest_distance, has_neighbors
from neighborframe.functions.vectors import (
    is_valid_vector,
    exclude_positions,
    sql_finite,
)
from neighborframe.models.neighbor import ModelSet, NeighborModel
from neighborframe.operators.keyed import latest_per_key
from neighborframe.operators.metrics import evaluate
from neighborframe.operators.prediction import predict
from neighborframe.operators.search import View
from neighborframe.operators.small import create_local_df
from neighborframe.sources.folders import Folder, resolve_output_folder
from neighborframe.sources.records import (
    deduplicate_assays,
    read_graded,
    read_measured,
    read_panel,
    read_valid_assays,
    valid_assays,
)
from neighborframe.sources.tables import read_table
from neighborframe.wine import ALL_FEATURES, COLORS, DEFAULT_K, PRESETS, WIDTH, Preset

__all__ = [
    "approx_feed_scoring",
    "consensus_grades",
    "feed_accuracy_by_lab",
    "feed_batch_scoring",
    "partial_vector_scoring",
    "ungraded_sample_predictions",
]

SMALLEST_JURY = 3
FEED_RECALL = 0.94


def save_color_models(
    wines: DataFrame, folder: Folder, presets: Mapping[str, Preset] = PRESETS
) -> None:
    """Fit one model per ``color`` on labeled vectors and save each to that color's subfolder."""
    for color, preset in presets.items():
        color_wines = wines.filter(col("color") == color)
        NeighborModel.fit(color_wines, WIDTH, preset.k, preset.features).save(
            folder / color
        )


def load_color_models(folder: Folder) -> ModelSet:
    """Load the models saved by ``save_color_models``."""
    return ModelSet(
        "color", {color: NeighborModel.load(folder / color) for color in COLORS}
    )


def get_unscorable_assays(feed: DataFrame, models: ModelSet) -> DataFrame:
    """Return the feed rows that no model can score, with their raw values and a ``status``."""
    cleaned = feed.withColumns({"_sent": col("color"), "color": clean_color()})
    return (
        cleaned.withColumns({"status": models.status(), "color": col("_sent")})
        .filter("status != 'scored'")
        .drop("_sent")
    )


def score_feed(feed: DataFrame, models: ModelSet, output: Folder) -> DataFrame:
    """Write one row per assay to ``predictions`` and the unscorable assays to ``quarantine``."""
    (output / "quarantine").write(
        get_unscorable_assays(feed, models).dropDuplicates(["assay_id"])
    )
    assays = deduplicate_assays(feed.withColumn("color", clean_color()), keep=["color"])
    predictions = models.predict(assays, rebalance=False).select(
        col("id").alias("assay_id"),
        "status",
        "prediction",
        round_to_class("prediction").alias("predicted_class"),
        is_good("prediction").alias("is_good"),
    )
    return (output / "predictions").write(predictions).read()


def apply_model(feed: DataFrame, model: NeighborModel, output: Folder) -> DataFrame:
    """Score the valid assays and write their neighbor IDs and predictions."""
    predictions = (
        model.predict(valid_assays(feed), rebalance=False)
        .filter(has_neighbors())
        .selectExpr("id AS assay_id", "neighbors.id AS neighbor_ids", "prediction")
    )
    return (output / "predictions").write(predictions).read()


def predict_partial(model: NeighborModel, assays: DataFrame) -> DataFrame:
    """Predict from each row's available features, ignoring those listed in ``missing_features``.

    Rows with the same missing-feature pattern share a search. There are at most 2 ** WIDTH
    patterns.
    """
    patterns = [
        row[0] for row in assays.select("missing_features").distinct().collect()
    ]
    views = [View(exclude_positions(ALL_FEATURES, missing)) for missing in patterns]
    view_lookup = create_local_df(
        assays.sparkSession,
        enumerate(patterns),
        "view int, missing_features array<int>",
    )
    available_features = expr(
        "filter(features, (value, i) -> NOT array_contains(missing_features, i))"
    )
    queries = (
        model.scale(assays)
        .join(broadcast(view_lookup), "missing_features")
        .withColumn("features", available_features)
    )
    # One pattern may cover most rows, so skip repartitioning by pattern to avoid skew.
    return predict(model.index, queries, model.k, views=views, rebalance=False)


def is_valid_grade() -> Column:
    """Return a condition that is true if ``grade`` is within the grading scale."""
    return col("grade").between(MIN_GRADE, MAX_GRADE)


def compute_median_grades(grades: DataFrame) -> DataFrame:
    """Compute the median of the tasters' latest valid grades for each assay with enough tasters.

    The median's aggregation buffer holds one count per distinct grade, so its size stays bounded
    even for assays with many tasters.
    """
    latest_grades = latest_per_key(
        grades.filter(is_valid_grade()),
        ["assay_id", "taster_id"],
        ["graded_at", "grade_id"],
    )
    return (
        latest_grades.groupBy("assay_id")
        .agg(
            count("*").alias("tasters"),
            median("grade").alias("quality"),
            F.min("grade").alias("min_grade"),
            F.max("grade").alias("max_grade"),
        )
        .filter(col("tasters") >= SMALLEST_JURY)
    )


def feed_batch_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the red and white models on the panel, save them, then score the entire feed.

    Returns one row per assay, with status ``scored`` and a predicted grade, or with status
    ``invalid`` or ``no_model`` and a null prediction.
    """
    folder = resolve_output_folder(spark, output)
    save_color_models(read_panel(spark, data_dir), folder / "models")
    feed = read_table(spark, data_dir, "assay_feed")
    return score_feed(feed, load_color_models(folder / "models"), folder)


def approx_feed_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every valid assay against the entire graded archive using approximate search.

    Both sides are large, so a small loss of recall is accepted. The model is saved with its
    inverted lists and probe settings, so ``apply_model`` can score later feeds without rebuilding
    the index.
    """
    folder = resolve_output_folder(spark, output)
    model = NeighborModel.fit(read_graded(spark, data_dir), WIDTH, DEFAULT_K)
    feed = read_table(spark, data_dir, "assay_feed")
    saved_model = model.approximate(valid_assays(feed), FEED_RECALL).save(
        folder / "model"
    )
    return apply_model(feed, NeighborModel.load(saved_model), folder)


def partial_vector_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score assays with missing features against the panel, using only their available features.

    Other jobs treat these assays as invalid. Returns each assay's prediction and the indices of
    its missing features.
    """
    is_missing = f"({sql_finite('get(features, i)')}) IS NOT TRUE"
    incomplete_assays = (
        read_table(spark, data_dir, "assay_feed")
        .filter((size("features") == WIDTH) & ~is_valid_vector(WIDTH))
        .selectExpr(
            "*",
            f"filter(sequence(0, {WIDTH - 1}), i -> {is_missing}) AS missing_features",
        )
        .filter(size("missing_features") < WIDTH)
    )
    model = NeighborModel.fit(read_panel(spark, data_dir), WIDTH, DEFAULT_K)
    return (
        predict_partial(
            model, deduplicate_assays(incomplete_assays, keep=["missing_features"])
        )
        .filter(has_neighbors())
        .selectExpr("id AS assay_id", "missing_features", "prediction")
    )


def ungraded_sample_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict grades for the archive's ungraded samples from its graded samples.

    Each row includes the neighbor IDs, their grade range and the distance to the farthest
    neighbor, to help assess the prediction's reliability.
    """
    samples = read_measured(spark, data_dir)
    model = NeighborModel.fit(samples.filter("label IS NOT NULL"), WIDTH, DEFAULT_K)
    return (
        model.predict(samples.filter("label IS NULL"))
        .filter(has_neighbors())
        .select(
            col("id").alias("sample_id"),
            "prediction",
            col("neighbors.id").alias("neighbor_ids"),
            array_min("neighbors.label").alias("min_quality"),
            array_max("neighbors.label").alias("max_quality"),
            farthest_distance().alias("farthest_distance"),
        )
    )


def consensus_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate individual taster grades into one quality score per assay.

    Returns the assays graded by at least three tasters, with the taster count and grade range.
    """
    return compute_median_grades(read_table(spark, data_dir, "taster_grades"))


def feed_accuracy_by_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the panel model's predictions against the consensus grades assigned later.

    Returns error metrics per laboratory. An outlier may indicate a difference in how that
    laboratory takes its measurements.
    """
    labels = consensus_grades(spark, data_dir).selectExpr(
        "assay_id AS id", "quality AS label"
    )
    labeled_assays = read_valid_assays(spark, data_dir, keep=["lab_id"]).join(
        labels, "id"
    )
    model = NeighborModel.fit(read_panel(spark, data_dir), WIDTH, DEFAULT_K)
    predictions = model.predict(labeled_assays, rebalance=False).filter(has_neighbors())
    return evaluate(predictions, ["lab_id"]).selectExpr(
        "lab_id", "row_count AS assays", "mae", "rmse", "accuracy"
    )
