"""Job that evaluates a grid of model configurations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col, count, expr, lit, when

from neighborframe.functions.cleaning import clean_color
from neighborframe.functions.neighbors import pooled_mean_label
from neighborframe.operators.holdout import (
    find_group_split_points,
    parts_from_split_points,
    train_size,
)
from neighborframe.operators.labeling import repartition_across_cores, fingerprint
from neighborframe.operators.metrics import regression_aggregates
from neighborframe.operators.prediction import attach_labels, deduplicate_vectors
from neighborframe.operators.scaling import (
    FeatureRanges,
    fit_ranges_by_key,
    scale_by_key,
)
from neighborframe.operators.search import NeighborIndex, Parts, View, seen_through
from neighborframe.operators.small import create_local_df
from neighborframe.sources.folders import Folder, resolve_output_folder
from neighborframe.sources.records import read_graded
from neighborframe.sources.shared import checkpoint_df
from neighborframe.sources.tables import read_table
from neighborframe.wine import WIDTH

__all__ = ["config_grid_evaluation"]

CONFIGS_PER_SEARCH = 24

_RESULTS = "config_id bigint, status string, test_rows bigint, mae double, rmse double"
_IS_VALID = f"""
    color IS NOT NULL AND pooled IS NOT NULL AND k >= 1
    AND train_fraction > 0 AND train_fraction < 1
    AND size(feature_indices) > 0
    AND size(array_intersect(feature_indices, sequence(0, {WIDTH - 1}))) = size(feature_indices)
"""


def evaluate_configs(
    configs_df: DataFrame, samples_df: DataFrame, output: Folder
) -> DataFrame:
    """Evaluate configs on labeled vectors with a ``color``, returning one row per ``config_id``.

    Configs are evaluated and saved in batches. A later call with the same ``output`` resumes,
    evaluating only the configs that have no saved result.
    """
    output.claim(input=fingerprint(samples_df))
    results_folder = output / "results"
    configs_df = configs_df.withColumns(
        {"valid": expr(_IS_VALID), "color": clean_color()}
    )
    samples_df = samples_df.withColumn("color", clean_color())
    results_df = (
        results_folder.read_parts()
        if results_folder.versions()
        else create_local_df(output.spark, [], _RESULTS)
    )
    while True:
        pending_df = configs_df.join(results_df, "config_id", "left_anti").orderBy(
            "color", "config_id"
        )
        chunk = pending_df.take(CONFIGS_PER_SEARCH)
        if not chunk:
            return results_df
        results_folder.write(_evaluate_chunk(chunk, samples_df))
        results_df = results_folder.read_parts()


def config_grid_evaluation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate every user-requested model config on the archive.

    Returns one row per config. Its ``status`` is ``ok`` if error metrics were computed, ``invalid``
    if the config fails validation, or ``empty`` if its train or test set is empty.
    """
    return evaluate_configs(
        read_table(spark, data_dir, "model_configs"),
        read_graded(spark, data_dir, keep=["color"]),
        resolve_output_folder(spark, output),
    )


def _evaluate_chunk(chunk: Sequence[Row], samples_df: DataFrame) -> DataFrame:
    statuses = [
        (config.config_id, "empty" if config.valid else "invalid") for config in chunk
    ]
    default_status_df = create_local_df(
        samples_df.sparkSession, statuses, "config_id bigint, status string"
    )
    metrics_df = _evaluate_config_batch(
        [config for config in chunk if config.valid], samples_df
    )
    return default_status_df.join(metrics_df, "config_id", "left").withColumn(
        "status", expr("if(test_rows IS NULL, status, 'ok')")
    )


def _evaluate_config_batch(configs: Sequence[Row], samples_df: DataFrame) -> DataFrame:
    """Compute error metrics for configs with train and test rows, each as a ``View`` with its own k."""
    spark = samples_df.sparkSession
    samples_df = samples_df.filter(
        col("color").isin([config.color for config in configs])
    )
    ranges = fit_ranges_by_key(samples_df, WIDTH, "color")
    row_counts = {color: color_ranges.rows for color, color_ranges in ranges.items()}
    config_splits = [
        (c, train_size(row_counts.get(c.color, 0), c.train_fraction)) for c in configs
    ]
    config_splits = [
        (c, n_train)
        for c, n_train in config_splits
        if 0 < n_train < row_counts[c.color]
    ]
    if not config_splits:
        return create_local_df(spark, [], _RESULTS).drop("status")

    parts, part_starts = _partition_by_color(
        samples_df, row_counts, {(c.color, n_train) for c, n_train in config_splits}
    )
    views, test_parts = [], []
    for config, n_train in config_splits:
        start_by_part = {
            part: start
            for part, (color, start) in enumerate(part_starts)
            if color == config.color
        }
        view_params = (len(views), config.config_id, config.k, config.pooled)
        test_parts += [
            (part, *view_params)
            for part in start_by_part
            if start_by_part[part] >= n_train
        ]
        train_parts = [part for part in start_by_part if start_by_part[part] < n_train]
        views.append(View(config.feature_indices, parts=train_parts, k=config.k))
    test_parts_df = create_local_df(
        spark, test_parts, "part int, view int, config_id long, k int, pooled boolean"
    )

    shape = FeatureRanges.spanning(ranges.values(), WIDTH).shape
    scalers = {color: color_ranges.scaler for color, color_ranges in ranges.items()}
    scaled_df = checkpoint_df(
        scale_by_key(
            repartition_across_cores(samples_df, shape), WIDTH, "color", scalers
        )
    )
    test_df = seen_through(
        scaled_df.join(broadcast(test_parts_df), parts.number == col("part")), views
    )
    distinct_vectors_df = deduplicate_vectors(test_df, ["view", "k", "pooled"])
    predictions_df = (
        NeighborIndex(scaled_df, shape=shape, parts=parts)
        .nearest(distinct_vectors_df, max(view.k for view in views), views=views)
        .withColumn("prediction", pooled_mean_label("k", "if(pooled, copies, 1)"))
    )
    return (
        attach_labels(predictions_df, test_df, ["view", "features"])
        .groupBy("config_id")
        .agg(count("*").alias("test_rows"), *regression_aggregates("mae", "rmse"))
    )


def _partition_by_color(
    samples_df: DataFrame, row_counts: Mapping[str, int], splits: set[tuple[str, int]]
) -> tuple[Parts, list[tuple[str, int]]]:
    """Split each color's rows at ``splits``; return the parts and each one's color and start offset."""
    split_requests = [
        (color, row_counts[color], position) for color, position in sorted(splits)
    ]
    split_points = find_group_split_points(samples_df, "color", split_requests)
    part_number = lit(None)
    part_sizes = []
    part_starts = []
    for color, row_count in row_counts.items():
        color_points = [
            point
            for (split_color, _, _), point in zip(split_requests, split_points)
            if split_color == color
        ]
        parts = parts_from_split_points(color_points, row_count)
        part_number = when(
            col("color") == color, parts.number + len(part_starts)
        ).otherwise(part_number)
        part_sizes += parts.sizes
        part_starts += [(color, 0), *((color, point.rows) for point in color_points)]
    return Parts(part_number, part_sizes), part_starts
