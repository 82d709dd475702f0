"""Streaming jobs that score assays and join the predictions with taster grades."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from neighborframe.functions.cleaning import MICROS_PER_HOUR, clean_color
from neighborframe.functions.vectors import is_valid_vector
from neighborframe.models.neighbor import ModelSet, NeighborModel
from neighborframe.operators.keyed import deduplicate_by_key
from neighborframe.plans.scoring import is_valid_grade, get_unscorable_assays
from neighborframe.sources.folders import Folder, resolve_output_folder
from neighborframe.sources.partitions import PartitionedTable
from neighborframe.sources.records import read_panel
from neighborframe.sources.shared import checkpoint_df
from neighborframe.sources.tables import stream_table
from neighborframe.streaming.running import start
from neighborframe.wine import COLORS, DEFAULT_K, WIDTH

__all__ = ["stream_feed_scoring", "stream_late_grade_join"]

# A grade matches an assay only if it is given within two weeks after the measurement.
TASTING_WINDOW_WEEKS = 2

_MICROS_PER_WEEK = 7 * 24 * MICROS_PER_HOUR


def start_scoring(
    feed: DataFrame,
    models: ModelSet,
    output: Folder,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate assays and append each to ``predictions``, or to ``quarantine`` if unscorable."""

    def score_batch(assays: DataFrame, batch_id: int) -> None:
        (output / "quarantine").write(
            get_unscorable_assays(assays, models), number=batch_id
        )
        queries = assays.select("assay_id", "features", clean_color().alias("color"))
        predictions = (
            models.predict(queries, rebalance=False)
            .filter("status = 'scored'")
            .selectExpr(
                "assay_id",
                "prediction",
                "neighbors[0].id AS nearest_panel_id",
                "neighbors[0].distance AS nearest_distance",
            )
        )
        (output / "predictions").write(predictions, number=batch_id)

    return start(
        deduplicate_by_key(feed, ["assay_id"]), output, score_batch, trigger_interval
    )


def start_grade_join(
    feed: DataFrame,
    grades: DataFrame,
    model: NeighborModel,
    output: Folder,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Join grades to their assays' predictions in either arrival order, appending to ``pairs``.

    Both sides are stored in the ``predictions`` and ``grades`` tables, partitioned by week, and a
    batch reads only the earlier rows in partitions that it can match. A stream-stream join would
    keep all grades for a hot key in one task's state, whereas adaptive query execution can split
    skewed partitions in these batch joins.
    """
    predictions_table = PartitionedTable(output / "predictions", "week")
    grades_table = PartitionedTable(output / "grades", "week")
    assays = feed.filter(is_valid_vector(WIDTH)).selectExpr(
        "assay_id", "features", "unix_micros(measured_at) AS micros"
    )
    valid_grades = grades.filter(is_valid_grade()).selectExpr(
        "assay_id", "grade_id", "taster_id", "grade", "unix_micros(graded_at) AS micros"
    )
    events = assays.unionByName(valid_grades, allowMissingColumns=True).filter(
        "micros IS NOT NULL"
    )

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.withColumn("week", _week_index())
        new_predictions = model.predict(
            batch_df.filter("grade_id IS NULL"), rebalance=False
        )
        new_predictions = checkpoint_df(
            new_predictions.select("assay_id", "micros", "prediction", "week")
        )
        new_grades = batch_df.filter("grade_id IS NOT NULL").drop("features")
        predictions_table.append(new_predictions, batch_id)
        grades_table.append(new_grades, batch_id)
        weeks = batch_df.selectExpr(
            "collect_set(week) FILTER (WHERE grade_id IS NOT NULL) AS tasted",
            "collect_set(week) FILTER (WHERE grade_id IS NULL) AS scored",
        ).first()
        prior_predictions = predictions_table.read(
            _get_window_weeks(weeks.tasted, -1), before=batch_id
        )
        prior_grades = grades_table.read(
            _get_window_weeks(weeks.scored, 1), before=batch_id
        )
        candidate_grades = new_grades.drop("week").unionByName(prior_grades)
        pairs = join_grades_in_window(candidate_grades, new_predictions).union(
            join_grades_in_window(new_grades, prior_predictions)
        )
        (output / "pairs").write(pairs, number=batch_id)

    return start(
        deduplicate_by_key(events, ["assay_id", "grade_id"]),
        output,
        join_batch,
        trigger_interval,
    )


def join_grades_in_window(grades: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join grades to predictions on ``assay_id``, keeping those within the tasting window."""
    return (
        grades.join(predictions.withColumnRenamed("micros", "measured"), "assay_id")
        .filter(
            f"micros - measured BETWEEN 0 AND {TASTING_WINDOW_WEEKS * _MICROS_PER_WEEK}"
        )
        .select("grade_id", "assay_id", "taster_id", "grade", "prediction")
    )


def stream_feed_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the assay stream against the panel wines of the same color.

    Returns one row per distinct scored assay, with its prediction and nearest panel wine.
    """
    folder = resolve_output_folder(spark, output)
    panel = read_panel(spark, data_dir)
    models_by_color = {
        color: NeighborModel.fit(panel.filter(col("color") == color), WIDTH, DEFAULT_K)
        for color in COLORS
    }
    feed = stream_table(spark, data_dir, "assay_feed")
    start_scoring(feed, ModelSet("color", models_by_color), folder).awaitTermination()
    return (folder / "predictions").read_parts()


def stream_late_grade_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the stream of taster grades with the predictions for the assay stream.

    Returns one row per grade given within two weeks of the measurement, for live error tracking.
    """
    folder = resolve_output_folder(spark, output)
    model = NeighborModel.fit(read_panel(spark, data_dir), WIDTH, DEFAULT_K)
    feed, grades = (
        stream_table(spark, data_dir, name) for name in ("assay_feed", "taster_grades")
    )
    start_grade_join(feed, grades, model, folder).awaitTermination()
    return (folder / "pairs").read_parts()


def _week_index() -> Column:
    return expr(f"(micros - pmod(micros, {_MICROS_PER_WEEK})) div {_MICROS_PER_WEEK}")


def _get_window_weeks(weeks: Iterable[int], direction: int) -> set[int]:
    """Expand ``weeks`` by the tasting window, either backward (-1) or forward (1)."""
    return {
        week + direction * offset
        for week in weeks
        for offset in range(TASTING_WINDOW_WEEKS + 1)
    }
