"""Incremental model training from a stream of labeled rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from neighborframe.functions.neighbors import (
    farthest_distance,
    has_neighbors,
    mean_label,
    merge_neighbors,
)
from neighborframe.operators.labeling import TableShape
from neighborframe.operators.ordering import (
    RankQuery,
    compute_order_statistics,
    with_row_index,
)
from neighborframe.operators.scaling import Scaler, fit_ranges
from neighborframe.operators.search import NeighborIndex, nearest_for_few
from neighborframe.sources.folders import Folder, resolve_output_folder
from neighborframe.sources.records import filter_graded_samples, measured, read_graded
from neighborframe.sources.tables import read_table, stream_table
from neighborframe.streaming.history import TrainingHistory
from neighborframe.streaming.running import start
from neighborframe.wine import DEFAULT_K, WIDTH

__all__ = ["stream_neighbor_updates", "stream_test_then_train"]

# Size of the first span of rows searched together. Each later span ends at twice the previous end.
FIRST_SPAN_ROWS = 32_768
# Cap the rows per training step so that a restart during a large backlog loses little progress.
STEP_ROWS = 1_000_000_000


def start_neighbor_updates(
    train: DataFrame,
    queries: DataFrame,
    k: int,
    output: Folder,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain each static query's ``k`` nearest training rows in the ``neighbors`` table.

    Each batch searches only the new rows and merges the nearest into the stored neighbor lists.
    """
    table = output / "neighbors"

    def update_neighbors(batch_df: DataFrame, number: int) -> None:
        neighbors_df = nearest_for_few(queries, batch_df, k)
        if number:
            previous_df = (
                table.versions(number - 1)[0]
                .read()
                .selectExpr("id", "neighbors AS known")
            )
            neighbors_df = neighbors_df.join(previous_df, "id", "left").withColumn(
                "neighbors", merge_neighbors("neighbors", "known", k)
            )
        current_df = neighbors_df.filter(has_neighbors()).select("id", "neighbors")
        table.write(current_df.withColumn("prediction", mean_label(k)), number=number)

    return start(train, output, update_neighbors, trigger_interval)


def start_test_then_train(
    rows: DataFrame,
    width: int,
    k: int,
    output: Folder,
    trigger_interval: str | None = None,
    backlog: int = 0,
) -> StreamingQuery:
    """Predict each labeled vector from all rows with a lower id, then append it to ``train``.

    Batches are staged in ``arrived``. The first ``backlog`` rows may arrive in any order, because
    training waits for all of them. Rows within any later batch may also be unordered. A row that
    arrives after a higher id has been processed fails the query, because predictions already
    written should have used it.
    """
    return start(
        rows,
        output,
        _TestThenTrainHandler(output, width, k, backlog).take,
        trigger_interval,
    )


def stream_neighbor_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each panel wine's nearest graded samples from the sample stream.

    Returns each panel wine's current neighbors and predicted grade.
    """
    folder = resolve_output_folder(spark, output)
    panel, scaler = _read_panel_and_fit_scaler(spark, data_dir)
    samples = scaler.apply(
        filter_graded_samples(stream_table(spark, data_dir, "wine_samples"))
    )
    start_neighbor_updates(
        samples, scaler.apply(panel), DEFAULT_K, folder
    ).awaitTermination()
    current_df = (folder / "neighbors").read()
    return current_df.select(
        col("id").alias("panel_id"),
        col("neighbors.id").alias("neighbor_ids"),
        farthest_distance().alias("farthest_distance"),
        "prediction",
    )


def stream_test_then_train(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run prequential evaluation: predict each graded sample before training on it.

    Returns each sample's prediction and the training set size at that point. Files that exist at
    startup may contain the samples in any order.
    """
    folder = resolve_output_folder(spark, output)
    _, scaler = _read_panel_and_fit_scaler(spark, data_dir)
    samples = scaler.apply(
        filter_graded_samples(stream_table(spark, data_dir, "wine_samples"))
    )
    backlog = read_graded(spark, data_dir).count()
    start_test_then_train(
        samples, WIDTH, DEFAULT_K, folder, backlog=backlog
    ).awaitTermination()
    predictions = (folder / "predictions").read_parts()
    return predictions.withColumnsRenamed({"id": "sample_id", "label": "quality"})


class _TrainingProgress(NamedTuple):
    """Training progress so far, and the first staged part that may contain unprocessed rows."""

    steps: int = 0
    rows: int = 0
    last_id: int | None = None
    first_part: int = 0


class _TestThenTrainHandler:
    """Batch handler for ``start_test_then_train``. Writing its training rows commits a step."""

    def __init__(self, output: Folder, width: int, k: int, backlog: int):
        self.output = output
        self.width = width
        self.k = k
        self.backlog = backlog
        self.staged = output / "arrived"
        self.train = output / "train"
        self.done = _TrainingProgress(
            **self.train.latest().settings if self.train.versions(0) else {}
        )

    def take(self, batch_df: DataFrame, number: int) -> None:
        staged_count = self._stage(batch_df, number)
        while staged_count >= self.backlog and (
            self.done.rows < staged_count or not self.done.steps
        ):
            self._learn(staged_count - self.done.rows, last_part=number)

    def _stage(self, batch_df: DataFrame, number: int) -> int:
        """Stage a batch unless it is already staged, and return the cumulative row count."""
        if not self.staged.versions(number):
            row_count, first_id = batch_df.selectExpr("count(*)", "min(id)").first()
            if row_count and self.done.rows and first_id <= self.done.last_id:
                raise ValueError(
                    f"row {first_id} arrived after row {self.done.last_id}"
                )
            row_count += (
                self.staged.versions(number - 1)[0].settings["rows"] if number else 0
            )
            self.staged.write(batch_df, {"rows": row_count}, number)
        return self.staged.versions(number)[0].settings["rows"]

    def _learn(self, pending_count: int, last_part: int) -> None:
        """Score the pending rows with the lowest ids and append them to the training history."""
        progress = self.done
        step_size = min(pending_count, STEP_ROWS)
        parts = [
            self.staged.versions(n)[0]
            for n in range(progress.first_part, last_part + 1)
        ]
        pending_df = self.output.spark.read.schema(parts[0].schema).parquet(
            *(p.path for p in parts)
        )
        if progress.rows:
            pending_df = pending_df.filter(col("id") > progress.last_id)
        (last_id,) = compute_order_statistics(
            pending_df, [RankQuery(col("id"), step_size - 1, pending_count)]
        )
        indexed_df = with_row_index(
            pending_df.filter(col("id") <= lit(last_id)), ["id"]
        )

        history = TrainingHistory.open(self.train, pending_df, self.width)
        neighbors_df = _find_preceding_neighbors(
            indexed_df, TableShape(step_size, self.width), self.k
        )
        predictions = (
            history.improve(neighbors_df, self.k) if progress.rows else neighbors_df
        ).select(
            "id",
            "label",
            (col("row_idx") + progress.rows).alias("train_rows"),
            mean_label(self.k).alias("prediction"),
        )
        (self.output / "predictions").write(predictions, number=progress.steps)
        first_part = (
            last_part + 1 if step_size == pending_count else progress.first_part
        )
        self.done = _TrainingProgress(
            progress.steps + 1, progress.rows + step_size, last_id, first_part
        )
        history.append(indexed_df, progress.steps, self.done._asdict())


def _find_preceding_neighbors(
    indexed_df: DataFrame, shape: TableShape, k: int
) -> DataFrame:
    """Find each row's ``k`` nearest neighbors among the preceding rows of the same step.

    Rows are grouped into spans by row index, and each span is searched against all rows up to its
    end. After the first span, at least half of those candidates precede every row in the span, so
    the search radius stays small even early in a very large step.
    """
    span_ends = [FIRST_SPAN_ROWS]
    while span_ends[-1] < shape.rows:
        span_ends.append(2 * span_ends[-1])
    later_span_ends = F.filter(
        lit(span_ends).cast("array<bigint>"), lambda end: end > col("row_idx")
    )
    index = NeighborIndex(
        indexed_df.withColumn("span", explode(later_span_ends)),
        ["span"],
        TableShape(sum(min(end, shape.rows) for end in span_ends), shape.width),
    )
    queries = indexed_df.withColumn("span", array_min(later_span_ends))
    return index.nearest(queries, k, below=col("id"))


def _read_panel_and_fit_scaler(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Scaler]:
    panel = measured(read_table(spark, data_dir, "panel_wines"), "panel_id")
    return panel, fit_ranges(panel, WIDTH).scaler
