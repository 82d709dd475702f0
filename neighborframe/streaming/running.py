"""Helpers for starting streaming queries and writing their micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from neighborframe.sources.folders import Folder
from neighborframe.sources.shared import is_local

BatchHandler = Callable[[DataFrame, int], None]

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def start(
    stream_df: DataFrame,
    output: Folder,
    batch_handler: BatchHandler,
    trigger_interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each micro-batch and its batch id.

    After a failure Spark replays the batch with the same id, so handlers key their writes on it to
    stay idempotent. With a ``trigger_interval`` such as ``"1 minute"`` the query keeps running;
    otherwise it stops after processing all available data.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # State is only committed once the whole batch is read, which a handler may skip on replay.
            batch_df.write.format("noop").mode("append").save()
            batch_handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    with _local_state_partitions(stream_df.sparkSession):
        return (
            stream_df.writeStream.outputMode(mode)
            .option("checkpointLocation", (output / "progress").path)
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(process_cached_batch)
            .start()
        )


def start_summary_stream(
    summary_df: DataFrame,
    output: Folder,
    table_name: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Write a streaming aggregate as a new version of ``table_name`` after each micro-batch."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        (output / table_name).write(batch_df, number=batch_id)

    return start(summary_df, output, write_batch, trigger_interval, mode="complete")


@contextmanager
def _local_state_partitions(spark: SparkSession) -> Iterator[None]:
    """In local mode, use one state partition per core unless shuffle partitions are configured.

    The overhead of Spark's default 200 partitions would dominate the runtime, and streaming queries
    never coalesce them.
    """
    if not is_local(spark) or spark.conf.get(_PARTITIONS_SETTING, None):
        yield
        return
    spark.conf.set(_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_PARTITIONS_SETTING)
