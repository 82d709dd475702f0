"""Search over a train set that is small enough to broadcast to every task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from neighborframe.operators.batches import (
    Worker,
    append_column_by_group,
    group_rows,
    to_single_batch,
)
from neighborframe.operators.labeling import TableShape
from neighborframe.operators.search.probes import Probe

BROADCAST_BYTES_SETTING = "spark.neighborframe.broadcastBytes"
_BROADCAST_BYTES = 32 << 20


def fits_broadcast(
    spark: SparkSession, shape: TableShape, keys: Sequence[str] = ()
) -> bool:
    """Check whether the features, two extra numeric columns and keys fit the broadcast limit."""
    max_bytes = int(spark.conf.get(BROADCAST_BYTES_SETTING, str(_BROADCAST_BYTES)))
    return shape.rows * (shape.width + 2 + len(keys)) * 8 <= max_bytes


class BroadcastRows:
    """Train rows that satisfy ``fits_broadcast``, broadcast once to every executor."""

    def __init__(self, train: DataFrame, keys: Sequence[str]):
        batch = to_single_batch(train.toArrow())
        batches_by_key = {
            key: batch.take(indices) for key, indices in group_rows(batch, keys).items()
        }
        self._keys = list(keys)
        self._groups = train.sparkSession.sparkContext.broadcast(batches_by_key)

    def search(self, queries: DataFrame, probe: Probe) -> DataFrame:
        """Add the probe's result column to ``queries`` without repartitioning them."""
        broadcast_groups = self._groups

        def create_worker(key: tuple) -> Worker:
            train = broadcast_groups.value.get(key)
            return probe.without_train if train is None else probe.prepare(train)

        return append_column_by_group(
            queries, self._keys, probe.field, create_worker, probe.step
        )


def repartition_queries(queries: DataFrame, num_views: int = 0) -> DataFrame:
    """Repartition the queries evenly, since they cost far more than their size in bytes suggests.

    Uses one partition per core, or the configured number of shuffle partitions if that is higher.
    With multiple views, each partition gets only a few views and is sorted by view, because a task
    has to index the train rows separately for each one.
    """
    spark = queries.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    num_partitions = max(spark.sparkContext.defaultParallelism, shuffle_partitions)
    if not num_views:
        return queries.repartition(num_partitions)
    bucket_expr = (
        f"bigint(view) * {num_partitions} + pmod(xxhash64(features), {num_partitions})"
    )
    partitioned_df = queries.repartitionById(
        num_partitions, expr(f"int(({bucket_expr}) div {num_views})")
    )
    return partitioned_df.sortWithinPartitions("view")
