"""Search a large train set for a few queries without materializing or shuffling all of it."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from neighborframe.operators.batches import append_column, to_single_batch
from neighborframe.operators.labeling import TableShape, compute_shape
from neighborframe.operators.search.broadcast import fits_broadcast
from neighborframe.operators.search.index import NeighborIndex
from neighborframe.operators.search.probes import KnnProbe
from neighborframe.sources.shared import checkpoint_df

# A query set counts as small if it requests at most this many neighbors in total.
MOST_NEIGHBORS = 20_000
ROWS_PER_SIFT = 200_000


def nearest_for_few(
    queries: DataFrame, train: DataFrame, k: int, shape: TableShape | None = None
) -> DataFrame:
    """Compute ``NeighborIndex(train).nearest(queries, k)`` with a fast path for small query sets.

    The fast path broadcasts the queries and keeps only each partition's ``k`` nearest per query.
    """
    shape = shape or compute_shape(train)
    if not fits_broadcast(train.sparkSession, shape):
        query_vectors = (
            queries.select("features").limit(MOST_NEIGHBORS // k + 1).toArrow()
        )
        if query_vectors.num_rows * k <= MOST_NEIGHBORS:
            train = checkpoint_df(
                _select_candidates(train, to_single_batch(query_vectors), k)
            )
            shape = None
    return NeighborIndex(train, shape=shape).nearest(queries, k)


def _select_candidates(
    train: DataFrame, query_vectors: pa.RecordBatch, k: int
) -> DataFrame:
    broadcast_queries = train.sparkSession.sparkContext.broadcast(query_vectors)
    probe = KnnProbe(k, "euclidean")

    def filter_top_k(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = to_single_batch(pa.Table.from_batches(batches))
        results = append_column(
            broadcast_queries.value, "found", probe.prepare(rows), probe.step
        )
        neighbor_ids = [batch["found"].flatten().field("id") for batch in results]
        return rows.filter(
            pc.is_in(rows["id"], pa.chunked_array(neighbor_ids, rows["id"].type))
        )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > ROWS_PER_SIFT:
                buffer = [filter_top_k(buffer)]
        if sum(map(len, buffer)):
            yield filter_top_k(buffer)

    train_df = train.select("id", "features", "label")
    return train_df.mapInArrow(scan_partition, train_df.schema)
