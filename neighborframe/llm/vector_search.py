"""Approximate maximum inner product search using multi-index hashing.

Rows are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
indexes one shard's binary codes, retrieves all candidates within a Hamming radius of each query in
one block, and reranks them by exact inner product. Retrieval within the radius is exact, so results
do not depend on the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, pmod, row_number

from neighborframe.llm.binary_codes import (
    CODE_BITS,
    NUM_SUBSTRINGS,
    BinaryEncoder,
    MultiIndex,
)
from neighborframe.operators.batches import (
    column_to_matrix,
    column_to_numpy,
    to_single_batch,
)
from neighborframe.operators.small import hash_sample, create_local_df
from neighborframe.sources.shared import checkpoint_df

BLOCK_VALUES = 1 << 20
NUM_TUNING_QUERIES = 256

_QUERY_BATCH_SIZE = 256
_MATCH_SCHEMA = "query_id bigint, id bigint, score double, hamming int"


def nearest_by_inner_product(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    block_values: int = BLOCK_VALUES,
    sample_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Find each query's approximate ``k`` nearest neighbors by inner product.

    Both inputs contain ``id`` and ``vector``. Returns ``query_id``, ``id``, ``score``, ``hamming``
    and ``rank``. The rotation is fitted on a sample of ``sample_values`` vector components. The
    search radius is the smallest that achieves ``recall`` on up to ``NUM_TUNING_QUERIES`` queries,
    measured against a brute-force search of all rows. Queries with too few matches are retried with
    a larger radius, so each gets ``k`` rows, or all rows if fewer exist. The row with the query's
    own id is excluded, and ties go to the smaller id. ``block_values`` bounds per-task memory and
    does not affect the result.

    Null ids are dropped, as are vectors that are null, all zero, contain a null or non-finite
    component, or differ from the most common dimension in ``rows``. Duplicate ids keep the greatest
    vector. The result is empty if either input is empty, and other columns are ignored.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive and recall above 0 and at most 1")
    rows = checkpoint_df(_clean_vectors(rows))
    norm = expr("sqrt(aggregate(vector, 0d, (sum, x) -> sum + x * x))")
    width_stats = rows.groupBy(F.size("vector").alias("width"))
    width_stats = width_stats.agg(
        count("*").alias("size"), F.max(norm).alias("largest_norm")
    )
    stats = width_stats.orderBy(desc("size"), "width").first()
    if stats is None:
        return _best(create_local_df(rows.sparkSession, [], _MATCH_SCHEMA), k)
    rows = rows.filter(F.size("vector") == stats.width)
    queries = checkpoint_df(
        _clean_vectors(queries).filter(F.size("vector") == stats.width)
    )
    sample = _collect_sample(rows, math.ceil(sample_values / stats.width))
    encoder = BinaryEncoder.fit(column_to_matrix(sample, "vector"), stats.largest_norm)
    search = _ShardedSearch(
        rows, stats.size, encoder, k, math.ceil(block_values / stats.width)
    )
    return search.widening(
        queries, search.radius_for(_collect_sample(queries, NUM_TUNING_QUERIES), recall)
    )


@dataclass(frozen=True)
class _ShardedSearch:
    rows: DataFrame
    size: int
    coder: BinaryEncoder
    k: int
    block_rows: int

    def radius_for(self, tuning_queries: pa.RecordBatch, recall: float) -> int:
        """Return the smallest Hamming radius that achieves ``recall`` on ``tuning_queries``."""
        encoder, k = self.coder, self.k

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _nearest(
                    tuning_queries, batch, encoder, k, None
                ).to_batches()

        ground_truth = _best(self.rows.mapInArrow(brute_force_search, _MATCH_SCHEMA), k)
        radius_expr = f"percentile_disc({recall}) WITHIN GROUP (ORDER BY hamming)"
        return int(ground_truth.selectExpr(radius_expr).first()[0] or 0)

    def widening(self, queries: DataFrame, radius: int) -> DataFrame:
        """Search within ``radius``, expanding it for queries with fewer than k matches."""
        matches = checkpoint_df(self.within(queries, radius))
        complete_ids = matches.filter(col("rank") == self.k).selectExpr(
            "query_id AS id"
        )
        remaining = queries.join(complete_ids, "id", "left_anti")
        if radius >= CODE_BITS or remaining.isEmpty():
            return matches
        complete = matches.join(complete_ids.toDF("query_id"), "query_id", "left_semi")
        return complete.union(
            self.widening(checkpoint_df(remaining), radius + NUM_SUBSTRINGS)
        )

    def within(self, queries: DataFrame, radius: int) -> DataFrame:
        """Search every (query block, row shard) pair, emitting at most k rows per query for each."""
        encoder, k = self.coder, self.k

        def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
            return _nearest(
                to_single_batch(block), to_single_batch(shard), encoder, k, radius
            )

        def group_by_tile(df: DataFrame, hash_col: str, replica_col: str):
            hashed = df.withColumn(hash_col, pmod(F.hash("id"), lit(grid[hash_col])))
            replicated = hashed.withColumn(
                replica_col, expr(f"explode(sequence(0, {grid[replica_col] - 1}))")
            )
            return replicated.repartition(4 * math.prod(grid.values()), *grid).groupBy(
                *grid
            )

        sizes = {"block": queries.count(), "shard": self.size}
        grid = {name: size // self.block_rows + 1 for name, size in sizes.items()}
        tiles = group_by_tile(queries, "block", "shard").cogroup(
            group_by_tile(self.rows, "shard", "block")
        )
        return _best(tiles.applyInArrow(search_tile, _MATCH_SCHEMA), k)


def _nearest(
    queries: pa.RecordBatch,
    rows: pa.RecordBatch,
    encoder: BinaryEncoder,
    k: int,
    radius: int | None,
) -> pa.Table:
    """Return each query's top ``k`` rows within ``radius``, or among all rows if it is None."""
    results = [
        (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0),
            np.empty(0, np.int32),
        )
    ]
    if len(queries) and len(rows):
        ids = column_to_numpy(rows, "id")
        vectors = column_to_matrix(rows, "vector")
        query_vectors = column_to_matrix(queries, "vector")
        codes = encoder.row_codes(vectors)
        query_codes = encoder.query_codes(query_vectors)
        candidate_masks = _retrieve_candidates(query_codes, codes, radius)
        for query_id, query, code, candidates in zip(
            column_to_numpy(queries, "id"), query_vectors, query_codes, candidate_masks
        ):
            candidates = np.flatnonzero(candidates & (ids != query_id))
            # Unlike matmul, einsum sums every row in the same order, so identical vectors tie.
            scores = np.einsum("ij,j->i", vectors.take(candidates, axis=0), query)
            top_k = _top_k_indices(scores, ids[candidates], k)
            distances = np.bitwise_count(codes[candidates[top_k]] ^ code)
            results.append(
                (
                    np.full(len(top_k), query_id),
                    ids[candidates[top_k]],
                    scores[top_k],
                    distances,
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "id", "score", "hamming"]
    )


def _retrieve_candidates(
    query_codes: np.ndarray, codes: np.ndarray, radius: int | None
) -> Iterator[np.ndarray]:
    if radius is None:
        yield from np.broadcast_to(True, (len(query_codes), len(codes)))
        return
    index = MultiIndex(codes)
    for start in range(0, len(query_codes), _QUERY_BATCH_SIZE):
        yield from index.within(query_codes[start : start + _QUERY_BATCH_SIZE], radius)


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    kth_score = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    candidates = np.flatnonzero(scores >= kth_score)
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]


def _best(matches: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
    return matches.withColumn("rank", row_number().over(window)).filter(f"rank <= {k}")


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "bigint(id) AS id", "CAST(vector AS array<double>) AS vector"
    )
    is_valid_vector = (
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
    )
    valid_df = typed_df.filter(f"id IS NOT NULL AND {is_valid_vector}")
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def _collect_sample(df: DataFrame, num_rows: int) -> pa.RecordBatch:
    return to_single_batch(hash_sample(df, "id", num_rows).toArrow())
