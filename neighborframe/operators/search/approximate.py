"""Approximate IVF search: k-means inverted lists, multi-probe queries and recall calibration.

A query's candidates are the rows in the lists it probes, ranked by exact distance. Lists and probes
depend only on the data, so the result is the same whether the lists are broadcast or joined on
list id.
"""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import LongType, StructField

from neighborframe.operators.batches import (
    append_column_by_group,
    column_to_matrix,
    to_single_batch,
)
from neighborframe.operators.labeling import TableShape, compute_shape
from neighborframe.operators.search.cells import (
    SortedCellIndex,
    get_rows_per_cell,
    limit_duplicate_vectors,
)
from neighborframe.operators.search.index import NeighborIndex
from neighborframe.operators.search.lists import InvertedLists
from neighborframe.operators.search.probes import KnnProbe
from neighborframe.operators.search.shortlist import nearest_for_few
from neighborframe.operators.search.tiles import search_tiles
from neighborframe.operators.search.tree import SplitTree
from neighborframe.operators.search.views import View
from neighborframe.operators.small import hash_sample, materialize_summary
from neighborframe.sources.shared import checkpoint_df

LIST_COL = "_region"
MAX_LISTS = 4096
NUM_TUNING_QUERIES = 300

_SAMPLES_PER_LIST = 48
_SAMPLES_PER_NEIGHBOR = 2
_NUM_STANDARD_ERRORS = 3


class ListIndex(NeighborIndex):
    """A ``NeighborIndex`` that searches only the inverted lists that a query probes.

    Stored output of ``assign_ivf_lists`` is used as is, and only the probed lists are read.
    """

    def __init__(
        self, train: DataFrame, lists: InvertedLists, shape: TableShape | None = None
    ):
        super().__init__(train, shape=shape)
        self._lists = lists
        self._stored = train if LIST_COL in train.columns else None

    def _search_broadcast(self, queries: DataFrame, probe: KnnProbe) -> DataFrame:
        return super()._search_broadcast(queries, replace(probe, lists=self._lists))

    def _search_cells(self, queries: DataFrame, probe: KnnProbe) -> DataFrame:
        assigned_df = self._stored
        if assigned_df is None:
            assigned_df = checkpoint_df(
                assign_ivf_lists(self._train, self._lists, probe.k)
            )
        rows_per_list = self.shape.rows // len(self._lists.centers)
        cells_per_list = (
            rows_per_list // get_rows_per_cell(assigned_df.sparkSession) + 1
        )
        cell_index = SortedCellIndex(
            assigned_df, _IvfRouter(self._lists), (), self.shape, cells_per_list
        )
        return search_tiles(cell_index, queries, replace(probe, lists=self._lists))


def fit_lists(
    train: DataFrame, k: int, probes: int = 1, shape: TableShape | None = None
) -> InvertedLists:
    """Fit inverted lists by running k-means on a sample selected by id hash.

    The number of lists grows with the square root of the row count, which balances the cost of
    selecting lists against scanning them, and with the square root of the dimension, since
    higher-dimensional vectors need more probes.
    """
    shape = shape or compute_shape(train)
    num_lists = min(math.isqrt(shape.rows * shape.width // 32) + 1, MAX_LISTS)
    sample_df = hash_sample(train, "id", num_lists * _SAMPLES_PER_LIST, shape.rows)
    sample = to_single_batch(sample_df.select("features").toArrow())
    points = column_to_matrix(sample) if sample.num_rows else np.zeros((1, shape.width))
    return InvertedLists.around(points, num_lists, k * _SAMPLES_PER_NEIGHBOR, probes)


def calibrated_lists(
    train: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float,
    shape: TableShape | None = None,
) -> InvertedLists:
    """Run ``fit_lists`` and select the fewest probes that reliably reach the target ``recall``.

    Ground truth comes from an exact search for up to ``NUM_TUNING_QUERIES`` distinct queries. Their
    mean recall must exceed the target by three standard errors, so fewer queries mean more probes.
    """
    lists = fit_lists(train, k, shape=shape)
    distinct_queries = queries.select("id", "features").dropDuplicates(["id"])
    tuning_queries = materialize_summary(
        hash_sample(distinct_queries, "id", NUM_TUNING_QUERIES)
    )
    ground_truth = nearest_for_few(tuning_queries, train, k, shape).selectExpr(
        "id AS trial", "features AS asked", "explode(neighbors.id) AS id"
    )
    pairs = to_single_batch(
        train.select("id", "features").join(broadcast(ground_truth), "id").toArrow()
    )
    if not pairs.num_rows:
        return replace(lists, probes=len(lists.centers))
    _, first_idx, query_idx = np.unique(
        pairs["trial"], return_index=True, return_inverse=True
    )
    list_ranks = np.argsort(
        np.concatenate(list(lists.ranked(column_to_matrix(pairs, "asked")[first_idx]))),
        axis=1,
    )
    hits = np.zeros(list_ranks.shape)
    np.add.at(
        hits,
        (query_idx, list_ranks[query_idx, lists.leaf_of(column_to_matrix(pairs))]),
        1,
    )
    recalls = hits.cumsum(axis=1) / hits.sum(axis=1, keepdims=True)
    lower_bound = recalls.mean(axis=0) - _NUM_STANDARD_ERRORS * recalls.std(
        axis=0
    ) / math.sqrt(len(recalls))
    return replace(lists, probes=int(np.argmax(lower_bound >= recall)) + 1)


def assign_ivf_lists(train: DataFrame, lists: InvertedLists, k: int) -> DataFrame:
    """Add each row's list id, dropping duplicates that a top-``k`` search can never return."""
    return _IvfRouter(lists).locate(
        limit_duplicate_vectors(train, (), lists.centers.shape[1], k)
    )


class _IvfRouter:
    """Routes rows and queries like ``RegionMap`` and ``RegionRouter``, using lists as regions."""

    def __init__(self, lists: InvertedLists):
        self._lists = lists
        tree, _ = SplitTree.grow(lists.centers, 1)
        self._ranks = tree.leaf_ranks()[tree.leaf_of(lists.centers)]

    def locate(self, vectors: DataFrame) -> DataFrame:
        def assign_list_ids(batch: pa.RecordBatch) -> pa.Array:
            return pa.array(self.homes((), batch))

        return append_column_by_group(
            vectors, (), StructField(LIST_COL, LongType()), lambda _: assign_list_ids
        )

    def guide(self, spark: SparkSession) -> _IvfRouter:
        return self

    def homes(
        self, key: tuple, queries: pa.RecordBatch, view: View | None = None
    ) -> np.ndarray:
        return self._lists.leaf_of(column_to_matrix(queries))

    def reached(
        self,
        key: tuple,
        queries: pa.RecordBatch,
        view: View | None,
        radii: np.ndarray,
        metric: str,
    ) -> np.ndarray:
        return np.flatnonzero(
            np.bincount(self._lists.probed(column_to_matrix(queries))[1])
        )

    def ranks(self, key: tuple, regions: np.ndarray) -> np.ndarray:
        return self._ranks[regions]
