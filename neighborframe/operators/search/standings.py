"""Running search state for a task's queries, updated one block of train rows at a time."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from neighborframe.operators.batches import Worker, column_to_matrix, column_to_numpy
from neighborframe.operators.search.probes import (
    BELOW,
    BOUND,
    NEIGHBOR_SCHEMA,
    KnnProbe,
)
from neighborframe.operators.search.tree import box_distance

# Sentinel (distance, id, label, label is null) for an empty slot. It sorts after every neighbor.
_EMPTY_NEIGHBOR = (np.nan, np.iinfo(np.int64).max, 0.0, True)
# A merge uses about ten times the memory of the neighbors that it sorts.
_NEIGHBORS_PER_MERGE = 1 << 15


class QueryBounds:
    """Queries of one ``key`` and view, each with an upper ``bound`` on its k-th distance."""

    def __init__(self, key: tuple, queries: pa.RecordBatch, probe: KnnProbe):
        self.key = key
        self.queries = queries
        self.metric = probe.metric
        self.view = probe.views[queries["view"][0].as_py()] if probe.views else None
        self.k = probe.k_of(self.view) if self.view else probe.k
        column_names = queries.schema.names
        self.bound = np.full(
            len(queries),
            column_to_numpy(queries, BOUND) if BOUND in column_names else np.inf,
        )
        self._asked = queries.select(
            [n for n in ("features", "view", BELOW) if n in column_names]
        )

    def reaching(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return indices of queries with this bounding box of unprojected train rows in range."""
        if self.view:
            low = self.view.project(low)
            high = self.view.project(high)
        distances = box_distance(
            self._columns, low[:, None], high[:, None], self.metric
        )
        return np.flatnonzero(~(distances > self.bound))

    def meet(self, search_fn: Worker, rows: np.ndarray) -> None:
        """Update the queries at indices ``rows`` by searching train rows they haven't seen yet."""
        if len(rows):
            bounded_queries = self._asked.take(rows).append_column(
                BOUND, pa.array(self.bound[rows])
            )
            self._record(rows, search_fn(bounded_queries))

    def _record(self, rows: np.ndarray, neighbors: pa.ListArray) -> None:
        lengths = neighbors.value_lengths().to_numpy()
        has_k = lengths == self.k
        kth_distances = (
            neighbors.flatten()
            .field("distance")
            .to_numpy()[lengths.cumsum()[has_k] - 1]
        )
        self.bound[rows[has_k]] = np.fmin(self.bound[rows[has_k]], kth_distances)

    @cached_property
    def _columns(self) -> np.ndarray:
        return np.ascontiguousarray(column_to_matrix(self.queries).T)


class TopKState(QueryBounds):
    """Tracks each query's ``k`` nearest neighbors so far, in addition to its bound."""

    def __init__(self, key: tuple, queries: pa.RecordBatch, probe: KnnProbe):
        super().__init__(key, queries, probe)
        self._counts = np.zeros(len(queries), np.int64)
        self._best = [
            np.full((len(queries), self.k), fill_value)
            for fill_value in _EMPTY_NEIGHBOR
        ]

    def neighbors(self) -> pa.ListArray:
        """Return each query's neighbors, sorted by distance and then by id."""
        valid_mask = np.arange(self.k) < self._counts[:, None]
        distances, ids, labels, null_mask = (
            values[valid_mask] for values in self._best
        )
        columns = [distances, ids, pa.array(labels, mask=null_mask)]
        offsets = np.append(0, valid_mask.sum(axis=1).cumsum()).astype(np.int32)
        flat_neighbors = pa.StructArray.from_arrays(columns, NEIGHBOR_SCHEMA.names)
        return pa.ListArray.from_arrays(offsets, flat_neighbors)

    def _record(self, rows: np.ndarray, neighbors: pa.ListArray) -> None:
        batch_size = _NEIGHBORS_PER_MERGE // self.k + 1
        for start in range(0, len(rows), batch_size):
            self._merge(
                rows[start : start + batch_size], neighbors.slice(start, batch_size)
            )

    def _merge(self, rows: np.ndarray, neighbors: pa.ListArray) -> None:
        lengths = neighbors.value_lengths().to_numpy()
        rows = rows[lengths > 0]
        lengths = lengths[lengths > 0]
        if not len(rows):
            return
        distances, ids, labels = neighbors.flatten().flatten()
        valid_mask = np.arange(lengths.max()) < lengths[:, None]
        combined = []
        candidates = distances, ids, labels, labels.is_null()
        for old, fill_value, new in zip(self._best, _EMPTY_NEIGHBOR, candidates):
            combined.append(
                np.hstack([old[rows], np.full(valid_mask.shape, fill_value)])
            )
            combined[-1][:, self.k :][valid_mask] = new.to_numpy(zero_copy_only=False)
        # A stable sort only has to merge the sorted halves. Ties need the slower sort by two keys.
        order = np.argsort(combined[0], axis=1, kind="stable")
        sorted_dists = np.take_along_axis(combined[0], order, axis=1)
        has_ties = (sorted_dists[:, 1:] == sorted_dists[:, :-1]).any(axis=1) | np.isnan(
            sorted_dists[:, self.k - 1]
        )
        order[has_ties] = np.lexsort((combined[1][has_ties], combined[0][has_ties]))
        flat_indices = (
            order[:, : self.k] + order.shape[1] * np.arange(len(rows))[:, None]
        )
        for values, merged in zip(self._best, combined):
            values[rows] = merged.take(flat_indices)
        self._counts[rows] += lengths
        self.bound[rows] = np.fmin(self.bound[rows], self._best[0][rows, -1])
