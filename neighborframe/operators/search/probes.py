"""Search operations on one block of train rows, independent of how the block was distributed."""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from neighborframe.operators.batches import (
    Worker,
    group_rows,
    lists,
    column_to_matrix,
    column_to_numpy,
)
from neighborframe.operators.search.block import SearchBlock, IvfBlock
from neighborframe.operators.search.lists import InvertedLists
from neighborframe.operators.search.views import PART_COLUMN, View

# Optional query columns: the maximum search distance, and an exclusive upper bound on neighbor
# ids.
BOUND, BELOW = "_bound", "_below"

NEIGHBOR_SCHEMA = (
    StructType()
    .add("distance", DoubleType())
    .add("id", LongType())
    .add("label", DoubleType())
)

_QUERIES_PER_STEP = 50_000
_NEIGHBORS_PER_STEP = 2_000_000
_PREPARED_BYTES = 32 << 20


@dataclass(frozen=True)
class KnnProbe:
    """Finds each query's ``k`` nearest among train rows with ``id``, ``features`` and ``label``.

    If ``views`` is set, each query selects one by index in its ``view`` column. If ``lists`` is
    set, each query searches only the inverted lists that it probes.
    """

    k: int
    metric: str
    views: Sequence[View] = ()
    lists: InvertedLists | None = None

    field = StructField("neighbors", ArrayType(NEIGHBOR_SCHEMA))

    @property
    def step(self) -> int:
        return min(_QUERIES_PER_STEP, _NEIGHBORS_PER_STEP // self.k + 1)

    def prepare(
        self, train: pa.RecordBatch, spare_bytes: int = _PREPARED_BYTES
    ) -> Worker:
        """Build a search worker that caches about ``spare_bytes`` of per-view search blocks."""
        train = train.take(np.argsort(column_to_numpy(train, "id")))
        if not self.views:
            return self._searcher(train, column_to_matrix(train), self.k)

        @functools.lru_cache(spare_bytes // train.nbytes + 1)
        def get_view_searcher(view_index: int) -> Worker:
            view, view_train = self.views[view_index], train
            if view.parts is not None:
                view_train = train.filter(
                    np.isin(column_to_numpy(train, PART_COLUMN), list(view.parts))
                )
            if not view_train.num_rows:
                return self.without_train
            return self._searcher(
                view_train, view.project(column_to_matrix(view_train)), self.k_of(view)
            )

        def search(queries: pa.RecordBatch) -> pa.Array:
            groups = group_rows(queries, ["view"])
            results = [
                get_view_searcher(*view_key)(queries.take(rows))
                for view_key, rows in groups.items()
            ]
            return pa.concat_arrays(results).take(
                np.argsort(np.concatenate(list(groups.values())))
            )

        return search

    def k_of(self, view: View) -> int:
        return min(view.k or self.k, self.k)

    def _searcher(self, train: pa.RecordBatch, points: np.ndarray, k: int) -> Worker:
        ids = column_to_numpy(train, "id")
        labels = train["label"]
        with np.errstate(all="ignore"):
            if self.lists is None:
                block = SearchBlock(points, k, self.metric)
            else:
                block = IvfBlock(points, self.lists, k, self.metric)

        def search(queries: pa.RecordBatch) -> pa.Array:
            column_names, vectors, options = (
                queries.schema.names,
                column_to_matrix(queries),
                {},
            )
            if vectors.shape[1] != block.points.shape[1]:
                raise ValueError("query and train vectors differ in width")
            if BOUND in column_names:
                options["bound"] = column_to_numpy(queries, BOUND)
            if BELOW in column_names:
                options["eligible"] = np.searchsorted(
                    ids, column_to_numpy(queries, BELOW)
                )
            unique_indices, inverse = _deduplicate_rows(
                np.column_stack([vectors, *options.values()])
            )
            options = {name: values[unique_indices] for name, values in options.items()}
            pairs = block.nearest(vectors[unique_indices], k, **options)
            neighbors = pa.StructArray.from_arrays(
                [pairs.distance, ids[pairs.row], labels.take(pairs.row)],
                NEIGHBOR_SCHEMA.names,
            )
            return lists(neighbors, pairs.query, len(unique_indices)).take(inverse)

        return search

    def without_train(self, queries: pa.RecordBatch) -> pa.Array:
        return pa.repeat(
            pa.scalar([], to_arrow_type(self.field.dataType)), queries.num_rows
        )


@dataclass(frozen=True)
class RadiusProbe:
    """Sums ``copies`` and ``label_sum`` over the distinct train vectors within ``radius``."""

    radius: float

    field = StructField(
        "within", StructType().add("copies", LongType()).add("label_sum", DoubleType())
    )
    step = _QUERIES_PER_STEP

    def prepare(self, train: pa.RecordBatch) -> Worker:
        with np.errstate(all="ignore"):
            block = SearchBlock(column_to_matrix(train), copies=train.num_rows)
        values = np.column_stack(
            [column_to_numpy(train, "copies"), column_to_numpy(train, "label_sum")]
        )

        def search(queries: pa.RecordBatch) -> pa.Array:
            vectors = column_to_matrix(queries)
            unique_indices, inverse = _deduplicate_rows(vectors)
            return self._totals(
                block.sum_within(vectors[unique_indices], self.radius, values)[inverse]
            )

        return search

    def without_train(self, queries: pa.RecordBatch) -> pa.Array:
        return self._totals(np.zeros((queries.num_rows, 2)))

    def _totals(self, sums: np.ndarray) -> pa.Array:
        columns = [sums[:, 0].astype(np.int64), sums[:, 1].copy()]
        return pa.StructArray.from_arrays(columns, self.field.dataType.names)


Probe = KnnProbe | RadiusProbe


def _deduplicate_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct row, and the inverse indices that restore ``rows``."""
    row_bytes = (
        np.ascontiguousarray(rows).view(f"V{rows.shape[1] * rows.itemsize}").ravel()
    )
    return np.unique(row_bytes, return_index=True, return_inverse=True)[1:]
