"""Partition the feature space into regions with roughly equal numbers of train rows.

Splits are computed from samples that stay on the executors. Only the resulting map is broadcast.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from neighborframe.operators.batches import (
    Worker,
    append_column_by_group,
    group_rows,
    lists,
    column_to_matrix,
    column_to_numpy,
    to_single_batch,
)
from neighborframe.operators.labeling import TableShape
from neighborframe.operators.search.tree import SplitTree
from neighborframe.operators.search.views import View

MAP_BYTES = 128 << 20
# Maximum number of subregions that one task splits a region into. More require another pass.
FAN_OUT = 4096
# Region id for a group that is too small to split.
WHOLE_GROUP = -1

_SAMPLES_PER_REGION = 64
_SPLITS = ("axis", "cut", "child")


def min_rows_per_region(shape: TableShape) -> int:
    """Return the minimum rows per region that keeps the region map within ``MAP_BYTES``."""
    bytes_per_region = 2 * (2 * shape.width + 3) * 8
    # Binary splits leave regions between half full and full.
    return math.ceil(2 * shape.rows * bytes_per_region / MAP_BYTES)


class RegionRouter:
    """Routes the queries of a group key to regions, inside a task."""

    def __init__(self, trees: Broadcast):
        self._trees, self._ranks = trees, {}

    def tree(self, key: tuple) -> SplitTree | None:
        """Return the split tree for ``key``, or None if its group was not split."""
        return SplitTree(**self._trees.value[key]) if key in self._trees.value else None

    def homes(
        self, key: tuple, queries: pa.RecordBatch, view: View | None
    ) -> np.ndarray:
        """Return each query's home region: the one containing it, or a nearby one in ``view``."""
        if (tree := self.tree(key)) is None:
            return np.full(len(queries), WHOLE_GROUP)
        vectors = column_to_matrix(queries)
        return (
            tree.leaf_beside(vectors, view.project) if view else tree.leaf_of(vectors)
        )

    def reached(
        self,
        key: tuple,
        queries: pa.RecordBatch,
        view: View | None,
        radii: np.ndarray,
        metric: str,
    ) -> np.ndarray:
        """Return regions whose bounding box, projected by ``view``, is within any query's radius."""
        if (tree := self.tree(key)) is None:
            return np.array([WHOLE_GROUP])
        project = view.project if view else np.asarray
        nearby_leaves = tree.leaves_near(
            column_to_matrix(queries), radii, metric, project
        )
        return np.array([region for region, _ in nearby_leaves], np.int64)

    def ranks(self, key: tuple, regions: np.ndarray) -> np.ndarray:
        """Return each region's rank in a locality-preserving order."""
        if (tree := self.tree(key)) is None:
            return np.zeros_like(regions)
        if key not in self._ranks:
            self._ranks[key] = tree.leaf_ranks()
        return self._ranks[key][regions]


class RegionMap:
    """Holds one split tree for each group of ``keys`` that was large enough to split."""

    def __init__(self, keys: Sequence[str], trees: dict[tuple, SplitTree]):
        self._keys, self.trees = list(keys), trees
        self._sent: Broadcast | None = None

    @classmethod
    def cut(
        cls, train: DataFrame, keys: Sequence[str], rows: int, rows_per_region: int
    ) -> RegionMap:
        """Split each group of ``keys`` that has more than ``rows_per_region`` rows."""
        region_map = cls(keys, {})
        leaf_size = min(_SAMPLES_PER_REGION, rows_per_region)
        # Each pass uses a denser sample to subdivide the regions from the previous pass.
        strides = [rows_per_region // leaf_size]
        while rows > strides[0] * leaf_size * FAN_OUT:
            strides.insert(0, strides[0] * FAN_OUT)
        for stride in strides:
            sample_df = train.where(pmod(xxhash64("id"), lit(stride)) == 0)
            region_map._refine(
                region_map.locate(sample_df.select(*keys, "features").distinct()),
                leaf_size,
            )
        return region_map

    def enclose(self, boxes: pa.RecordBatch) -> None:
        """Record each ``_region``'s bounding box from ``low`` to ``high``."""
        self._sent = None
        for key, rows in group_rows(boxes, self._keys).items():
            if key in self.trees:
                group_boxes = boxes.take(rows)
                corners = zip(
                    column_to_matrix(group_boxes, "low"),
                    column_to_matrix(group_boxes, "high"),
                )
                self.trees[key].enclose(
                    dict(zip(column_to_numpy(group_boxes, "_region"), corners))
                )

    def locate(self, df: DataFrame) -> DataFrame:
        """Add a ``_region`` column with the region that contains each vector."""

        def assign_regions(tree: SplitTree, batch: pa.RecordBatch) -> pa.Array:
            return pa.array(tree.leaf_of(column_to_matrix(batch)))

        return self._consult(
            df, StructField("_region", LongType()), assign_regions, WHOLE_GROUP
        )

    def within_reach(self, df: DataFrame, metric: str) -> DataFrame:
        """Add the ``_regions`` whose bounding box is within each vector's ``_reach`` distance."""

        def find_nearby_regions(tree: SplitTree, batch: pa.RecordBatch) -> pa.Array:
            rows_by_region = dict(
                tree.leaves_near(
                    column_to_matrix(batch), column_to_numpy(batch, "_reach"), metric
                )
            )
            row_indices = np.concatenate(
                [np.empty(0, np.int64), *rows_by_region.values()]
            )
            regions = np.array(list(rows_by_region), np.int64).repeat(
                list(map(len, rows_by_region.values()))
            )
            order = np.argsort(row_indices, kind="stable")
            return lists(regions[order], row_indices[order], batch.num_rows)

        field = StructField("_regions", ArrayType(LongType()))
        return self._consult(df, field, find_nearby_regions, [WHOLE_GROUP])

    def guide(self, spark: SparkSession) -> RegionRouter:
        """Return a router for use in tasks, broadcasting the trees if needed."""
        if self._sent is None:
            tree_dicts = {key: vars(tree) for key, tree in self.trees.items()}
            self._sent = spark.sparkContext.broadcast(tree_dicts)
        return RegionRouter(self._sent)

    def _consult(
        self,
        df: DataFrame,
        field: StructField,
        lookup_fn: Callable[[SplitTree, pa.RecordBatch], pa.Array],
        default: object,
    ) -> DataFrame:
        router = self.guide(df.sparkSession)

        def fill_default(batch: pa.RecordBatch) -> pa.Array:
            return pa.repeat(
                pa.scalar(default, to_arrow_type(field.dataType)), batch.num_rows
            )

        def make_worker(key: tuple) -> Worker:
            tree = router.tree(key)
            return (
                fill_default if tree is None else lambda batch: lookup_fn(tree, batch)
            )

        return append_column_by_group(df, self._keys, field, make_worker)

    def _refine(self, sample_df: DataFrame, leaf_size: int) -> None:
        """Split each region that holds more than ``leaf_size`` sampled vectors."""
        group_cols, self._sent = [*self._keys, "_region"], None
        split_schema = StructType.fromDDL(
            "axis array<bigint>, cut array<double>, child array<bigint>"
        )
        schema = StructType([*sample_df.select(*group_cols).schema, *split_schema])
        arrow_schema = to_arrow_schema(schema)

        def split_region(rows: pa.Table) -> pa.Table:
            if rows.num_rows <= leaf_size:
                return arrow_schema.empty_table()
            with np.errstate(all="ignore"):
                # Sort the vectors so that the splits don't depend on input row order.
                tree, _ = SplitTree.grow(
                    np.unique(column_to_matrix(to_single_batch(rows)), axis=0),
                    leaf_size,
                )
            record = rows.select(group_cols).slice(0, 1).to_pylist()[0]
            record.update({name: getattr(tree, name) for name in _SPLITS})
            return pa.Table.from_pylist([record], arrow_schema)

        subtrees_by_key = defaultdict(dict)
        for record in (
            sample_df.groupBy(*group_cols)
            .applyInArrow(split_region, schema)
            .toArrow()
            .to_pylist()
        ):
            key = tuple(record[name] for name in self._keys)
            subtrees_by_key[key][record["_region"]] = SplitTree(
                *(np.array(record[n]) for n in _SPLITS)
            )
        for key, subtrees in subtrees_by_key.items():
            parent_tree = self.trees.get(key)
            self.trees[key] = (
                parent_tree.grafted(subtrees) if parent_tree else subtrees[WHOLE_GROUP]
            )
