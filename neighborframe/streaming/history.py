"""An append-only training set, partitioned by region so that small batches can prune reads."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField

from neighborframe.functions.neighbors import kth_distance, merge_neighbors
from neighborframe.operators.batches import (
    append_column_by_group,
    column_to_matrix,
    column_to_numpy,
    to_single_batch,
)
from neighborframe.operators.search import NeighborIndex
from neighborframe.operators.search.tree import SplitTree
from neighborframe.operators.small import hash_sample
from neighborframe.sources.folders import Folder
from neighborframe.sources.partitions import PartitionedTable
from neighborframe.sources.shared import checkpoint_df

ROWS_PER_REGION = 1_000
MOST_REGIONS = 1_024

_SAMPLES_PER_REGION = 16
_SPLITS = ("axis", "cut", "child")


@dataclass(frozen=True)
class TrainingHistory:
    """A ``table`` of labeled vectors, partitioned by the leaves (regions) of a fixed ``tree``."""

    table: PartitionedTable
    tree: SplitTree

    @classmethod
    def open(
        cls, folder: Folder, initial_rows: DataFrame, width: int
    ) -> TrainingHistory:
        """Open the history in ``folder``, building its tree from ``initial_rows`` if it is new."""
        if not (folder / "regions").versions():
            num_regions = min(initial_rows.count() // ROWS_PER_REGION + 1, MOST_REGIONS)
            sample = hash_sample(initial_rows, "id", num_regions * _SAMPLES_PER_REGION)
            points = column_to_matrix(to_single_batch(sample.toArrow()))
            tree, _ = SplitTree.grow(points, 2 * _SAMPLES_PER_REGION)
            (folder / "regions").write(
                settings={name: getattr(tree, name).tolist() for name in _SPLITS}
            )
        splits = (folder / "regions").latest().settings
        tree = SplitTree(*(np.array(splits[name]) for name in _SPLITS))
        tree.enclose_by_cuts(width)
        return cls(PartitionedTable(folder, "region"), tree)

    def append(self, rows: DataFrame, number: int, settings: dict) -> None:
        """Append ``rows`` as part ``number`` without reading or rewriting existing data."""
        tree = self.tree

        def assign_regions(batch: pa.RecordBatch) -> pa.Array:
            return pa.array(tree.leaf_of(column_to_matrix(batch)))

        vectors = rows.select("id", "features", "label")
        region_field = StructField("region", LongType())
        with_region_df = append_column_by_group(
            vectors, (), region_field, lambda _: assign_regions
        )
        self.table.append(with_region_df, number, settings)

    def improve(self, neighbors_df: DataFrame, k: int) -> DataFrame:
        """Merge each row's ``neighbors`` with its exact ``k`` nearest neighbors in the history.

        The first pass reads the regions that contain the rows, which bounds each row's search
        radius. The second pass reads only the remaining regions within that radius.
        """
        searched_regions: set[int] = set()
        for radius in (lit(0.0), kth_distance(k)):
            neighbors_df = checkpoint_df(neighbors_df)
            if (
                regions := self._within(
                    neighbors_df.select("features", radius.alias("reach"))
                )
                - searched_regions
            ):
                queries = neighbors_df.withColumnRenamed("neighbors", "known")
                candidates = NeighborIndex(self.table.read(regions)).nearest(queries, k)
                merged_df = candidates.withColumn(
                    "neighbors", merge_neighbors("neighbors", "known", k)
                )
                neighbors_df = merged_df.drop("known")
                searched_regions = searched_regions | regions
        return neighbors_df

    def _within(self, queries: DataFrame) -> set[int]:
        tree = self.tree

        def find_regions_in_radius(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                nearby_leaves = tree.leaves_near(
                    column_to_matrix(batch),
                    column_to_numpy(batch, "reach"),
                    "euclidean",
                )
                yield pa.record_batch(
                    {
                        "region": pa.array(
                            [leaf for leaf, _ in nearby_leaves], pa.int64()
                        )
                    }
                )

        regions = queries.mapInArrow(find_regions_in_radius, "region bigint").distinct()
        return {row.region for row in regions.collect()}
