"""Join queries with the cells that may contain their neighbors.

Queries are range-partitioned by the region in which they fall, and each task gets one range, with
one copy of the cells that this range may need. A task processes its queries in *tiles* of bounded
size and spills the rest to local disk. More data therefore means more tiles per task, not more cell
replication or more memory. A query is shuffled at most twice regardless of how many cells it needs,
and neighbor lists are never shuffled or materialized.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from neighborframe.operators.batches import (
    coalesce_batches,
    group_rows,
    column_to_matrix,
    column_to_numpy,
    serialize_batch,
    release_memory,
)
from neighborframe.operators.search.cells import (
    CellIndex,
    get_rows_per_cell,
    group_hash,
)
from neighborframe.operators.search.probes import BOUND, KnnProbe
from neighborframe.operators.search.regions import RegionRouter
from neighborframe.operators.search.spool import (
    Spool,
    split_into_chunks,
    reassemble_batches,
    spooled,
)
from neighborframe.operators.search.standings import QueryBounds, TopKState
from neighborframe.operators.small import hint_broadcast_by_size
from neighborframe.sources.shared import checkpoint_df

# Memory budget for a tile's queries and their neighbors, per configured row of a cell.
_TILE_BYTES_PER_ROW = 640
_NEIGHBOR_BYTES = 25
# Tiles may shrink to this fraction of their full size so that every core gets one.
_MIN_TILE_FRACTION = 1 / 50
# Use one task per core. With many features, each extra task would replicate most cells again.
_MIN_TASKS = 8
_SAMPLES_PER_TILE = 200

_PAYLOAD_BYTES = 16 << 20
_QUERIES_PER_BATCH = 20_000
_NEIGHBORS_PER_BATCH = 400_000

_VIEW_SHIFT = 36
_VIEW_MASK = 4095 << _VIEW_SHIFT

Batches = Iterator[pa.RecordBatch]


def search_tiles(cells: CellIndex, queries: DataFrame, probe: KnnProbe) -> DataFrame:
    """Add a ``neighbors`` column with each query's nearest train rows.

    A first pass over the queries' home cells bounds their k-th distance, which determines the cells
    that each task needs for the second. If the probe has ``lists``, these are known up front.
    """
    spark = queries.sparkSession
    searcher = _TileSearcher(
        list(cells.keys), probe, cells.map.guide(spark), get_rows_per_cell(spark)
    )
    hashed_df = queries.select("*", group_hash(cells.keys))
    serialized_schema = "_rows binary, count bigint, bytes bigint"
    serialized_df = checkpoint_df(
        hashed_df.mapInArrow(searcher.line_up, serialized_schema)
    )
    boundaries = _TileBoundaries.of(serialized_df, probe.k)

    def colocate_with_cells(
        serialized_df: DataFrame, get_regions: Callable[[QueryBounds], np.ndarray]
    ) -> DataFrame:
        """Shuffle each task's query tiles into one partition, with one copy of each required cell."""
        chunks_df = split_into_chunks(serialized_df.select("_rows"))
        required_df = chunks_df.mapInArrow(
            lambda batches: searcher.needs(
                _split_batches_by_task(batches, boundaries.task_of), get_regions
            ),
            "_task bigint, _group bigint, _region bigint",
        )
        required_df = checkpoint_df(required_df.distinct())
        cells_df = cells.parcels_for(required_df).join(
            hint_broadcast_by_size(required_df), ["_group", "_region"]
        )
        tiles_df = chunks_df.mapInArrow(
            boundaries.repack, "_task bigint, _tile bigint, _rows binary"
        )
        return split_into_chunks(
            tiles_df.unionByName(cells_df, allowMissingColumns=True)
            .repartitionById(len(boundaries.tiles), expr("int(_task)"))
            .select("_tile", "_group", "_region", "_rows")
        )

    if probe.lists is None:
        serialized_df = checkpoint_df(
            colocate_with_cells(serialized_df, _get_home_cells).mapInArrow(
                searcher.bound, "_rows binary"
            )
        )
    columns = queries.columns
    return colocate_with_cells(serialized_df, searcher.reached).mapInArrow(
        lambda batches: searcher.search(batches, columns),
        StructType([*queries.schema, probe.field]),
    )


@dataclass(frozen=True)
class _TileBoundaries:
    """Sort key boundaries that partition the queries into ``tasks``, and each task into ``tiles``.

    A task covers all views of its regions, because they need the same cells. A tile covers few
    views, because the search block is rebuilt for each view.
    """

    tasks: np.ndarray
    tiles: np.ndarray

    @classmethod
    def of(cls, serialized_df: DataFrame, k: int) -> _TileBoundaries:
        """Sample the queries to compute boundaries that distribute them evenly."""
        spark = serialized_df.sparkSession
        num_queries, total_bytes = (
            n or 0 for n in serialized_df.selectExpr("sum(count)", "sum(bytes)").first()
        )
        full_tiles = (2 * total_bytes + num_queries * k * _NEIGHBOR_BYTES) / (
            get_rows_per_cell(spark) * _TILE_BYTES_PER_ROW
        )
        parallelism = max(spark.sparkContext.defaultParallelism, _MIN_TASKS)
        num_tasks = min(
            parallelism, math.ceil(full_tiles / _MIN_TILE_FRACTION), num_queries
        )
        if num_tasks < 2:
            return cls(np.empty(0, np.int64), np.empty((1, 0), np.int64))
        tiles_per_task = math.ceil(full_tiles / num_tasks)

        def sample_sort_keys(batches: Batches) -> Batches:
            rng = np.random.default_rng([1, TaskContext.get().partitionId()])
            for queries in reassemble_batches(batches):
                sample_mask = (
                    rng.random(len(queries))
                    < num_tasks * tiles_per_task * _SAMPLES_PER_TILE / num_queries
                )
                yield queries.select(["_place"]).filter(sample_mask)
            release_memory()

        sample = (
            split_into_chunks(serialized_df.select("_rows"))
            .mapInArrow(sample_sort_keys, "_place bigint")
            .toArrow()
        )
        sort_keys = sample["_place"].to_numpy()
        task_ranges = np.array_split(
            sort_keys[np.argsort(sort_keys & ~_VIEW_MASK)], num_tasks
        )
        return cls(
            np.array([keys[0] & ~_VIEW_MASK for keys in task_ranges[1:]]),
            np.array(
                [
                    np.sort(keys)[
                        np.arange(1, tiles_per_task) * len(keys) // tiles_per_task
                    ]
                    for keys in task_ranges
                ]
            ),
        )

    def task_of(self, sort_keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.tasks, sort_keys & ~_VIEW_MASK, side="right")

    def repack(self, batches: Batches) -> Batches:
        """Regroup the queries by task and tile, and serialize each group."""
        for task, queries in _split_batches_by_task(batches, self.task_of):
            tile_ids = np.searchsorted(
                self.tiles[task], column_to_numpy(queries, "_place"), side="right"
            )
            for tile, tile_queries in _split(queries, tile_ids):
                yield pa.record_batch(
                    {
                        "_task": [task],
                        "_tile": [tile],
                        "_rows": serialize_batch(tile_queries),
                    }
                )
        release_memory()


@dataclass(frozen=True)
class _TileSearcher:
    """Executor-side search steps, which process up to ``block_rows`` train rows at once."""

    keys: list[str]
    probe: KnnProbe
    guide: RegionRouter
    block_rows: int

    def line_up(self, batches: Batches) -> Batches:
        """Serialize the queries with their ``_home`` region and ``_place`` sort key.

        The key orders by group, view, region and a random salt, which spreads a frequent vector
        across tiles. If a component overflows its bit field, that hurts speed but not correctness.
        """
        rng = np.random.default_rng([0, TaskContext.get().partitionId()])

        def add_routing_columns(queries: pa.RecordBatch) -> pa.RecordBatch:
            home_regions = np.empty(len(queries), np.int64)
            sort_keys = column_to_numpy(queries, "_group") << 48 | rng.integers(
                1 << 16, size=len(queries)
            )
            for key, view_index, rows in self._groups(queries):
                features = queries.select(["features"]).take(rows)
                with np.errstate(all="ignore"):
                    home_regions[rows] = self.guide.homes(
                        key, features, (self.probe.views or [None])[view_index]
                    )
                ranks = self.guide.ranks(key, home_regions[rows])
                sort_keys[rows] |= (
                    view_index << _VIEW_SHIFT & _VIEW_MASK
                ) | ranks << 16
            with_home = queries.append_column("_home", pa.array(home_regions))
            return with_home.append_column("_place", pa.array(sort_keys))

        routed_batches = map(add_routing_columns, filter(len, batches))
        for queries in coalesce_batches(
            routed_batches, _PAYLOAD_BYTES, lambda batch: batch.nbytes
        ):
            sizes = {"count": [len(queries)], "bytes": [queries.nbytes]}
            yield pa.record_batch({"_rows": serialize_batch(queries), **sizes})
        release_memory()

    def needs(
        self,
        task_batches: Iterable[tuple[int, pa.RecordBatch]],
        get_regions: Callable[[QueryBounds], np.ndarray],
    ) -> Batches:
        for task, queries in task_batches:
            for state in self._lots(queries, QueryBounds):
                with np.errstate(all="ignore"):
                    regions = get_regions(state)
                yield pa.record_batch(
                    {
                        "_task": np.full(len(regions), task),
                        "_group": pa.repeat(state.queries["_group"][0], len(regions)),
                        "_region": regions,
                    }
                )
        release_memory()

    def reached(self, lot: QueryBounds) -> np.ndarray:
        return self.guide.reached(lot.key, lot.queries, lot.view, lot.bound, lot.metric)

    def bound(self, batches: Batches) -> Batches:
        """Serialize the queries with their k-th distance within their home and nearby regions."""
        for states, spool in self._tiles(batches, QueryBounds):
            home_regions = _get_required_cells(states, _get_home_cells)
            for train in self._blocks(
                spool, states[0], home_regions, self.block_rows // 8
            ):
                regions = np.unique(column_to_numpy(train, "_region"))
                home_masks = (
                    np.isin(column_to_numpy(state.queries, "_home"), regions)
                    for state in states
                )
                self._meet(train, states, map(np.flatnonzero, home_masks))
            while states:
                state = states.pop()
                bounded_queries = state.queries.append_column(
                    BOUND, pa.array(state.bound)
                )
                yield pa.record_batch({"_rows": serialize_batch(bounded_queries)})
        release_memory()

    def search(self, batches: Batches, columns: Sequence[str]) -> Batches:
        """Yield the queries' ``columns`` with a ``neighbors`` column appended."""
        search_tile = self._visit_lists if self.probe.lists else self._visit_regions
        for states, spool in self._tiles(batches, TopKState):
            search_tile(states, spool)
            while states:
                state = states.pop()
                yield state.queries.select(columns).append_column(
                    "neighbors", state.neighbors()
                )
        release_memory()

    def _visit_regions(self, states: Sequence[QueryBounds], spool: Spool) -> None:
        """Search the tile's home regions, then any others still within the tightened bounds."""

        def search_regions(regions: np.ndarray) -> None:
            for train in self._blocks(spool, states[0], regions, self.block_rows // 2):
                box = _bounding_box(column_to_matrix(train))
                self._meet(train, states, (state.reaching(*box) for state in states))

        search_regions(home_regions := _get_required_cells(states, _get_home_cells))
        search_regions(
            np.setdiff1d(_get_required_cells(states, self.reached), home_regions)
        )

    def _visit_lists(self, states: Sequence[QueryBounds], spool: Spool) -> None:
        probe_maps = [
            dict(self.probe.lists.visits(column_to_matrix(state.queries)))
            for state in states
        ]
        list_ids = np.array(list(set().union(*probe_maps)), np.int64)
        no_rows = np.empty(0, np.int64)
        for train in self._blocks(spool, states[0], list_ids, 0):
            list_id = train["_region"][0].as_py()
            self._meet(
                train,
                states,
                (rows_by_list.get(list_id, no_rows) for rows_by_list in probe_maps),
            )

    def _meet(
        self,
        train: pa.RecordBatch,
        states: Sequence[QueryBounds],
        query_indices: Iterable[np.ndarray],
    ) -> None:
        """Search one train block. ``states`` are grouped by view, so earlier views aren't cached."""
        exact_probe = KnnProbe(self.probe.k, self.probe.metric, self.probe.views)
        with np.errstate(all="ignore"):
            worker = exact_probe.prepare(train, spare_bytes=0)
            for state, rows in zip(states, query_indices):
                state.meet(worker, rows)

    def _tiles(
        self, batches: Batches, state_cls: type[QueryBounds]
    ) -> Iterator[tuple[list[QueryBounds], Spool]]:
        """Yield the query states for each tile and key, with the spool holding the task's cells."""
        with spooled(batches) as spool:
            for tile in sorted(tile for tile, _, _ in spool if tile is not None):
                states_by_key = defaultdict(list)
                query_batches = coalesce_batches(
                    spool.read([(tile, None, None)]), math.inf
                )
                for state in (
                    state
                    for queries in query_batches
                    for state in self._lots(queries, state_cls)
                ):
                    states_by_key[state.key].append(state)
                # Arrow and numpy use separate allocators, so the search can't reuse freed buffers.
                release_memory()
                yield from ((states, spool) for states in states_by_key.values())

    def _blocks(
        self, spool: Spool, lot: QueryBounds, regions: np.ndarray, block_rows: int
    ) -> Batches:
        """Read the train rows for ``lot.key`` in ``regions``, coalescing nearby cells into blocks."""
        group = lot.queries["_group"][0].as_py()
        sorted_regions = regions[np.argsort(self.guide.ranks(lot.key, regions))]
        cells = spool.read((None, group, region) for region in sorted_regions.tolist())
        matching_cells = (
            cell
            for cell in cells
            if tuple(cell[n][0].as_py() for n in self.keys) == lot.key
        )
        return coalesce_batches(matching_cells, block_rows)

    def _lots(
        self, queries: pa.RecordBatch, state_cls: type[QueryBounds]
    ) -> Iterator[QueryBounds]:
        """Yield a state per size-limited batch of queries of one key and view, in sort key order."""
        batch_size = min(_QUERIES_PER_BATCH, _NEIGHBORS_PER_BATCH // self.probe.k + 1)
        sort_keys = column_to_numpy(queries, "_place")
        for key, _, rows in self._groups(queries):
            for batch_rows in np.array_split(
                rows[np.argsort(sort_keys[rows])], math.ceil(len(rows) / batch_size)
            ):
                yield state_cls(key, queries.take(batch_rows), self.probe)

    def _groups(
        self, queries: pa.RecordBatch
    ) -> Iterator[tuple[tuple, int, np.ndarray]]:
        """Group the queries by key and view, yielding ``(key, view index, row indices)``."""
        group_cols = [*self.keys, "view"] if self.probe.views else self.keys
        for values, rows in group_rows(queries, group_cols).items():
            yield values[: len(self.keys)], values[-1] if self.probe.views else 0, rows


def _split_batches_by_task(
    batches: Batches, assign_tasks: Callable[[np.ndarray], np.ndarray]
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Deserialize each query batch and split it into ``(task id, queries)`` pairs."""
    for queries in reassemble_batches(batches):
        yield from _split(queries, assign_tasks(column_to_numpy(queries, "_place")))


def _split(
    queries: pa.RecordBatch, partition_ids: np.ndarray
) -> Iterator[tuple[int, pa.RecordBatch]]:
    order = np.argsort(partition_ids, kind="stable")
    unique_ids, starts = np.unique(partition_ids[order], return_index=True)
    return zip(unique_ids.tolist(), map(queries.take, np.split(order, starts[1:])))


def _get_home_cells(lot: QueryBounds) -> np.ndarray:
    return np.unique(column_to_numpy(lot.queries, "_home"))


def _get_required_cells(
    states: Sequence[QueryBounds], get_regions: Callable[[QueryBounds], np.ndarray]
) -> np.ndarray:
    with np.errstate(all="ignore"):
        return np.unique(np.concatenate([get_regions(state) for state in states]))


def _bounding_box(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return points.min(axis=0), points.max(axis=0)
