"""The k-nearest-neighbor join."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr

from neighborframe.functions.vectors import sql_array
from neighborframe.operators.labeling import (
    TableShape,
    repartition_across_cores,
    compute_shape,
)
from neighborframe.operators.search.block import METRICS
from neighborframe.operators.search.broadcast import (
    BroadcastRows,
    fits_broadcast,
    repartition_queries,
)
from neighborframe.operators.search.cells import TRAVELING_ROWS, CellIndex
from neighborframe.operators.search.probes import BELOW, KnnProbe
from neighborframe.operators.search.tiles import search_tiles
from neighborframe.operators.search.views import (
    PART_COLUMN,
    Parts,
    View,
    in_every_view,
    select_base_views,
)
from neighborframe.sources.shared import checkpoint_df

TRAIN_COLUMNS = (
    "bigint(id) AS id",
    "cast(features AS array<double>) AS features",
    "double(label) AS label",
)


class NeighborIndex:
    """A reusable nearest-neighbor index over labeled train vectors.

    A train set within the broadcast limit is broadcast to every task, and a larger one is
    partitioned into cells. Both strategies return the same exact result.

    Args:
        train: ``id``, ``features``, ``label`` and the ``by`` columns.
        by: Grouping columns that split both sides into independent searches; null is a valid key.
        shape: The size of ``train``, or an upper bound, if the caller has already computed it.
        parts: A split of ``train`` into subsets, for views that use only some of its rows.
    """

    def __init__(
        self,
        train: DataFrame,
        by: Sequence[str] = (),
        shape: TableShape | None = None,
        parts: Parts | None = None,
    ):
        self.by = list(by)
        self._train = train.select(
            *by,
            *map(expr, TRAIN_COLUMNS),
            *([parts.number.alias(PART_COLUMN)] if parts else []),
        )
        self.shape = shape or compute_shape(self._train)
        self._part_sizes = parts.sizes if parts else [self.shape.rows]
        can_broadcast = fits_broadcast(train.sparkSession, self.shape, by)
        self._broadcast = BroadcastRows(self._train, by) if can_broadcast else None
        self._cells: dict[str, CellIndex] = {}

    def nearest(
        self,
        queries: DataFrame,
        k: int,
        *,
        metric: str = "euclidean",
        views: Sequence[View] = (),
        below: Column | None = None,
        rebalance: bool = True,
    ) -> DataFrame:
        """Add ``neighbors``, the ``(distance, id, label)`` of each query's ``k`` nearest rows.

        Neighbors are ordered by distance and then by id. The array is shorter, or empty, if there
        are fewer than ``k`` train rows.

        Args:
            queries: ``features`` and the ``by`` columns. Any other columns are passed through.
            metric: One of ``METRICS``.
            views: Model variants. Each query must then have a view index in its ``view`` column
                and features already transformed by ``seen_through``.
            below: A per-query exclusive upper bound on neighbor ids.
            rebalance: Pass False to skip a shuffle if the queries are already evenly partitioned.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, got {k}")
        if metric not in METRICS:
            raise ValueError(f"metric must be one of {METRICS}, got {metric!r}")
        probe = KnnProbe(min(k, max(self.shape.rows, 1)), metric, tuple(views))
        train_types = dict(self._train.dtypes)
        columns = {
            name: col(name).cast(train_types[name]) for name in (*self.by, "features")
        }
        if below is not None:
            columns[BELOW] = below
        prepared_df = queries.withColumns(columns)
        if self._broadcast is None:
            result_df = self._search_cells(prepared_df, probe)
        else:
            result_df = self._search_broadcast(
                (
                    repartition_queries(prepared_df, len(views))
                    if rebalance
                    else prepared_df
                ),
                probe,
            )
        return result_df.select(*queries.columns, "neighbors")

    def nearest_others(self, queries: DataFrame, k: int) -> DataFrame:
        """Like ``nearest``, but for queries that are train rows, excluding self-matches."""
        other_neighbors = expr(f"slice(filter(neighbors, n -> n.id != id), 1, {k})")
        return self.nearest(queries, k + 1).withColumn(
            "neighbors", _evaluate_once(other_neighbors)
        )

    def _search_broadcast(self, queries: DataFrame, probe: KnnProbe) -> DataFrame:
        return self._broadcast.search(queries, probe)

    def _search_cells(self, queries: DataFrame, probe: KnnProbe) -> DataFrame:
        """Search the cell index, building it lazily and once for all views that can share it."""
        base_views, base_indices = select_base_views(probe.views, self._part_sizes)
        cache_key = repr((probe.k, base_views))
        if cache_key not in self._cells:
            self._cells[cache_key] = self._cut(base_views, probe.k)
        if base_views:
            queries = queries.withColumn(
                "_base", expr(f"{sql_array(map(str, base_indices))}[view]")
            )
        views = [
            view.over(base_views[base_idx])
            for view, base_idx in zip(probe.views, base_indices)
        ]
        return search_tiles(
            self._cells[cache_key], queries, replace(probe, views=views)
        )

    def _cut(self, base_views: Sequence[View], k: int) -> CellIndex:
        """Build the cell index.

        Rows are assigned to regions in their current partitions. The shuffle into cells then
        redistributes them.
        """
        if not base_views:
            return CellIndex.cut(self._train, self.by, self.shape, k, TRAVELING_ROWS)
        keys = [*self.by, "_base"]
        train = self._spread_train if len(base_views) > 1 else self._train
        train = in_every_view(train, base_views).withColumnRenamed("view", "_base")
        if PART_COLUMN in train.columns:
            parts_expr = sql_array(
                sql_array(map(str, [-1, *base.parts])) for base in base_views
            )
            train = train.filter(f"array_contains({parts_expr}[_base], {PART_COLUMN})")
        num_rows = sum(
            self._part_sizes[part] for base in base_views for part in base.parts
        )
        width = max(len(base.positions) for base in base_views)
        return CellIndex.cut(
            train, keys, TableShape(num_rows, width), k, TRAVELING_ROWS
        )

    @cached_property
    def _spread_train(self) -> DataFrame:
        """The train rows, repartitioned across cores.

        Checkpointed once, because views that can't share cells are often searched over many rounds.
        """
        return checkpoint_df(repartition_across_cores(self._train, self.shape))


def neighbor_rows(neighbors_df: DataFrame) -> DataFrame:
    """Explode ``neighbors`` into one row per query and neighbor.

    Adds ``neighbor_rank`` (1-based), ``neighbor_id``, ``distance`` and ``neighbor_label``.
    """
    return neighbors_df.selectExpr(
        "*", "posexplode(neighbors) AS (_place, _neighbor)"
    ).selectExpr(
        "* EXCEPT (neighbors, _place, _neighbor)",
        "_place + 1 AS neighbor_rank",
        "_neighbor.id AS neighbor_id",
        "_neighbor.distance AS distance",
        "_neighbor.label AS neighbor_label",
    )


def _evaluate_once(column: Column) -> Column:
    """Wrap an expensive expression in a generator so that downstream filters don't recompute it."""
    return explode(array(column))
