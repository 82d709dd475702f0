"""Partitioned search over a train set of any size.

Train rows are partitioned into *cells* of bounded size, and queries are joined with the cells that
may contain their neighbors. A cell is normally one region of feature space. When regions must be
much larger to keep the region map small, each is hash-partitioned into several cells.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    desc,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from neighborframe.functions.vectors import aggregate_per_feature
from neighborframe.operators.batches import (
    append_column,
    serialize_batch,
    to_single_batch,
)
from neighborframe.operators.keyed import top_n_per_key
from neighborframe.operators.labeling import TableShape
from neighborframe.operators.search.probes import Probe
from neighborframe.operators.search.regions import (
    WHOLE_GROUP,
    RegionMap,
    min_rows_per_region,
)
from neighborframe.operators.search.views import PART_COLUMN
from neighborframe.sources.shared import checkpoint_df

CELL_ROWS_SETTING = "spark.neighborframe.cellRows"
_CELL_ROWS = 100_000
# A cell may grow to this multiple of its configured size before its region is split.
MOST_GROWTH = 10
# Cells that are shuffled to their queries are kept small to avoid moving unneeded rows.
TRAVELING_ROWS = 4096

LISTED_CELLS = 500_000
_MOST_TASKS = 500_000
_NAMED_REGIONS = 4096


def get_rows_per_cell(spark: SparkSession) -> int:
    """Return the configured number of train rows per cell."""
    return int(spark.conf.get(CELL_ROWS_SETTING, str(_CELL_ROWS)))


def group_hash(keys: Sequence[str]) -> Column:
    """Hash ``keys`` into a single column. Collisions affect performance, not correctness."""
    return xxhash64(lit(0), *keys).alias("_group")


def limit_duplicate_vectors(
    train: DataFrame, keys: Sequence[str], width: int, copies: int
) -> DataFrame:
    """Keep the ``copies`` lowest-id rows of each distinct vector within a group and part."""
    # Spark sorts by a leading hash and scalar columns much faster than by an array.
    feature_cols = (get("features", i) for i in range(width))
    dedup_keys = [
        xxhash64("features"),
        *keys,
        *({PART_COLUMN} & {*train.columns}),
        *feature_cols,
    ]
    return top_n_per_key(train, dedup_keys, "id", copies)


@dataclass(frozen=True)
class CellIndex:
    """Train rows (``placed``) assigned to the regions of ``map``, each of ``per_region`` cells.

    The target cell size is ``growth`` times the configured number of rows.
    """

    placed: DataFrame
    map: RegionMap
    keys: Sequence[str]
    shape: TableShape
    per_region: int
    growth: float = 1.0

    @classmethod
    def cut(
        cls,
        train: DataFrame,
        keys: Sequence[str],
        shape: TableShape,
        copies: int,
        target_rows: float = math.inf,
    ) -> CellIndex:
        """Partition rows with an ``id`` into cells, separately for each combination of ``keys``.

        No split can separate duplicate vectors. Where they make a region oversized, only the
        ``copies`` with the lowest ids are kept, so ``copies`` must cover the most rows that any
        search can return. ``target_rows`` requests cells smaller than the configured size.
        """
        configured_rows = get_rows_per_cell(train.sparkSession)
        region_rows = max(min(configured_rows, target_rows), min_rows_per_region(shape))
        cells_per_region = math.ceil(region_rows / (configured_rows * MOST_GROWTH))
        region_map = RegionMap.cut(train, keys, shape.rows, region_rows)
        assigned_df = checkpoint_df(region_map.locate(train))
        region_bounds = _compute_region_bounds(
            assigned_df, keys, shape.width, most_rows=2 * region_rows
        )
        region_map.enclose(region_bounds)
        if len(
            oversized := region_bounds.filter(region_bounds["overfull"]).select(
                ["_place"]
            )
        ):
            oversized_keys = broadcast(
                train.sparkSession.createDataFrame(pa.table(oversized))
            )
            keyed_df = assigned_df.select("*", _place(keys, "_region"))
            oversized_df, remaining_df = (
                keyed_df.join(oversized_keys, "_place", how) for how in ("semi", "anti")
            )
            deduped_df = limit_duplicate_vectors(
                oversized_df, keys, shape.width, copies
            )
            assigned_df = checkpoint_df(remaining_df.union(deduped_df).drop("_place"))
        return cls(
            assigned_df,
            region_map,
            keys,
            shape,
            cells_per_region,
            region_rows / cells_per_region / configured_rows,
        )

    def admit(self, queries: DataFrame) -> DataFrame:
        """Checkpoint ``queries`` with a unique ``_query`` id and a ``_cell`` in their region."""
        assigned_df = self._into_cells(self.map.locate(queries), "features")
        return checkpoint_df(
            assigned_df.withColumn("_query", monotonically_increasing_id())
        )

    def with_cells_in_reach(self, queries: DataFrame, metric: str) -> DataFrame:
        """Add ``_cells``, the cells that may contain a row within the query's ``_reach`` radius."""
        num_cells = self.per_region
        cells_expr = f"flatten(transform(_regions, r -> sequence(r * {num_cells}, (r + 1) * {num_cells} - 1)))"
        routed_df = self.map.within_reach(queries, metric)
        return routed_df.selectExpr("* EXCEPT (_regions)", f"{cells_expr} AS _cells")

    def search(self, visits: DataFrame, probe: Probe, keep: Sequence[str]) -> DataFrame:
        """Probe each visit's ``_cell``. Return the ``keep`` columns and the probe's result."""
        # Scale shard size with cell size so that replicating a cell never dominates the cost.
        visits, train = self._distribute(
            visits, probe.step * self._cell_rows // _CELL_ROWS + 1
        )
        schema = StructType([*visits.select(*keep).schema, probe.field])
        arrow_schema = to_arrow_schema(schema)

        def search_cell(query_table: pa.Table, train_table: pa.Table) -> pa.Table:
            if not query_table.num_rows:
                return arrow_schema.empty_table()
            worker = probe.without_train
            if train_table.num_rows:
                worker = probe.prepare(to_single_batch(train_table))
            result_batches = append_column(
                to_single_batch(query_table), probe.field.name, worker, probe.step
            )
            return (
                pa.Table.from_batches(result_batches)
                .select(schema.names)
                .cast(arrow_schema)
            )

        group_cols = [*self.keys, "_cell", "_shard", "_task"]
        return (
            visits.groupBy(*group_cols)
            .cogroup(train.groupBy(*group_cols))
            .applyInArrow(search_cell, schema)
        )

    def parcels_for(self, required_regions: DataFrame) -> DataFrame:
        """Return ``_group``, ``_region`` and serialized ``_rows`` for at least these regions."""
        return self._parcels

    @cached_property
    def _parcels(self) -> DataFrame:
        return checkpoint_df(self._pack(self.placed))

    @property
    def _spark(self) -> SparkSession:
        return self.placed.sparkSession

    @property
    def _cell_rows(self) -> int:
        return int(self.growth * get_rows_per_cell(self._spark))

    def _pack(self, assigned_df: DataFrame) -> DataFrame:
        def serialize_cell(table: pa.Table) -> pa.Table:
            cell_batch = to_single_batch(
                table.drop_columns(["_group", "_share"]).sort_by("id")
            )
            key_row = table.select(["_group", "_region"]).slice(0, 1)
            return key_row.append_column("_rows", serialize_batch(cell_batch))

        bucket_col = expr(f"pmod(xxhash64(features, id), {self.per_region}) AS _share")
        return (
            assigned_df.select("*", group_hash(self.keys), bucket_col)
            .groupBy("_group", "_region", "_share", *self.keys)
            .applyInArrow(serialize_cell, "_group bigint, _region bigint, _rows binary")
        )

    def _distribute(
        self, visits: DataFrame, max_shard_size: int
    ) -> tuple[DataFrame, DataFrame]:
        """Co-partition visits and train rows so that the load is balanced across tasks.

        To handle skew, the visits to a hot cell are salted into shards, and the cell's rows are
        replicated to each shard. Shards are then assigned to tasks round-robin, hottest cells first.
        """
        visit_counts_df = visits.groupBy(_place(self.keys, "_cell")).count()
        top_cells = visit_counts_df.orderBy(desc("count")).limit(LISTED_CELLS).toArrow()
        counts = top_cells["count"].to_numpy()
        total_visits = int(counts.sum())
        min_tasks = 2 * self._spark.sparkContext.defaultParallelism
        shard_size = min(
            max_shard_size, max(total_visits // min_tasks, max_shard_size // 10 + 1)
        )
        shard_counts = -(-counts // shard_size)
        estimated_tasks = (
            total_visits // shard_size + self.shape.rows // self._cell_rows
        )
        num_tasks = max(min(estimated_tasks, _MOST_TASKS), min_tasks)
        shard_plan = {
            "_place": top_cells["_place"],
            "_shards": shard_counts,
            "_turn": shard_counts.cumsum() - shard_counts,
        }
        shard_plan_df = broadcast(self._spark.createDataFrame(pa.table(shard_plan)))
        # If the plan covers every visited cell, an inner join drops the others before the shuffle.
        # Otherwise, cells missing from the plan get the shard count of its least-visited cell.
        join_type, default_shards = (
            ("inner", 1)
            if top_cells.num_rows < LISTED_CELLS
            else ("left", shard_counts[-1])
        )

        def repartition_by_shard(df: DataFrame, shard_expr: str) -> DataFrame:
            return (
                df.select("*", _place(self.keys, "_cell"))
                .join(shard_plan_df, "_place", join_type)
                .selectExpr("*", f"{shard_expr} AS _shard")
                .selectExpr(
                    "*",
                    f"int(pmod(coalesce(_turn, _place) + _shard, {num_tasks})) AS _task",
                )
                .drop(*shard_plan)
                .repartitionById(num_tasks, "_task")
            )

        train = self._into_cells(self.placed, "features, id")
        return (
            repartition_by_shard(
                visits, f"pmod(xxhash64(_query), coalesce(_shards, {default_shards}))"
            ),
            repartition_by_shard(
                train, f"explode(sequence(0, coalesce(_shards, {default_shards}) - 1))"
            ),
        )

    def _into_cells(self, assigned_df: DataFrame, hash_cols: str) -> DataFrame:
        cell_expr = f"_region * {self.per_region} + pmod(xxhash64({hash_cols}), {self.per_region})"
        return assigned_df.selectExpr("* EXCEPT (_region)", f"{cell_expr} AS _cell")


class SortedCellIndex(CellIndex):
    """A ``CellIndex`` whose rows are sorted by region, so scans can skip unvisited regions."""

    def parcels_for(self, required_regions: DataFrame) -> DataFrame:
        distinct_regions = required_regions.select("_region").distinct()
        region_ids = [
            region_id
            for (region_id,) in distinct_regions.limit(_NAMED_REGIONS + 1).collect()
        ]
        if len(region_ids) > _NAMED_REGIONS:
            return self._parcels
        region_ids_sql = ", ".join(map(str, [WHOLE_GROUP, *region_ids]))
        return self._pack(self.placed.where(f"_region IN ({region_ids_sql})"))


def sort_by_region(assigned_df: DataFrame) -> DataFrame:
    """Rebalance and sort rows by region, the storage layout that ``SortedCellIndex`` expects."""
    return assigned_df.hint("rebalance", "_region").sortWithinPartitions("_region")


def _compute_region_bounds(
    assigned_df: DataFrame, keys: Sequence[str], width: int, most_rows: int
) -> pa.RecordBatch:
    """Compute the bounding box of each region that comes from a split or is ``overfull``."""
    return to_single_batch(
        assigned_df.groupBy(*keys, "_region")
        .agg(
            _place(keys, "_region"),
            array_compact(aggregate_per_feature("min", width)).alias("low"),
            array_compact(aggregate_per_feature("max", width)).alias("high"),
            expr(f"count(*) > {most_rows} AS overfull"),
        )
        .where(f"_region != {WHOLE_GROUP} OR overfull")
        .toArrow()
    )


def _place(keys: Sequence[str], column: str) -> Column:
    """Hash a cell or region into a join key. Collisions affect performance, not correctness."""
    return xxhash64(*keys, column).alias("_place")
