"""Fixed-radius join that aggregates inside each task, so matching pairs are never emitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from neighborframe.operators.labeling import TableShape, compute_shape
from neighborframe.operators.search.broadcast import (
    BroadcastRows,
    fits_broadcast,
    repartition_queries,
)
from neighborframe.operators.search.cells import CellIndex
from neighborframe.operators.search.probes import RadiusProbe
from neighborframe.sources.shared import checkpoint_df


def summarize_within(
    queries: DataFrame, train: DataFrame, radius: float, shape: TableShape | None = None
) -> DataFrame:
    """Add ``neighbor_count`` and ``mean_label`` of all train rows at most ``radius`` away.

    Distance is Euclidean. The mean is null where the count is 0.
    """
    if not radius >= 0:
        raise ValueError(f"radius must not be negative, got {radius}")
    shape = shape or compute_shape(train)
    probe = RadiusProbe(float(radius))
    points_df = train.groupBy("features").agg(
        F.min("id").alias("id"),
        count("*").alias("copies"),
        F.sum("label").alias("label_sum"),
    )
    if fits_broadcast(train.sparkSession, shape):
        result_df = (
            BroadcastRows(points_df, ())
            .search(repartition_queries(queries), probe)
            .select("*", "within.*")
        )
    else:
        result_df = _search_cells(
            queries, CellIndex.cut(checkpoint_df(points_df), (), shape, copies=1), probe
        )
    return result_df.select(
        *queries.columns,
        expr("coalesce(copies, 0) AS neighbor_count"),
        expr("try_divide(label_sum, copies) AS mean_label"),
    )


def _search_cells(
    queries: DataFrame, cells: CellIndex, probe: RadiusProbe
) -> DataFrame:
    with_radius_df = queries.withColumn("_reach", lit(probe.radius))
    routed_df = cells.admit(cells.with_cells_in_reach(with_radius_df, "euclidean"))
    query_cells_df = routed_df.selectExpr(
        "_query", "features", "explode(_cells) AS _cell"
    )
    totals_df = (
        cells.search(query_cells_df, probe, keep=["_query"])
        .groupBy("_query")
        .agg(
            F.sum("within.copies").alias("copies"),
            F.sum("within.label_sum").alias("label_sum"),
        )
    )
    return routed_df.join(totals_df, "_query", "left")
