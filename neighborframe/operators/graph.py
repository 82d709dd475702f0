"""Outlier detection and label propagation on the k-nearest-neighbor graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, isnull, lit

from neighborframe.functions.neighbors import (
    farthest_distance,
    has_neighbors,
    mean_distance,
)
from neighborframe.operators.labeling import TableShape
from neighborframe.operators.ordering import with_row_index
from neighborframe.operators.prediction import attach_labels, deduplicate_vectors
from neighborframe.operators.search import NeighborIndex
from neighborframe.operators.tuning import comparable
from neighborframe.sources.shared import checkpoint_df

_STEPS_PER_CHECKPOINT = 5


def find_distance_outliers(
    vectors: DataFrame, shape: TableShape, k: int, rows_per_outlier: int = 100
) -> DataFrame:
    """Compute each ``id``'s ``outlier_score``, the mean distance to its ``k`` nearest neighbors.

    ``is_outlier`` flags the highest scores, one per ``rows_per_outlier`` rows, rounded up.
    """
    neighbors_df = (
        NeighborIndex(vectors, shape=shape)
        .nearest_others(vectors, k)
        .filter(has_neighbors())
    )
    scores = checkpoint_df(
        neighbors_df.select("id", mean_distance().alias("outlier_score"))
    )
    return with_row_index(
        scores, [comparable("outlier_score").desc(), "id"]
    ).selectExpr(
        "id",
        "outlier_score",
        f"row_idx * {rows_per_outlier} < group_rows AS is_outlier",
    )


def local_outlier_factors(vectors: DataFrame, shape: TableShape, k: int) -> DataFrame:
    """Compute each ``id``'s ``k_distance`` and local outlier factor ``lof`` (Breunig et al., 2000).

    Vectors are deduplicated first, because duplicates would make the local density infinite.
    """
    points = checkpoint_df(
        deduplicate_vectors(vectors).selectExpr(
            "first_id AS id", "features", "0D AS label"
        )
    )
    neighbors_df = (
        NeighborIndex(points, shape=shape)
        .nearest_others(points, k)
        .filter(has_neighbors())
    )
    adjacency_df = checkpoint_df(
        neighbors_df.withColumn("k_distance", farthest_distance()).selectExpr(
            "id",
            "k_distance",
            "neighbors.id AS neighbor_id",
            "neighbors.distance AS distance",
        )
    )
    edges = adjacency_df.selectExpr("id", "inline(arrays_zip(neighbor_id, distance))")
    reachability_df = (
        edges.join(
            adjacency_df.selectExpr("id AS neighbor_id", "k_distance"), "neighbor_id"
        )
        .groupBy("id")
        .agg(expr("avg(greatest(distance, k_distance)) AS reach"))
    )
    neighbor_density_df = (
        edges.join(
            reachability_df.withColumnRenamed("id", "neighbor_id"), "neighbor_id"
        )
        .groupBy("id")
        .agg(expr("avg(try_divide(1, reach)) AS neighbor_density"))
    )
    lof_df = (
        points.join(adjacency_df, "id")
        .join(reachability_df, "id")
        .join(neighbor_density_df, "id")
        .selectExpr("features", "k_distance", "neighbor_density * reach AS lof")
    )
    return attach_labels(lof_df, vectors, ["features"]).select(
        "id", "k_distance", "lof"
    )


def propagate_labels(
    vectors: DataFrame, shape: TableShape, k: int, steps: int
) -> DataFrame:
    """Return an ``estimate`` and a ``graded_neighbors`` count for each ``id`` with a null label.

    Unlabeled rows are initialized to the mean label. Each step updates them to the mean value of
    their ``k`` nearest neighbors, while labeled rows keep their label.
    """
    initial_estimate = vectors.agg(avg("label")).first()[0]
    unlabeled = vectors.filter(isnull("label") & lit(initial_estimate is not None))
    neighbors_df = NeighborIndex(vectors, shape=shape).nearest_others(unlabeled, k)
    nodes = checkpoint_df(
        neighbors_df.selectExpr(
            "id",
            "size(neighbors) AS degree",
            "aggregate(array_compact(neighbors.label), 0D, (s, t) -> s + t) AS known_sum",
            "filter(neighbors, n -> n.label IS NULL).id AS sources",
        )
    )
    # A row whose neighbors are all labeled converges after the first step, so its estimate is
    # computed without the joins.
    converged = nodes.filter("size(sources) = 0").selectExpr(
        "id", "degree AS graded_neighbors", "known_sum / degree AS estimate"
    )
    edges = nodes.selectExpr("id", "degree", "known_sum", "explode(sources) AS source")
    # Before the last step, only rows that are another row's source need updating. At most k + 1
    # duplicates of a vector can be sources, so the iterative joins have no hot key. The last join
    # can be skewed, but both sides are materialized, so adaptive query execution can split it.
    source_ids = edges.select(col("source").alias("id")).distinct()
    inner_edges = checkpoint_df(edges.join(source_ids, "id", "left_semi"))
    inner_converged = checkpoint_df(converged.join(source_ids, "id", "left_semi"))
    values = source_ids.withColumn("estimate", lit(initial_estimate).cast("double"))
    for steps_left in reversed(range(steps - 1)):
        values = _average_neighbors(inner_edges, values).union(inner_converged)
        if steps_left % _STEPS_PER_CHECKPOINT == 0:
            values = checkpoint_df(values)
    return _average_neighbors(edges, values).union(converged)


def _average_neighbors(edges: DataFrame, values: DataFrame) -> DataFrame:
    sources = values.selectExpr("id AS source", "estimate AS value").hint("merge")
    return (
        edges.join(sources, "source")
        .groupBy("id")
        .agg(
            expr("int(first(degree) - count(*)) AS graded_neighbors"),
            expr("(first(known_sum) + sum(value)) / first(degree) AS estimate"),
        )
    )
