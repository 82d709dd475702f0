"""Compare neighbor joins with brute force, in both broadcast and cell-partitioned layouts."""

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, expr

from neighborframe.functions.vectors import euclidean_distance
from neighborframe.operators.scaling import Scaler
from neighborframe.operators.search import (
    METRICS,
    ListIndex,
    NeighborIndex,
    Parts,
    View,
    calibrated_lists,
    cells,
    in_every_view,
    nearest_for_few,
    neighbor_rows,
    regions,
    shortlist,
    summarize_within,
)
from tests.helpers import (
    collect_neighbor_lists,
    physical_plan,
    reference_distance,
    reference_knn,
    settings,
    vectors,
)

GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


@pytest.fixture(scope="module")
def problem():
    """Return data with frequent ties, extreme outliers and one vector in a third of all rows."""
    rng = np.random.default_rng(1)
    points = rng.integers(0, 9, (600, 3)) / 7
    queries = rng.integers(0, 9, (150, 3)) / 7
    points[::3] = queries[::3] = [3 / 7, 4 / 7, 0.0]
    points[1], queries[1] = [1e9, 0, 0], [-40, 1e12, 0.5]
    ids = rng.permutation(600) * (2**53 + 1) - 2**61
    return points, rng.integers(3, 9, 600) / 1.0, ids, queries


@pytest.mark.parametrize("metric", METRICS)
def test_nearest_matches_brute_force(spark, either_layout, problem, metric):
    points, labels, ids, queries = problem
    result = NeighborIndex(vectors(spark, points, labels, ids)).nearest(
        vectors(spark, queries), 7, metric=metric
    )
    assert collect_neighbor_lists(result) == {
        i: reference_knn(query, points, ids, 7, metric)
        for i, query in enumerate(queries)
    }


def test_multi_pass_cell_partitioning_with_large_k(
    spark, in_cells, problem, monkeypatch
):
    monkeypatch.setattr(regions, "FAN_OUT", 3)
    points, labels, ids, queries = problem
    with settings(spark, {cells.CELL_ROWS_SETTING: "16", GROUP_LIMIT_SETTING: "10"}):
        index = NeighborIndex(vectors(spark, points, labels, ids))
        result = index.nearest(vectors(spark, queries), 30)
    assert collect_neighbor_lists(result) == {
        i: reference_knn(query, points, ids, 30) for i, query in enumerate(queries)
    }


def test_results_are_complete_when_size_limits_are_exceeded(
    spark, in_cells, problem, monkeypatch
):
    monkeypatch.setattr(regions, "MAP_BYTES", 1000)
    monkeypatch.setattr(cells, "MOST_GROWTH", 1)
    monkeypatch.setattr(cells, "LISTED_CELLS", 2)
    points, labels, ids, queries = problem
    result = NeighborIndex(vectors(spark, points, labels, ids)).nearest(
        vectors(spark, queries), 7
    )
    assert collect_neighbor_lists(result) == {
        i: reference_knn(query, points, ids, 7) for i, query in enumerate(queries)
    }


@pytest.mark.parametrize("most_neighbors", [30, 29])
def test_small_query_set_with_and_without_shortlist(
    spark, in_cells, problem, monkeypatch, most_neighbors
):
    monkeypatch.setattr(shortlist, "MOST_NEIGHBORS", most_neighbors)
    monkeypatch.setattr(shortlist, "ROWS_PER_SIFT", 40)
    points, labels, ids, queries = problem
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        result = nearest_for_few(
            vectors(spark, queries[:6]), vectors(spark, points, labels, ids), 5
        )
    assert collect_neighbor_lists(result) == {
        i: reference_knn(query, points, ids, 5) for i, query in enumerate(queries[:6])
    }


def test_groups_are_searched_separately(spark, either_layout, problem):
    points, labels, _, queries = problem
    train_group = expr(
        "CASE WHEN id < 500 THEN 'large' WHEN id < 597 THEN null ELSE 'tiny' END"
    )
    query_group = expr("array('large', null, 'tiny', 'unknown')[int(id % 4)]")
    index = NeighborIndex(
        vectors(spark, points, labels).withColumn("g", train_group), by=["g"]
    )
    result = index.nearest(vectors(spark, queries).withColumn("g", query_group), 5)
    ids_by_group = [range(500), range(500, 597), range(597, 600), range(0)]
    assert collect_neighbor_lists(result) == {
        i: reference_knn(query, points[ids_by_group[i % 4]], ids_by_group[i % 4], 5)
        for i, query in enumerate(queries)
    }


def test_feature_subset_views_match_separate_searches(spark, either_layout, problem):
    points, labels, ids, queries = problem
    subsets = [[0, 1, 2], [2, 0], [1]]
    views = [View(subset) for subset in subsets]
    queries_df = in_every_view(vectors(spark, queries[:40]), views)
    result = NeighborIndex(vectors(spark, points, labels, ids)).nearest(
        queries_df, 4, views=views
    )
    assert collect_neighbor_lists(result.withColumn("id", expr("100 * view + id"))) == {
        100 * view_idx + i: reference_knn(query[subset], points[:, subset], ids, 4)
        for view_idx, subset in enumerate(subsets)
        for i, query in enumerate(queries[:40])
    }


def test_scaled_and_filtered_views_match_separate_searches(
    spark, either_layout, problem
):
    points, labels, _, queries = problem
    scaler = Scaler([0.1, -3.0, 0.7], [0.3, 0.0, 11.0])
    views = [
        View([0, 1, 2], scaler, parts=[0, 1, 2]),
        View([0, 1, 2], parts=[1, 3], k=2),
        View([2, 0], scaler, parts=[2]),
        View([0, 1, 2], parts=[]),
    ]
    parts = Parts(expr("int(id % 4)"), [len(points) // 4] * 4)
    index = NeighborIndex(vectors(spark, points, labels), parts=parts)
    result = index.nearest(
        in_every_view(vectors(spark, queries[:40]), views), 4, views=views
    )

    def expected_neighbors(view, query):
        train_ids = np.flatnonzero(np.isin(np.arange(len(points)) % 4, view.parts))
        stacked = np.vstack([query, points[train_ids]])
        if view.scaler:
            stacked = (stacked - scaler.offsets) / [0.3, np.inf, 11.0]
        return reference_knn(
            stacked[0, view.positions],
            stacked[1:, view.positions],
            train_ids,
            view.k or 4,
        )

    assert collect_neighbor_lists(result.withColumn("id", expr("100 * view + id"))) == {
        100 * view_idx + i: expected_neighbors(view, query)
        for view_idx, view in enumerate(views)
        for i, query in enumerate(queries[:40])
    }


def test_nearest_others_excludes_self_but_keeps_duplicates(
    spark, either_layout, problem
):
    points = problem[0][:200]
    df = vectors(spark, points)
    assert collect_neighbor_lists(NeighborIndex(df).nearest_others(df, 3)) == {
        i: reference_knn(point, np.delete(points, i, 0), np.delete(range(200), i), 3)
        for i, point in enumerate(points)
    }


def test_neighbors_can_be_restricted_to_earlier_rows(spark, either_layout, problem):
    points = problem[0][:300]
    df = vectors(spark, points)
    assert collect_neighbor_lists(
        NeighborIndex(df).nearest(df, 4, below=col("id"))
    ) == {
        i: reference_knn(point, points[:i], range(i), 4)
        for i, point in enumerate(points)
    }


def test_empty_train_or_query_set(spark, either_layout):
    df = vectors(spark, [[0.0], [1.0]])
    assert collect_neighbor_lists(NeighborIndex(df.limit(0)).nearest(df, 3)) == {
        0: [],
        1: [],
    }
    assert NeighborIndex(df).nearest(df.limit(0), 3).count() == 0


def test_distances_match_column_expression(spark):
    rng = np.random.default_rng(2)
    train_df, queries_df = (vectors(spark, rng.normal(size=(n, 20))) for n in (50, 10))
    pairs_df = neighbor_rows(NeighborIndex(train_df).nearest(queries_df, 50)).join(
        train_df.selectExpr("id AS neighbor_id", "features AS other"), "neighbor_id"
    )
    distance_matches = euclidean_distance("features", "other", 20) == col("distance")
    assert pairs_df.filter(distance_matches).count() == 500


def test_radius_summary_matches_brute_force(spark, either_layout, problem):
    points, labels, ids, queries = problem
    radius = 2 / 7
    result = summarize_within(
        vectors(spark, queries), vectors(spark, points, labels, ids), radius
    )
    rows = result.collect()
    assert len(rows) == len(queries)
    for row in rows:
        neighbor_labels = labels[
            [reference_distance(queries[row.id], point) <= radius for point in points]
        ]
        assert row.neighbor_count == len(neighbor_labels)
        assert row.mean_label == (
            pytest.approx(neighbor_labels.mean()) if len(neighbor_labels) else None
        )


def test_calibrated_lists_meet_target_recall_regardless_of_partitioning(
    spark, either_layout
):
    rng = np.random.default_rng(3)
    train_df, queries_df = (
        vectors(spark, rng.normal(size=(n, 12))) for n in (12_000, 600)
    )
    with settings(spark, {cells.CELL_ROWS_SETTING: "1000"}):
        lists = calibrated_lists(train_df, queries_df, 10, recall=0.9)
        index = ListIndex(train_df, lists)
        exact = collect_neighbor_lists(NeighborIndex(train_df).nearest(queries_df, 10))
        approximate = collect_neighbor_lists(index.nearest(queries_df, 10))
        repartitioned_df = index.nearest(queries_df.repartition(3), 10, rebalance=False)
    assert lists.probes < len(lists.centers) / 2
    assert sum(len(set(exact[i]) & set(approximate[i])) for i in exact) >= 0.9 * 6000
    assert collect_neighbor_lists(repartitioned_df) == approximate


def test_plan_has_no_cross_join_or_single_partition_exchange(
    spark, either_layout, problem
):
    df = vectors(spark, problem[0])
    plan = physical_plan(NeighborIndex(df).nearest(df, 3))
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "SinglePartition")
    )


def test_rejects_invalid_arguments(spark):
    df = vectors(spark, [[0.0, 1.0]])
    index = NeighborIndex(df)
    with pytest.raises(ValueError, match="at least 1"):
        index.nearest(df, 0)
    with pytest.raises(ValueError, match="metric"):
        index.nearest(df, 1, metric="cosine")
    with pytest.raises(PythonException, match="differ in width"):
        index.nearest(vectors(spark, [[0.0]]), 1).collect()
