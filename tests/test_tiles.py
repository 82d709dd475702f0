"""Tests for the shuffle behavior of cell-partitioned neighbor search."""

import re
from unittest import mock

import numpy as np

from neighborframe.operators.search import NeighborIndex
from tests.helpers import collect_neighbor_lists, physical_plan, reference_knn, vectors
from tests.traffic import record_calls, get_max_cell_replication, get_search_parallelism


def test_neighbors_are_not_shuffled_and_skewed_vector_is_spread_across_tasks(
    spark, in_cells
):
    points = np.random.default_rng(0).integers(0, 9, (360, 3)) / 7
    points[::3] = 0.5
    labels = [None if n % 5 == 0 else float(n) for n in range(len(points))]
    df = vectors(spark, points, labels)
    checkpoint = type(df).checkpoint
    with mock.patch.object(
        type(df), "checkpoint", autospec=True, side_effect=checkpoint
    ) as checkpoint_spy:
        neighbors_df = NeighborIndex(df).nearest(df, 20)
    assert not any(
        "neighbors" in call.args[0].columns for call in checkpoint_spy.call_args_list
    )
    assert (
        "neighbors"
        not in re.split("Exchange", physical_plan(neighbors_df), maxsplit=1)[1]
    )

    results = neighbors_df.selectExpr(
        "id", "neighbors", "spark_partition_id() AS task"
    ).collect()
    assert sorted(row.id for row in results) == list(range(len(points)))
    assert np.bincount([row.task for row in results]).max() < len(points) // 3
    for row in results:
        expected = reference_knn(points[row.id], points, range(len(points)), 20)
        assert list(map(tuple, row.neighbors)) == [
            (dist, n, labels[n]) for dist, n in expected
        ]


def test_cell_replication_is_bounded_by_task_count(spark, in_cells):
    num_tasks = get_search_parallelism(spark)
    points = np.random.default_rng(1).random((80 * num_tasks, 11))
    df = vectors(spark, points)
    with record_calls(spark, "repartitionById") as shuffle_spy:
        neighbors_df = NeighborIndex(df).nearest_others(df, 99)
    assert get_max_cell_replication(shuffle_spy) <= num_tasks
    neighbor_lists = collect_neighbor_lists(neighbors_df)
    assert len(neighbor_lists) == len(points)
    for n in range(0, len(points), 7):
        assert (
            neighbor_lists[n]
            == reference_knn(points[n], points, range(len(points)), 100)[1:]
        )
