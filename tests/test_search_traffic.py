"""Jobs that run many searches keep their shuffle and checkpoint volume low."""

import numpy as np
import pytest

from neighborframe.catalog import JOBS
from neighborframe.operators.graph import local_outlier_factors
from neighborframe.operators.labeling import TableShape
from neighborframe.operators.search import NeighborIndex, View, in_every_view
from tests.helpers import physical_plan, reference_knn, vectors
from tests.statements import STATEMENTS, assert_matches_sql
from tests.traffic import record_calls, get_max_cell_replication, get_search_parallelism


def assert_cell_shuffled_once_per_task(spark, job_name, input_dir):
    with record_calls(spark, "repartitionById") as shuffle_spy:
        result = JOBS[job_name](spark, input_dir).toArrow()
    assert get_max_cell_replication(shuffle_spy) <= get_search_parallelism(spark)
    assert_matches_sql(result, STATEMENTS[job_name], input_dir)


def test_feature_subsets_share_cell_replicas(spark, medium_data_dir, in_cells):
    assert_cell_shuffled_once_per_task(
        spark, "white_feature_importance", medium_data_dir
    )


def test_outlier_factors_checkpoint_edges_without_features_or_labels(spark):
    points = np.random.default_rng(2).random((60, 4))
    with record_calls(spark, "checkpoint") as checkpoint_spy:
        factors = (
            local_outlier_factors(vectors(spark, points), TableShape(60, 4), 5)
            .orderBy("id")
            .collect()
        )
    edge_schema = checkpoint_spy.call_args.args[0].schema.simpleString()
    assert (
        "distance" in edge_schema
        and "features" not in edge_schema
        and "label" not in edge_schema
    )

    neighbors = np.array(
        [reference_knn(point, points, range(60), 6)[1:] for point in points]
    )
    distances = neighbors[..., 0]
    neighbor_ids = neighbors[..., 1].astype(int)
    mean_reach_dist = np.maximum(distances, distances[neighbor_ids, -1]).mean(axis=1)
    assert [row.k_distance for row in factors] == distances[:, -1].tolist()
    assert [row.lof for row in factors] == pytest.approx(
        (1 / mean_reach_dist)[neighbor_ids].mean(axis=1) * mean_reach_dist
    )


def test_train_rows_are_not_shuffled_before_region_assignment(spark, in_cells):
    points = np.random.default_rng(6).random((200, 5))
    df = vectors(spark, points).localCheckpoint()
    views = [View(range(5)), View(range(4))]
    with record_calls(spark, "checkpoint") as checkpoint_spy:
        rows = (
            NeighborIndex(df)
            .nearest(in_every_view(df, views), 3, views=views)
            .collect()
        )
    assigned_df = checkpoint_spy.call_args_list[0].args[0]
    assert "_region" in assigned_df.columns and "Exchange" not in physical_plan(
        assigned_df
    )

    assert len(rows) == 400
    for row in rows:
        projected = points[:, : 5 - row.view]
        expected = reference_knn(projected[row.id], projected, range(200), 3)
        assert [(n.distance, n.id) for n in row.neighbors] == expected
