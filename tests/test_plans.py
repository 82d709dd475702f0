"""Tests for the physical plan properties that let jobs scale to large, skewed tables."""

import re
from unittest import mock

import numpy as np
import pytest

from neighborframe.catalog import JOBS
from neighborframe.operators import graph, small
from neighborframe.operators.correlation import pairwise_correlations
from neighborframe.operators.labeling import TableShape
from neighborframe.operators.prediction import attach_labels, predict_pooled
from neighborframe.operators.search import NeighborIndex
from neighborframe.operators.search.cells import CellIndex
from neighborframe.operators.search.probes import KnnProbe
from neighborframe.operators.search.views import View, select_base_views
from neighborframe.plans.feed import min_max_scale
from neighborframe.plans.holdouts import pooled_versus_row_predictions
from neighborframe.sources.records import read_graded
from neighborframe.streaming.scoring import join_grades_in_window
from tests.helpers import physical_plan, settings, vectors
from tests.statements import STATEMENTS, assert_matches_sql

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.3",
}


def make_points_with_duplicates(num_rows):
    points = np.random.default_rng(6).random((num_rows, 3))
    points[::3] = 0.5
    return points


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(pooled_versus_row_predictions(spark, data_dir))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(sample_id", plan)
    assert "alcohol" not in plan


def test_scaling_uses_no_joins_or_python_udfs(spark, data_dir):
    plan = physical_plan(min_max_scale(spark, data_dir))
    assert plan.count("Exchange") == 1
    assert not re.search("Join|Python|Arrow|remark", plan)


def test_hot_vector_is_split_across_tasks(spark, in_cells):
    df = vectors(spark, make_points_with_duplicates(900))
    index = CellIndex.cut(df, [], TableShape(900, 3), copies=5)
    result = index.search(index.admit(df), KnnProbe(400, "euclidean"), keep=["id"])
    rows = result.selectExpr(
        "spark_partition_id() AS task", "size(neighbors) AS cell"
    ).collect()
    assert len(rows) == 900
    assert np.bincount([row.task for row in rows]).max() <= 64
    assert max(row.cell for row in rows) <= 2 * 64
    assert "hashpartitioning" not in physical_plan(result)


def test_label_join_splits_skewed_vector_key(spark):
    df = vectors(spark, make_points_with_duplicates(9000)).repartition(8)
    pooled_df = predict_pooled(NeighborIndex(df), df, 3).drop("neighbors")
    with settings(spark, LARGE_DATA_SETTINGS):
        scored_df = attach_labels(pooled_df, df, ["features"])
        assert len(scored_df.collect()) == 9000
    assert "skew=true" in physical_plan(scored_df)


def make_skewed_df(spark):
    return spark.range(9000).selectExpr("id", "if(id % 3 = 0, 0, id) AS busy")


def test_grade_join_splits_skewed_assay_key(spark):
    grades_df = make_skewed_df(spark).selectExpr(
        "id AS grade_id",
        "busy AS assay_id",
        "id AS taster_id",
        "5 AS grade",
        "id AS micros",
    )
    predictions_df = spark.range(9000).selectExpr(
        "id AS assay_id", "-id AS micros", "5D AS prediction"
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        joined_df = join_grades_in_window(grades_df, predictions_df)
        assert len(joined_df.collect()) == 9000
    assert "skew=true" in physical_plan(joined_df)


def test_rank_join_splits_skewed_value_key(spark, monkeypatch):
    monkeypatch.setattr(small, "BROADCAST_ROWS", 0)
    df = make_skewed_df(spark).selectExpr("*", "sign(busy) AS level", "0 AS color")
    with settings(spark, LARGE_DATA_SETTINGS):
        correlations_df = pairwise_correlations(df, ["busy", "level"], ["color"])
        assert correlations_df.collect()[0].pair_rows == 9000
    assert "skew=true" in physical_plan(correlations_df)


def test_label_propagation_has_no_null_join_keys(spark):
    df = vectors(
        spark,
        make_points_with_duplicates(300),
        [None if n % 4 == 0 else 5.0 for n in range(300)],
    )
    with mock.patch.object(
        graph, "_average_neighbors", wraps=graph._average_neighbors
    ) as average_spy:
        estimates_df = graph.propagate_labels(df, TableShape(300, 3), k=3, steps=2)
    assert (
        estimates_df.count() == 75
        and estimates_df.filter("graded_neighbors = 3").count() > 0
    )
    assert all(
        call.args[0].filter("source IS NULL").isEmpty()
        for call in average_spy.call_args_list
    )


@pytest.mark.parametrize("name", ["select_tune_evaluate"])
def test_train_rows_are_not_replicated_per_variant(spark, odd_dir, in_cells, name):
    with mock.patch.object(CellIndex, "cut", wraps=CellIndex.cut) as cut_spy:
        result = JOBS[name](spark, odd_dir).toArrow()
    indexed_counts = [call.args[0].count() for call in cut_spy.call_args_list]
    assert 0 < max(indexed_counts) <= 4 / 3 * read_graded(spark, odd_dir).count()
    if name in STATEMENTS:
        assert_matches_sql(result, STATEMENTS[name], odd_dir)


def test_only_views_with_few_features_or_rows_get_dedicated_base_view():
    fold_views = [
        View([*range(n), *range(n + 1, 11)], parts={0, 1, 2} - {n % 3})
        for n in range(11)
    ]
    bases, base_indices = select_base_views(
        [*fold_views, View([1, 4]), View(range(11), parts=[3])], [9, 9, 9, 1]
    )
    assert base_indices == [0] * 11 + [2, 1]
    assert (bases[1].parts, bases[2].positions) == ({3}, [1, 4])


def test_views_adding_one_feature_share_base_views_in_pairs():
    bases, base_indices = select_base_views(
        [View([0, 1, 2, feature]) for feature in range(3, 11)], [100]
    )
    assert base_indices == [0, 0, 1, 1, 2, 2, 3, 3]
    assert [base.positions for base in bases] == [
        [0, 1, 2, n, n + 1] for n in (3, 5, 7, 9)
    ]
