"""End-to-end operator tests on an eleven-row dataset that can be verified by hand."""

import pytest
from pytest import approx

from neighborframe.functions.vectors import drop_features, keep_features
from neighborframe.operators.holdout import Holdout
from neighborframe.operators.labeling import to_labeled_vectors, compute_shape
from neighborframe.operators.metrics import evaluate
from neighborframe.operators.prediction import attach_labels, predict_pooled
from neighborframe.operators.small import create_local_df

ROWS = [
    (0, 0, 0, 5, 4),
    (1, 1, 10, 5, 5),
    (2, 3, 0, 5, 6),
    (3, 5, 60, 5, 7),
    (4, 6, 30, 5, 6),
    (5, 7, 70, 5, 8),
    (6, 0, 10, 5, 5),
    (7, 8, 80, 5, 8),
    (8, 5, 50, 5, 6),
    (9, 5, 50, 5, 7),
    (10, 2, 0, 5, 7),
]


@pytest.fixture(scope="module")
def rows(spark):
    df = create_local_df(spark, ROWS, "no int, a int, b int, c int, grade int")
    return to_labeled_vectors(df, "no", ["a", "b", "c"], "grade")


@pytest.fixture(scope="module")
def holdout(rows):
    return Holdout.split(rows, 3, fraction=0.6)


def column(df, name, order_by="id"):
    return [row[name] for row in df.orderBy(order_by).collect()]


def pooled(holdout, k):
    return attach_labels(
        predict_pooled(holdout.index, holdout.test, k), holdout.test, ["features"]
    )


def test_shape_and_feature_subsets(rows):
    assert compute_shape(rows) == (11, 3)
    subsets_df = rows.filter("id = 3").select(
        keep_features([2, 0]), drop_features([0], 3)
    )
    assert subsets_df.first() == ([5.0, 5.0], [60.0, 5.0])


def test_scaling_ranges_include_test_rows_and_constant_feature_scales_to_zero(holdout):
    assert (holdout.train_rows, holdout.test_rows) == (6, 5)
    assert column(holdout.train, "features")[5] == [7 / 8, 7 / 8, 0.0]


def test_scaling_ranges_can_be_fit_on_train_rows_only(rows):
    train_fit_holdout = Holdout.split(rows, 3, fraction=0.6, fit_on="train")
    assert column(train_fit_holdout.test, "features")[1] == [8 / 7, 8 / 7, 0.0]


def test_ties_are_broken_by_lowest_id(holdout):
    assert column(holdout.predictions(1), "prediction")[0] == 4.0


def test_per_row_predictions_and_metrics(holdout):
    scored_df = attach_labels(
        holdout.predictions(2).select("id", "prediction"), holdout.test, ["id"]
    )
    assert column(scored_df, "prediction") == [4.5, 7.5, 6.5, 6.5, 5.5]
    metrics = evaluate(scored_df).first()
    assert (metrics.mae, metrics.mse, metrics.rmse) == approx((0.7, 0.65, 0.65**0.5))
    assert (metrics.ss_total, metrics.ss_residual, metrics.r2) == approx(
        (5.2, 3.25, 0.375)
    )
    assert (metrics.tp, metrics.fp, metrics.fn, metrics.tn) == (2, 1, 1, 1)
    assert (metrics.accuracy, metrics.precision, metrics.recall, metrics.f1) == approx(
        (0.6, 2 / 3, 2 / 3, 2 / 3)
    )


def test_duplicate_test_vectors_pool_their_candidates(holdout):
    assert predict_pooled(holdout.index, holdout.test, 2).count() == 4
    assert column(pooled(holdout, 2), "prediction") == [4.5, 7.5, 7.0, 7.0, 5.5]
    assert column(pooled(holdout, 3), "prediction")[2] == approx(20 / 3)
