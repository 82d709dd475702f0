"""Tests for metric edge cases and for estimates that are checked within a tolerance."""

import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from neighborframe.functions.grades import round_to_class
from neighborframe.operators.bootstrap import rmse_interval
from neighborframe.operators.labeling import to_labeled_vectors
from neighborframe.operators.metrics import evaluate
from neighborframe.operators.small import create_local_df
from neighborframe.plans.score_log import bootstrap_rmse_interval, regression_metrics

SCORED_SCHEMA = "prediction double, label double"


def test_round_to_class_rounds_half_up(spark):
    scores_df = create_local_df(
        spark, [(6.49,), (6.5,), (-2.5,), (1e300,)], "score double"
    )
    assert [row[0] for row in scores_df.select(round_to_class("score")).collect()] == [
        6,
        7,
        -2,
        None,
    ]


def test_zero_denominators(spark):
    metrics = evaluate(create_local_df(spark, [(5, 6), (6, 6)], SCORED_SCHEMA)).first()
    assert (
        metrics.r2,
        metrics.precision,
        metrics.recall,
        metrics.f1,
        metrics.accuracy,
    ) == (None, 0, 0, 0, 1)


def test_no_scored_rows(spark):
    metrics = evaluate(create_local_df(spark, [(None, 6)], SCORED_SCHEMA)).first()
    assert (metrics.row_count, metrics.scored_rows, metrics.tp, metrics.tn) == (
        1,
        0,
        0,
        0,
    )
    assert {
        metrics.mae,
        metrics.mse,
        metrics.rmse,
        metrics.ss_total,
        metrics.r2,
        metrics.accuracy,
    } == {None}


def test_negative_r2_and_custom_threshold(spark):
    metrics = evaluate(
        create_local_df(spark, [(4.5, 0), (6.5, 2)], SCORED_SCHEMA), threshold=5
    ).first()
    assert (metrics.r2, metrics.fp) == (1 - 40.5 / 2, 2)


@pytest.mark.parametrize("value", [None, math.nan, math.inf])
def test_null_or_non_finite_value_raises_unless_skipped(spark, value):
    df = create_local_df(
        spark, [(1, 1.0, 5.0), (2, value, 5.0)], "no int, a double, y double"
    )
    assert to_labeled_vectors(df, "no", ["a"], "y", skip_bad=True).count() == 1
    with pytest.raises(SparkRuntimeException, match="row 2"):
        to_labeled_vectors(df, "no", ["a"], "y").collect()


def test_bootstrap_bounds_match_naive_resampling(spark):
    rng = np.random.default_rng(4)
    errors = {"coarse": rng.normal(size=150).round(1), "heavy": rng.standard_t(3, 4500)}
    rows = [
        (name, error, 0.0)
        for name, model_errors in errors.items()
        for error in model_errors
    ]
    scored_df = create_local_df(spark, rows, f"model string, {SCORED_SCHEMA}")
    intervals = sorted(rmse_interval(scored_df, ["model"]).collect())
    for row in intervals:
        squared_errors = errors[row.model] ** 2
        resampled_rmse = np.sqrt(
            rng.choice(squared_errors, (4000, len(squared_errors))).mean(axis=1)
        )
        assert row.rmse == pytest.approx(np.sqrt(squared_errors.mean()))
        assert 0.01 < (resampled_rmse < row.lower_bound).mean() < 0.045
        assert 0.01 < (resampled_rmse > row.upper_bound).mean() < 0.045
    repartitioned = sorted(rmse_interval(scored_df.repartition(3), ["model"]).collect())
    assert [row[1:] for row in repartitioned] == [
        pytest.approx(row[1:], rel=1e-12) for row in intervals
    ]


def test_bootstrap_covers_every_model_with_valid_scores(spark, odd_dir):
    exact_metrics = {
        r.model_name: r
        for r in regression_metrics(spark, odd_dir).collect()
        if r.scored_rows
    }
    intervals = bootstrap_rmse_interval(spark, odd_dir).collect()
    assert {row.model_name for row in intervals} == set(exact_metrics)
    for row in intervals:
        assert row.scored_rows == exact_metrics[row.model_name].scored_rows
        assert row.rmse == pytest.approx(exact_metrics[row.model_name].rmse)
        assert 0 <= row.lower_bound <= row.rmse <= row.upper_bound
