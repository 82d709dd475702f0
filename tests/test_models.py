"""Check fitted models against closed-form solutions and on held-out accuracy."""

from unittest import mock

import numpy as np
import pytest
from pyspark import SparkContext
from pytest import approx

from neighborframe.models.forest import ForestModel
from neighborframe.models.linear import LogisticModel
from neighborframe.models.prototypes import fit_prototypes
from neighborframe.models.support_vector import SupportVectorModel
from neighborframe.plans import rivals
from neighborframe.sources.records import read_graded
from tests import brute_force
from tests.helpers import vectors
from tests.odd_tables import make_edge_case_tables, write_tables


def split(data_dir):
    """Return train features, train labels, test features and test labels.

    Features are min-max scaled using the training set's ranges.
    """
    _, points, labels = brute_force.read_samples(data_dir)
    train_size = int(0.9 * len(points))
    points = brute_force.scale(points, points[:train_size])
    return (
        points[:train_size],
        labels[:train_size],
        points[train_size:],
        labels[train_size:],
    )


def column(df, name):
    return np.array([row[name] for row in sorted(df.collect())])


def ridge_predictions(train, labels, test, penalty):
    centered = train - train.mean(axis=0)
    gram = centered.T @ centered / len(train) + penalty * np.eye(train.shape[1])
    weights = np.linalg.solve(gram, centered.T @ labels / len(train))
    return labels.mean() + (test - train.mean(axis=0)) @ weights


def test_linear_baseline_matches_ridge_solution(spark, odd_dir):
    train, labels, test, _ = split(odd_dir)
    actual = column(rivals.linear_baseline(spark, odd_dir), "prediction")
    assert actual == approx(ridge_predictions(train, labels, test, 1e-6), rel=1e-9)


def test_logistic_fit_converges_to_zero_gradient(spark, odd_dir, output):
    train, labels, test, test_labels = split(odd_dir)
    result = rivals.good_wine_classifier(spark, odd_dir, output.path)
    model = LogisticModel.load(output / "model")

    def predict_proba(points):
        return 1 / (1 + np.exp(-model.intercept - points @ model.weights))

    residual = predict_proba(train) - (labels >= 6.5)
    assert residual.mean() == approx(0, abs=1e-11)
    assert train.T @ residual / len(train) == approx(
        -2e-4 * np.array(model.weights), abs=1e-11
    )
    assert column(result, "probability") == approx(predict_proba(test))
    assert (column(result, "is_good") == (test_labels >= 6.5)).all()


@pytest.mark.parametrize("labels", [[0, 0, 0, 0], [1, 1, 1, 1], [0, 0, 1, 1]])
def test_logistic_model_with_one_class_or_separable_classes(spark, labels):
    df = vectors(spark, [[0], [1], [8], [9]], labels)
    actual = column(LogisticModel.fit(df, 1).predict(df), "probability")
    assert actual == approx(labels, abs=0.02 if len(set(labels)) == 2 else 0)


def test_pca_knn_matches_brute_force(spark, odd_dir):
    train, labels, test, _ = split(odd_dir)
    _, singular_values, components = np.linalg.svd(
        train - train.mean(axis=0), full_matrices=False
    )
    test, train = (
        (points[:, None] * components[:5]).sum(axis=2) for points in (test, train)
    )
    result = rivals.principal_component_knn(spark, odd_dir)
    expected = brute_force.predictions_by_k(test, train, labels, 10)[:, -1]
    assert column(result, "prediction") == approx(expected)
    assert result.first().explained_share == approx(
        sum(singular_values[:5] ** 2) / sum(singular_values**2)
    )


@pytest.mark.parametrize(
    "job", [rivals.support_vector_regression, rivals.tree_ensemble_regression]
)
def test_nonlinear_models_outperform_linear_baseline(spark, larger_data_dir, job):
    train, labels, test, test_labels = split(larger_data_dir)
    predictions = column(job(spark, larger_data_dir), "prediction")
    rmse = brute_force.rmse(predictions - test_labels)
    assert rmse < brute_force.rmse(
        ridge_predictions(train, labels, test, 0) - test_labels
    )
    assert rmse < 0.9 * brute_force.rmse(labels.mean() - test_labels)
    with_predictions = np.column_stack([test, predictions])
    assert len(np.unique(with_predictions, axis=0)) == len(np.unique(test, axis=0))


@pytest.mark.parametrize(
    ("job", "model"),
    [
        (rivals.support_vector_regression, SupportVectorModel),
        (rivals.tree_ensemble_regression, ForestModel),
    ],
)
def test_predictions_are_unaffected_by_model_reload_or_test_labels(
    spark, odd_dir, tmp_path, output, job, model
):
    expected = dict(
        job(spark, odd_dir, output.path).select("sample_id", "prediction").collect()
    )
    reloaded = (
        model.load(output / "model").predict(read_graded(spark, odd_dir)).collect()
    )
    assert {
        row.id: row.prediction for row in reloaded if row.id in expected
    } == expected
    samples = [
        (*row[:-1], 0.0) if row[0] in expected else row
        for row in make_edge_case_tables()["wine_samples"]
    ]
    relabeled_df = job(
        spark, write_tables(tmp_path / "tables", {"wine_samples": samples})
    )
    assert dict(relabeled_df.select("sample_id", "prediction").collect()) == approx(
        expected, rel=1e-9
    )


def test_seeded_fits_are_independent_of_parallelism_and_partitioning(spark):
    points = np.random.default_rng(0).random((9_000, 2))
    df = vectors(spark, points, points.sum(axis=1))
    results = []
    for cores in (1, 16):
        with mock.patch.object(SparkContext, "defaultParallelism", cores):
            forest = ForestModel.fit(df.repartition(cores), trees=2, depth=3)
            prototypes = fit_prototypes(df.repartition(cores), 2, count=5)
        predictions = column(forest.predict(df.filter("id < 50")), "prediction")
        results.append([*predictions, *column(prototypes.train, "members")])
    assert results[0] == approx(results[1], rel=1e-9)


def test_learned_weights_outperform_uniform_weights(spark, larger_data_dir):
    train, labels, test, test_labels = split(larger_data_dir)
    rows = sorted(rivals.learned_feature_weights(spark, larger_data_dir).collect())
    weights = np.array([row.weight for row in rows])
    assert weights.min() >= 0 and weights.mean() == approx(1)
    scale = np.sqrt(weights)
    expected = brute_force.predictions_by_k(test * scale, train * scale, labels, 10)[
        :, -1
    ]
    assert rows[0].weighted_rmse == approx(brute_force.rmse(expected - test_labels))
    assert rows[0].weighted_rmse < rows[0].plain_rmse


@pytest.mark.parametrize("distinct", [0, 1, 3])
def test_fewer_distinct_vectors_than_prototypes(spark, distinct):
    df = vectors(spark, [[n / 10, 1.0] for n in range(distinct)] * 7)
    prototypes = fit_prototypes(df, 2).train.collect()
    assert [(row.members, row.cost) for row in prototypes] == [
        (7, approx(0))
    ] * distinct
