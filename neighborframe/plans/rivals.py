"""Jobs that fit alternative models on the archive as benchmarks for the neighbor model.

Each job saves its model and then uses the reloaded copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from neighborframe.functions.grades import is_good
from neighborframe.models.forest import ForestModel
from neighborframe.models.linear import LinearModel, LogisticModel
from neighborframe.models.prototypes import fit_prototypes
from neighborframe.models.spaces import FeatureWeights, PrincipalComponents
from neighborframe.models.support_vector import SupportVectorModel
from neighborframe.operators.holdout import split_by_id
from neighborframe.operators.metrics import compute_error_metrics
from neighborframe.operators.prediction import predict
from neighborframe.operators.search import NeighborIndex
from neighborframe.plans.holdouts import select_sample_columns
from neighborframe.sources.folders import resolve_output_folder
from neighborframe.sources.records import read_graded
from neighborframe.wine import DEFAULT_K, WIDTH

__all__ = [
    "good_wine_classifier",
    "learned_feature_weights",
    "linear_baseline",
    "principal_component_knn",
    "prototype_model",
    "support_vector_regression",
    "tree_ensemble_regression",
]

COMPONENTS = 5


def linear_baseline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the test samples with ridge regression.

    Inference is far cheaper than with a neighbor model, which therefore has to be more accurate to
    be worth running.
    """
    train_df, test_df = split_by_id(read_graded(spark, data_dir))
    model = _save_and_reload(LinearModel.fit(train_df, WIDTH), spark, output)
    return select_sample_columns(model.predict(test_df), "prediction")


def support_vector_regression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the test samples by support vector regression with a Gaussian kernel.

    It captures nonlinear effects that the linear model misses, and stores only a few hundred rows.
    """
    train_df, test_df = split_by_id(read_graded(spark, data_dir))
    model = _save_and_reload(SupportVectorModel.fit(train_df, WIDTH), spark, output)
    return select_sample_columns(model.predict(test_df), "prediction")


def tree_ensemble_regression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the test samples with a random forest.

    Trees are insensitive to feature scaling and irrelevant features, the two weak points of neighbor
    models.
    """
    train_df, test_df = split_by_id(read_graded(spark, data_dir))
    if train_df.isEmpty():
        return select_sample_columns(
            test_df, lit(None).cast("double").alias("prediction")
        )
    return select_sample_columns(
        _save_and_reload(ForestModel.fit(train_df), spark, output).predict(test_df),
        "prediction",
    )


def good_wine_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each test sample's probability of being good with logistic regression.

    Unlike a rounded grade, a probability can be ranked and thresholded at any value.
    """
    train_df, test_df = split_by_id(read_graded(spark, data_dir))
    model = LogisticModel.fit(
        train_df.withColumn("label", is_good("label").cast("double")), WIDTH
    )
    return (
        _save_and_reload(model, spark, output)
        .predict(test_df)
        .select(
            col("id").alias("sample_id"),
            is_good("label").alias("is_good"),
            "probability",
        )
    )


def principal_component_knn(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the test samples with k-NN on the first five principal components.

    A search in fewer dimensions is much cheaper. ``explained_share`` is the fraction of variance
    that the components explain.
    """
    train_df, test_df = split_by_id(read_graded(spark, data_dir))
    pca = _save_and_reload(
        PrincipalComponents.fit(train_df, WIDTH, COMPONENTS), spark, output
    )
    scored_df = predict(
        NeighborIndex(pca.transform(train_df)), pca.transform(test_df), DEFAULT_K
    )
    explained_variance = lit(pca.explained_share).cast("double")
    return select_sample_columns(
        scored_df, "prediction", explained_variance.alias("explained_share")
    )


def learned_feature_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Learn per-feature weights for the distance metric from the training set.

    Returns one row per feature with its weight, and the holdout RMSE with and without weights.
    """
    train_df, test_df = split_by_id(read_graded(spark, data_dir))
    model = _save_and_reload(FeatureWeights.fit(train_df, WIDTH), spark, output)

    def union_weighted_and_unweighted(df: DataFrame) -> DataFrame:
        unweighted_df = model.scaler.apply(df).withColumn("weighted", lit(False))
        return unweighted_df.union(
            model.transform(df).withColumn("weighted", lit(True))
        )

    scored_df = predict(
        NeighborIndex(union_weighted_and_unweighted(train_df), ["weighted"]),
        union_weighted_and_unweighted(test_df),
        DEFAULT_K,
    )
    return (
        compute_error_metrics(scored_df, ["weighted"])
        .selectExpr(
            "max(rmse) FILTER (WHERE weighted) AS weighted_rmse",
            "max(rmse) FILTER (WHERE NOT weighted) AS plain_rmse",
        )
        .filter("plain_rmse IS NOT NULL")
        .select(posexplode(lit(model.weights)).alias("feature_index", "weight"), "*")
    )


def prototype_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize the graded archive as up to 64 cluster centers with their mean grades.

    Scoring against the centers is cheap regardless of the archive's size. Returns one row per
    center.
    """
    model = _save_and_reload(
        fit_prototypes(read_graded(spark, data_dir), WIDTH), spark, output
    )
    return model.train.selectExpr(
        "int(id) AS prototype_id",
        "features AS center",
        "members",
        "label AS mean_quality",
        "cost",
    )


def _save_and_reload(model, spark: SparkSession, output: str | None):
    model_folder = resolve_output_folder(spark, output) / "model"
    model.save(model_folder)
    return type(model).load(model_folder)
