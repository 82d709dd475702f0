"""Brute-force NumPy k-NN reference implementation, for results that SQL cannot express."""

from __future__ import annotations

import numpy as np
import pandas as pd

from neighborframe.wine import FEATURES


def read_samples(data_dir: str, graded: bool = True):
    """Return the ids, features and labels of the valid samples, sorted by id."""
    pdf = pd.read_parquet(f"{data_dir}/wine_samples.parquet").sort_values("sample_id")
    pdf = pdf[np.isfinite(pdf[[*FEATURES, *["quality"] * graded]]).all(axis=1)]
    return (
        pdf.sample_id.to_numpy(),
        pdf[list(FEATURES)].to_numpy(),
        pdf.quality.to_numpy(),
    )


def read_vectors(
    data_dir: str, table_name: str, id_column: str, vector_column: str, width: int
):
    """Return the ids and valid vectors from an array column, deduplicated and sorted by id."""
    pdf = pd.read_parquet(f"{data_dir}/{table_name}.parquet").drop_duplicates(id_column)
    valid_mask = [
        v is not None and len(v) == width and np.isfinite(v).all()
        for v in pdf[vector_column]
    ]
    pdf = pdf[valid_mask].sort_values(id_column)
    return pdf[id_column].to_numpy(), np.stack(pdf[vector_column].tolist()).astype(
        float
    )


def scale(points, fit_on=None):
    fit_on = points if fit_on is None else fit_on
    data_min = fit_on.min(axis=0)
    data_range = np.ptp(fit_on, axis=0)
    return np.divide(
        points - data_min, data_range, out=np.zeros_like(points), where=data_range > 0
    )


def pairwise_distances(queries, train):
    return np.sqrt(
        sum((queries[:, i, None] - train[:, i]) ** 2 for i in range(train.shape[1]))
    )


def predictions_by_k(queries, train, labels, max_k):
    """Return a matrix whose column ``k - 1`` holds the predictions from k neighbors."""
    neighbor_labels = labels[
        np.argsort(pairwise_distances(queries, train), axis=1, kind="stable")
    ]
    label_sums = np.pad(neighbor_labels, ((0, 0), (0, max_k)))[:, :max_k].cumsum(axis=1)
    return label_sums / np.arange(1, max_k + 1)


def holdout_errors(points, labels, max_k=10):
    """Return prediction minus label for the last 10% of rows, with one column per k."""
    train_size = int(0.9 * len(points))
    predictions = predictions_by_k(
        points[train_size:], points[:train_size], labels[:train_size], max_k
    )
    return predictions - labels[train_size:, None]


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors), axis=0))


def subset_rmse(points, labels, subset):
    return float(rmse(holdout_errors(points[:, sorted(subset)], labels))[-1])


def select_and_tune(points, labels):
    """Return the features selected by ablation, the best k for them, and the errors at that k."""
    all_features = set(range(points.shape[1]))
    baseline = round(subset_rmse(points, labels, all_features), 9)
    selected = [
        f
        for f in all_features
        if round(subset_rmse(points, labels, all_features - {f}), 9) > baseline
    ]
    selected = sorted(selected or all_features)
    errors = holdout_errors(points[:, selected], labels, 100)
    best_index = int(np.argmin(rmse(errors).round(9)))
    return selected, best_index + 1, errors[:, best_index]
