"""Test data builders and brute-force reference implementations."""

from __future__ import annotations

import math
from contextlib import contextmanager
from pathlib import Path

import numpy as np

from neighborframe.operators.small import create_local_df

VECTOR_SCHEMA = "id bigint, features array<double>, label double"


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session options. A value of None unsets the option."""

    def apply(options):
        for key, value in options.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

    original_values = {key: spark.conf.get(key, None) for key in values}
    apply(values)
    try:
        yield
    finally:
        apply(original_values)


def vectors(spark, points, labels=None, ids=None):
    """Create a DataFrame of labeled vectors from a matrix."""
    ids = range(len(points)) if ids is None else ids
    labels = np.zeros(len(points)) if labels is None else labels
    rows = zip(
        map(int, ids), np.asarray(points, float).tolist(), np.asarray(labels).tolist()
    )
    return create_local_df(spark, rows, VECTOR_SCHEMA)


def reference_distance(left, right, metric="euclidean"):
    diffs = [abs(float(a) - float(b)) for a, b in zip(left, right, strict=True)]
    if metric == "chebyshev":
        return max(diffs)
    total = 0.0
    for diff in diffs:
        total += diff * diff if metric == "euclidean" else diff
    return math.sqrt(total) if metric == "euclidean" else total


def reference_knn(query, points, ids, k, metric="euclidean"):
    """Return ``(distance, id)`` for the k nearest neighbors, using a full sort."""
    return sorted(
        (reference_distance(query, p, metric), int(i)) for p, i in zip(points, ids)
    )[:k]


def collect_neighbor_lists(neighbors_df):
    """Return a mapping from query ID to its list of ``(distance, id)`` neighbors."""
    rows = neighbors_df.collect()
    assert len({row.id for row in rows}) == len(rows)
    return {row.id: [(n.distance, n.id) for n in row.neighbors] for row in rows}


def read_report_lines(folder) -> list[str]:
    """Read the lines of the latest text report in a folder."""
    files = sorted(Path(folder.latest().path).glob("*.txt"))
    return [line for file in files for line in file.read_text().splitlines()]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
