"""Tests for the memory a task retains during a search."""

import tracemalloc

import numpy as np
import pyarrow as pa

from neighborframe.operators.batches import lists
from neighborframe.operators.search import View
from neighborframe.operators.search.probes import KnnProbe


def test_task_does_not_cache_train_rows_for_every_view():
    points = np.random.default_rng(0).random((100_000, 11))
    ids = np.arange(len(points))
    features = lists(points.ravel(), ids.repeat(11), len(points))
    train = pa.record_batch({"id": ids, "features": features, "label": ids / 1})
    views = [View([*range(n), *range(n + 1, 11)]) for n in range(11)]
    tracemalloc.start()
    try:
        search = KnnProbe(1, "euclidean", views).prepare(train)
        for n, view in enumerate(views):
            query_batch = pa.record_batch(
                {"view": [n], "features": [view.project(points[n])]}
            )
            assert search(query_batch).to_pylist() == [
                [{"distance": 0, "id": n, "label": n}]
            ]
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < 8 * train.nbytes
