"""Cross-validation search finds the 100 nearest neighbors in other folds while pruning most rows."""

from unittest import mock

import numpy as np
import pyarrow as pa

from neighborframe.operators.batches import lists
from neighborframe.operators.search import View, block
from neighborframe.operators.search.probes import KnnProbe
from neighborframe.operators.search.views import PART_COLUMN

K, FOLDS = 100, 10


def nearest_in_other_folds(points, folds, query_ids):
    ids = np.arange(len(points))
    width = points.shape[1]
    features = lists(points.ravel(), ids.repeat(width), len(points))
    train = pa.record_batch(
        {"id": ids, "features": features, "label": ids / 1, PART_COLUMN: folds}
    )
    views = [
        View(range(width), parts={*range(FOLDS)} - {fold}) for fold in range(FOLDS)
    ]
    queries = pa.record_batch({"features": features, "view": folds}).take(query_ids)
    neighbors = KnnProbe(K, "euclidean", views).prepare(train)(queries)
    return neighbors.flatten().field("id").to_numpy().reshape(len(query_ids), K)


def test_comparisons_per_query_grow_sublinearly_with_row_count():
    def mean_comparisons(num_rows):
        points = np.random.default_rng(0).random((num_rows, 8))
        with mock.patch.object(
            block, "_true_cells", wraps=block._true_cells
        ) as filter_spy:
            nearest_in_other_folds(
                points, np.arange(num_rows) * FOLDS // num_rows, np.arange(300)
            )
        return sum(call.args[0].size for call in filter_spy.call_args_list) / 300

    assert mean_comparisons(100_000) < 3 * mean_comparisons(10_000)


def test_duplicate_vectors_exclude_query_fold_and_break_ties_by_id():
    points = np.random.default_rng(1).integers(0, 4, (10_000, 6)) / 3
    points[::5] = 1 / 3
    folds = np.arange(len(points)) // 1_000
    query_ids = np.arange(0, len(points), 123)
    distances = block.distance(points[query_ids, None], points)
    distances[folds[query_ids, None] == folds] = np.inf
    expected = np.argsort(distances, kind="stable")[:, :K]
    assert np.array_equal(nearest_in_other_folds(points, folds, query_ids), expected)
