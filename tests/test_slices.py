"""Tests for pruning and correctness of in-task search, using the default leaf and slice sizes."""

import tracemalloc
from unittest import mock

import numpy as np
import pytest

from neighborframe.operators.search import block
from neighborframe.operators.search.block import METRICS, SearchBlock, distance


def make_edge_case_points(count):
    """Generate points with distance ties, one vector in 20% of rows, and a few extreme values."""
    points = np.random.default_rng(0).integers(0, 9, (count, 5)) / 7
    points[::5] = 3 / 7
    points[1::999, 0], points[2::999, 1], points[3::999, 2] = 1e25, -1e160, np.inf
    return points


def test_search_compares_under_ten_percent_of_rows():
    points, queries = np.split(np.random.default_rng(1).random((100_500, 8)), [100_000])
    with mock.patch.object(
        block, "_true_cells", wraps=block._true_cells
    ) as true_cells_spy:
        SearchBlock(points, 10).nearest(queries, 10)
    num_comparisons = sum(call.args[0].size for call in true_cells_spy.call_args_list)
    assert num_comparisons < len(queries) * len(points) / 10


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize(("count", "k"), [(1, 3), (257, 300), (9_001, 1), (9_001, 100)])
def test_sliced_knn_matches_brute_force_including_tie_order(metric, count, k):
    points = make_edge_case_points(count)
    queries = make_edge_case_points(9_100)[-60:]
    with np.errstate(all="ignore"):
        pairs = SearchBlock(points, k, metric).nearest(queries, k)
        distances = distance(queries[:, None], points, metric)
    assert np.array_equal(
        pairs.row, np.argsort(distances, kind="stable")[:, :k].ravel()
    )
    assert np.array_equal(pairs.distance, np.sort(distances)[:, :k].ravel())


@pytest.mark.parametrize("radius", [0.0, 3 / 7, 1e30])
def test_sliced_radius_search_matches_brute_force(radius):
    points = make_edge_case_points(9_001)
    queries = make_edge_case_points(9_100)[-60:]
    values = np.arange(float(len(points)))[:, None]
    with np.errstate(all="ignore"):
        sums = SearchBlock(points, len(points)).sum_within(queries, radius, values)
        assert np.array_equal(
            sums, (distance(queries[:, None], points) <= radius) @ values
        )


def test_peak_memory_stays_low_with_large_distance_bound():
    points, queries = np.split(np.random.default_rng(2).random((4_600, 11)), [4_000])
    tracemalloc.start()
    try:
        SearchBlock(points, 10).nearest(queries, 10, bound=100.0)
        assert tracemalloc.get_traced_memory()[1] < 10 << 20
    finally:
        tracemalloc.stop()
