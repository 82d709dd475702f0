"""Tests for the task-local neighbor search, compared against brute-force search."""

from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from neighborframe.operators.search import block
from neighborframe.operators.search.block import METRICS, SearchBlock
from neighborframe.operators.search.tree import SplitTree
from tests.helpers import reference_distance, reference_knn

COARSE_FLOATS = st.integers(0, 4).map(lambda step: step / 10)
VALUES = st.sampled_from(
    [
        COARSE_FLOATS,
        st.floats(-1, 1),
        st.floats(allow_nan=False, allow_infinity=False),
        COARSE_FLOATS.map(lambda value: 1e6 + value * 1e-6),
        COARSE_FLOATS | st.sampled_from([1e-170, 3e-23, 2e19, 1e39, -1e160, -0.0]),
    ]
)


@st.composite
def problems(draw):
    values = draw(VALUES)
    num_dims = draw(st.integers(1, 4))
    sizes = draw(st.integers(1, 60)), 8
    return [
        draw(arrays(float, (n, num_dims), elements=values, fill=st.nothing()))
        for n in sizes
    ]


@pytest.fixture(autouse=True, scope="module")
def tiny_leaves():
    with mock.patch.multiple(
        block, LEAF_ROWS=6, _PAIRS_PER_STEP=10, _PAIRS_PER_MERGE=40
    ):
        with mock.patch.multiple(block, SLICE_ROWS=2, _BYTES_PER_STEP=400):
            with np.errstate(all="ignore"):
                yield


def to_neighbor_lists(pairs, num_queries):
    return [
        list(
            zip(
                pairs.distance[pairs.query == q].tolist(),
                pairs.row[pairs.query == q].tolist(),
            )
        )
        for q in range(num_queries)
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(problems(), st.integers(1, 9), st.sampled_from(METRICS))
def test_nearest_matches_brute_force_exactly(problem, k, metric):
    points, queries = problem
    actual = to_neighbor_lists(
        SearchBlock(points, k, metric).nearest(queries, k), len(queries)
    )
    assert actual == [
        reference_knn(q, points, range(len(points)), k, metric) for q in queries
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(problems(), st.integers(1, 5), arrays(int, 8, elements=st.integers(0, 60)))
def test_only_eligible_rows_are_returned(problem, k, eligible):
    points, queries = problem
    actual = to_neighbor_lists(
        SearchBlock(points, k).nearest(queries, k, eligible=eligible), len(queries)
    )
    assert actual == [
        reference_knn(q, points[:n], range(n), k) for q, n in zip(queries, eligible)
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(problems(), st.sampled_from([0.0, 0.1, 0.30000000000000004, 0.5, 1e20]))
def test_radius_counts_include_the_boundary(problem, radius):
    points, queries = problem
    counts = SearchBlock(points, len(points)).sum_within(
        queries, radius, np.ones((len(points), 1))
    )
    expected = [
        sum(reference_distance(q, p) <= radius for p in points) for q in queries
    ]
    assert counts[:, 0].tolist() == expected


def test_distance_bound_is_inclusive():
    points = np.arange(20.0)[:, None]
    pairs = SearchBlock(points, 5).nearest(np.array([[10.0]]), 5, bound=1.0)
    assert pairs.row.tolist() == [10, 9, 11]


def test_attached_subtrees_refine_base_tree_partitions():
    points = np.random.default_rng(0).random((200, 3))
    base_tree, leaves = SplitTree.grow(points, 60)
    subtrees = {
        leaf: SplitTree.grow(points[rows], 10)[0] for leaf, rows in leaves.items()
    }
    cell_ids = base_tree.grafted(subtrees).leaf_of(points)
    assert np.bincount(cell_ids).max() <= 10
    assert len(set(zip(cell_ids, base_tree.leaf_of(points)))) == len(set(cell_ids))


def test_exact_distances_are_computed_for_few_candidates_beyond_top_k():
    points, queries = np.split(np.random.default_rng(0).random((2_050, 6)), [2_000])
    with mock.patch.object(block, "distance", wraps=block.distance) as distance_spy:
        pairs = SearchBlock(points, 5).nearest(queries, 5)
    assert len(pairs.row) == 250
    assert sum(len(call.args[0]) for call in distance_spy.call_args_list) < 275
