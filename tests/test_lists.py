"""Tests for selecting the inverted lists that a query probes."""

from unittest import mock

import numpy as np
import pytest

from neighborframe.operators.search.lists import InvertedLists


@pytest.mark.parametrize(
    ("fewest_rows", "probes"), [(0, 3), (20, 1), (10_000, 2), (5, 70)]
)
def test_probed_lists_match_full_ranking_without_computing_it(fewest_rows, probes):
    rng = np.random.default_rng(0)
    centroids, queries = (rng.integers(0, 5, (count, 3)) / 4 for count in (60, 200))
    lists = InvertedLists(centroids, rng.integers(0, 9, 60), fewest_rows, probes)
    expected = [
        (query_idx, list_id)
        for query_idx, ranking in enumerate(np.concatenate(list(lists.ranked(queries))))
        for rank, list_id in enumerate(ranking)
        if rank < probes or lists.sampled[ranking[:rank]].sum() < fewest_rows
    ]
    with mock.patch.object(InvertedLists, "ranked", side_effect=AssertionError):
        assert list(zip(*lists.probed(queries))) == expected
