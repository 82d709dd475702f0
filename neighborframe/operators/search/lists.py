"""Inverted file (IVF) index: train rows grouped by k-means centroid, probed nearest list first."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 8
_PAIRS_PER_STEP = 1 << 16
# With values quantized to this grid and clipped to this range, dot products are exact in float64.
# A vector's list assignment therefore doesn't depend on its batch or on the machine.
_GRID, _REACH = 2.0**-12, 2.0**6


@dataclass(frozen=True)
class InvertedLists:
    """Centroids (``centers``) of min-max scaled vectors, with their sample counts (``sampled``).

    A query probes its ``probes`` nearest lists, plus as many more as it takes to cover
    ``fewest_rows`` sampled rows.
    """

    centers: np.ndarray
    sampled: np.ndarray
    fewest_rows: int
    probes: int

    @classmethod
    def around(
        cls, sample: np.ndarray, num_lists: int, min_rows: int, num_probes: int
    ) -> InvertedLists:
        """Fit up to ``num_lists`` centroids with Lloyd's algorithm, seeded with the first rows."""
        sample = _snap_to_grid(sample)
        centers = np.unique(sample[:num_lists], axis=0)
        for _ in range(_KMEANS_ITERATIONS):
            clusters = _group_row_indices(_nearest_center(sample, centers))
            centers = _snap_to_grid(
                np.array([sample[rows].mean(axis=0) for _, rows in clusters])
            )
        sample_counts = np.bincount(
            _nearest_center(sample, centers), minlength=len(centers)
        )
        return cls(centers, sample_counts, min_rows, num_probes)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the list that each vector is assigned to."""
        return _nearest_center(vectors, self.centers)

    def members(self, vectors: np.ndarray) -> dict[int, np.ndarray]:
        """Map each list id to the ascending row indices of the ``vectors`` assigned to it."""
        return dict(_group_row_indices(self.leaf_of(vectors)))

    def ranked(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield all list ids per vector, nearest first, one chunk of vectors at a time."""
        return (
            np.argsort(dists, axis=1, kind="stable")
            for dists in _iter_center_distances(vectors, self.centers)
        )

    def probed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of vector row indices (ascending) and the list ids they probe."""
        # This many lists cover enough rows even if they are the smallest, so skip sorting the rest.
        max_lists_needed = (
            np.searchsorted(np.sort(self.sampled).cumsum(), self.fewest_rows) + 1
        )
        max_probes = min(max(max_lists_needed, int(self.probes)), len(self.centers))
        probe_counts, list_ids = [], []
        for dists in _iter_center_distances(vectors, self.centers):
            nearest_lists = _top_k_indices(dists, max_probes)
            sample_counts = self.sampled[nearest_lists]
            probe_mask = sample_counts.cumsum(axis=1) - sample_counts < self.fewest_rows
            probe_mask[:, : self.probes] = True
            probe_counts.append(probe_mask.sum(axis=1))
            list_ids.append(nearest_lists[probe_mask])
        return np.repeat(
            np.arange(len(vectors)), np.concatenate(probe_counts)
        ), np.concatenate(list_ids)

    def visits(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probed list id with the row indices of the ``vectors`` that probe it."""
        rows, list_ids = self.probed(vectors)
        return (
            (list_id, rows[pair_indices])
            for list_id, pair_indices in _group_row_indices(list_ids)
        )


def _snap_to_grid(vectors: np.ndarray) -> np.ndarray:
    return np.rint(np.clip(vectors, -_REACH, _REACH) / _GRID) * _GRID


def _iter_center_distances(
    vectors: np.ndarray, centers: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield chunks of squared distances to all centroids, minus each vector's squared norm."""
    chunk_size = _PAIRS_PER_STEP // len(centers) + 1
    points = np.column_stack([_snap_to_grid(vectors), np.ones(len(vectors))])
    coefficients = np.vstack([-2 * centers.T, np.square(centers).sum(axis=1)]).copy(
        order="C"
    )
    for start in range(0, max(len(points), 1), chunk_size):
        yield points[start : start + chunk_size] @ coefficients


def _top_k_indices(dists: np.ndarray, k: int) -> np.ndarray:
    """Return the first ``k`` columns of a stable argsort of each row."""
    kth_dists = np.partition(dists, k - 1, axis=1)[:, k - 1]
    rows, columns = np.divmod(
        np.flatnonzero(~(dists > kth_dists[:, None])), dists.shape[1]
    )
    sorted_columns = columns[np.lexsort((dists[rows, columns], rows))]
    return sorted_columns[
        np.searchsorted(rows, np.arange(len(dists)))[:, None] + np.arange(k)
    ]


def _nearest_center(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [dists.argmin(axis=1) for dists in _iter_center_distances(vectors, centers)]
    )


def _group_row_indices(group_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(group_ids, kind="stable")
    unique_ids, starts = np.unique(group_ids[order], return_index=True)
    return zip(unique_ids.tolist(), np.split(order, starts[1:]))
