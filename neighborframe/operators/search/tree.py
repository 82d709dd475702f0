"""A k-d tree that partitions feature space with median splits.

The tree serves two purposes: partitioning a large training set into the cells that Spark shuffles,
and pruning most of a cell's rows during the search within a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np

LEAF = -1

# Maps bounding box corners into query space. Must be coordinate-wise and order-preserving.
Projection = Callable[[np.ndarray], np.ndarray]

# Box distances are reduced by far more than any rounding error, so ties are never pruned.
_RELATIVE_TOLERANCE = 1e-12


@dataclass
class SplitTree:
    """An array-backed k-d tree. Node ``i`` routes a vector to ``child[i]`` if it is below
    ``cut[i]`` on ``axis[i]``, and to ``child[i] + 1`` otherwise. ``low`` and ``high`` hold the
    bounding box of the training rows under each node."""

    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    @classmethod
    def grow(
        cls, points: np.ndarray, leaf_size: int
    ) -> tuple[SplitTree, dict[int, np.ndarray]]:
        """Split ``points`` until each leaf has at most ``leaf_size`` rows or only duplicates.

        Returns the tree and the row indices of each leaf, in ascending order.
        """
        node_rows = [np.arange(len(points))]
        nodes = []
        leaves = {}
        for node, rows in enumerate(node_rows):
            node_rows[node] = None
            axis = _max_variance_axis(points, rows) if len(rows) > leaf_size else LEAF
            if axis == LEAF:
                leaves[node] = rows
                nodes.append((LEAF, 0.0, 0))
                continue
            values = points[rows, axis]
            split_value = _find_balanced_split(values)
            nodes.append((axis, split_value, len(node_rows)))
            left_mask = values < split_value
            node_rows += [rows.compress(left_mask), rows.compress(~left_mask)]
        return cls(*map(np.array, zip(*nodes))), leaves

    def grafted(self, subtrees: Mapping[int, SplitTree]) -> SplitTree:
        """Return a copy of this tree with the given leaves replaced by subtrees."""
        trees = [self, *subtrees.values()]
        offsets = np.cumsum([0] + [len(tree.axis) for tree in trees[:-1]])
        axis = np.concatenate([tree.axis for tree in trees])
        cut = np.concatenate([tree.cut for tree in trees])
        child = np.concatenate(
            [tree.child + offset for tree, offset in zip(trees, offsets)]
        )
        for node_array in (axis, cut, child):
            node_array[list(subtrees)] = node_array[offsets[1:]]
        return SplitTree(axis, cut, child)

    def enclose(self, leaf_boxes: Mapping[int, tuple[np.ndarray, np.ndarray]]) -> None:
        """Set the leaves' bounding boxes and propagate them up to the internal nodes."""
        shape = (len(self.axis), len(next(iter(leaf_boxes.values()))[0]))
        self.low, self.high = np.full(shape, np.inf), np.full(shape, -np.inf)
        for leaf, (low, high) in leaf_boxes.items():
            self.low[leaf], self.high[leaf] = low, high
        for node in np.flatnonzero(self.axis != LEAF)[::-1]:
            left = self.child[node]
            self.low[node] = np.minimum(self.low[left], self.low[left + 1])
            self.high[node] = np.maximum(self.high[left], self.high[left + 1])

    def enclose_by_cuts(self, width: int) -> None:
        """Derive bounding boxes from the splits alone, so they also cover rows added later."""
        shape = (len(self.axis), width)
        self.low, self.high = np.full(shape, -np.inf), np.full(shape, np.inf)
        for node in np.flatnonzero(self.axis != LEAF):
            left, axis = self.child[node], self.axis[node]
            self.low[left : left + 2], self.high[left : left + 2] = (
                self.low[node],
                self.high[node],
            )
            self.high[left, axis] = self.low[left + 1, axis] = self.cut[node]

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf that contains each vector."""
        nodes = np.zeros(len(vectors), np.int64)
        active = np.arange(len(vectors))
        while len(active := active[self.axis[nodes[active]] != LEAF]):
            curr = nodes[active]
            nodes[active] = self.child[curr] + ~(
                vectors[active, self.axis[curr]] < self.cut[curr]
            )
        return nodes

    def leaf_beside(self, vectors: np.ndarray, project: Projection) -> np.ndarray:
        """Return a leaf near each projected vector by greedily descending to the closer box."""
        nodes = np.zeros(len(vectors), np.int64)
        active = np.arange(len(vectors))
        while len(active := active[self.axis[nodes[active]] != LEAF]):
            left, active_vectors = self.child[nodes[active]], vectors[active]
            distances = [
                self._gap(active_vectors, child, project) for child in (left, left + 1)
            ]
            nodes[active] = left + (distances[1] < distances[0])
        return nodes

    def leaves_near(
        self,
        vectors: np.ndarray,
        radii: np.ndarray,
        metric: str,
        project: Projection = np.asarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the vectors whose search radius reaches its box."""
        columns = np.ascontiguousarray(vectors.T)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            low = project(self.low[node])[:, None]
            high = project(self.high[node])[:, None]
            distances = box_distance(columns.take(rows, axis=1), low, high, metric)
            rows = rows.compress(~(distances > radii.take(rows)))
            if not len(rows):
                continue
            if self.axis[node] == LEAF:
                yield node, rows
            else:
                stack += [(self.child[node] + 1, rows), (self.child[node], rows)]

    def leaf_ranks(self) -> np.ndarray:
        """Return each leaf's left-to-right rank. Leaves with similar ranks tend to be close."""
        ranks = np.zeros(len(self.axis), np.int64)
        stack = [0]
        next_rank = 0
        while stack:
            node = stack.pop()
            if self.axis[node] == LEAF:
                ranks[node], next_rank = next_rank, next_rank + 1
            else:
                stack += [self.child[node] + 1, self.child[node]]
        return ranks

    def _gap(
        self, vectors: np.ndarray, nodes: np.ndarray, project: Projection
    ) -> np.ndarray:
        low = project(self.low[nodes])
        high = project(self.high[nodes])
        return box_distance(vectors.T, low.T, high.T, "euclidean")


def _max_variance_axis(points: np.ndarray, rows: np.ndarray) -> int:
    """Return the axis with the largest spread, or ``LEAF`` if all rows are identical."""
    for step in (len(rows) // 128 + 1, 1):
        sample = points.take(rows[::step], axis=0)
        is_varying = sample.max(axis=0) > sample.min(axis=0)
        if is_varying.any():
            spread = np.abs(sample - sample.mean(axis=0)).mean(axis=0)
            return int(np.argmax(np.where(is_varying, spread, -1.0)))
    return LEAF


def _find_balanced_split(values: np.ndarray) -> float:
    """Return the threshold that most evenly splits ``values``, which must not all be equal."""
    mid = len(values) // 2
    median = np.partition(values, mid)[mid]
    above = values.compress(values > median)
    return median if np.count_nonzero(values < median) >= len(above) else above.min()


def box_distance(columns: np.ndarray, low: np.ndarray, high: np.ndarray, metric: str):
    """Compute distances from column vectors to boxes. Stacked boxes produce one row per box."""
    deltas = np.minimum(columns, high)
    np.maximum(deltas, low, out=deltas)
    deltas -= columns
    if metric == "euclidean":
        distances = np.sqrt(np.einsum("...ij,...ij->...j", deltas, deltas))
    else:
        np.abs(deltas, out=deltas)
        distances = (
            deltas.sum(axis=-2) if metric == "manhattan" else deltas.max(axis=-2)
        )
    return distances * (1 - _RELATIVE_TOLERANCE)
