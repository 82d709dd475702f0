"""In-memory search within one task: a bounded block of train vectors against a batch of queries.

A float32 estimate with a known error bound prunes most pairs. Every pair that it cannot prune
gets its exact float64 distance, so the estimate never changes a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from neighborframe.operators.search.lists import InvertedLists
from neighborframe.operators.search.tree import SplitTree, box_distance

METRICS = ("euclidean", "manhattan", "chebyshev")

# Visiting a leaf has a fixed cost per query, so leaves are large. Smaller bounding boxes prune more
# rows, so each leaf is split into small slices.
LEAF_ROWS = 4096
SLICE_ROWS = 256
_SAMPLES_PER_CUT = 32

_PAIRS_PER_STEP = 1 << 17
_PAIRS_PER_MERGE = 1 << 16
_DISTANCES_PER_STEP = 1 << 11
_BYTES_PER_STEP = 5 << 19

# Outside this range of magnitudes, float32 underflows or overflows.
_TINY, _HUGE = 1e-35, 1e36

# Maps query indices and row indices to a mask of the pairs to exclude from the results.
_ThresholdFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


def distance(
    left: np.ndarray, right: np.ndarray, metric: str = "euclidean"
) -> np.ndarray:
    """Compute distances along the last axis, summing in feature order, which determines ties."""
    term_fn = np.square if metric == "euclidean" else np.abs
    combine_fn = np.maximum if metric == "chebyshev" else np.add
    total = 0.0
    for dim in range(left.shape[-1]):
        diff = left[..., dim] - right[..., dim]
        total = combine_fn(total, term_fn(diff, out=diff), out=diff)
    return np.sqrt(total) if metric == "euclidean" else total


class NeighborPairs(NamedTuple):
    """Query indices, train row indices and the distances between them."""

    query: np.ndarray
    row: np.ndarray
    distance: np.ndarray


class _Candidates(NamedTuple):
    """Pairs whose distance (squared, if Euclidean) lies between ``low`` and ``high``."""

    query: np.ndarray
    row: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SearchBlock:
    """An in-memory search index over train vectors given in tie-breaking order.

    Only the first ``copies`` rows of a heavily duplicated vector are kept, since a search for that
    many neighbors cannot return a later one.
    """

    def __init__(self, points: np.ndarray, copies: int, metric: str = "euclidean"):
        self.points, self.metric = points, metric
        self.tree, rows_by_leaf = _split(points, copies)
        self.leaves = {
            node: _LeafBlock(points, rows, metric)
            for node, rows in rows_by_leaf.items()
        }
        self.tree.enclose({node: leaf.box for node, leaf in self.leaves.items()})

    def nearest(
        self,
        queries: np.ndarray,
        k: int,
        bound: np.ndarray | float = np.inf,
        eligible: np.ndarray | None = None,
    ) -> NeighborPairs:
        """Return each query's ``k`` nearest rows within ``bound``, sorted by query, distance, row.

        The leaf containing a query gives an initial k-th distance, and leaves and slices beyond
        that distance are pruned. ``eligible`` restricts each query to that many leading rows.
        """
        selector = _TopKSelector(self, queries, k, np.full(len(queries), bound))
        exclude_fn = (
            None
            if eligible is None
            else lambda query_idx, row_idx: row_idx >= eligible[query_idx]
        )

        def scan_leaves(visits: Iterator[tuple[int, np.ndarray]]) -> None:
            for node, query_idx in visits:
                if node in self.leaves:
                    leaf = self.leaves[node]
                    for candidates in leaf.candidates(
                        queries, query_idx, selector.bound, k, exclude_fn
                    ):
                        selector.enter(candidates)
            selector.narrow()

        home_leaf = np.full(len(queries), -1)
        is_unbounded = ~np.isfinite(selector.bound)
        home_leaf[is_unbounded] = self.tree.leaf_of(queries[is_unbounded])
        scan_leaves(
            (node, np.flatnonzero(home_leaf == node)) for node in np.unique(home_leaf)
        )
        nearby_visits = self._visits(queries, selector.bound)
        scan_leaves(
            (node, query_idx[home_leaf[query_idx] != node])
            for node, query_idx in nearby_visits
        )
        return selector.settle()

    def sum_within(
        self, queries: np.ndarray, radius: float, values: np.ndarray
    ) -> np.ndarray:
        """For each query, sum the columns of ``values`` over the rows at most ``radius`` away."""
        sums = np.zeros((len(queries), values.shape[1]))
        radii = np.full(len(queries), radius)
        for node, query_idx in self.tree.leaves_near(queries, radii, self.metric):
            for chunk, rows, is_inside, is_borderline in self.leaves[node].within(
                queries, query_idx, radius
            ):
                query_pos, row_pos = _true_cells(is_borderline)
                distances = self._distances(queries, chunk[query_pos], rows[row_pos])
                is_inside[query_pos, row_pos] = distances <= radius
                sums[chunk] += is_inside @ values[rows]
        return sums

    def _visits(
        self, queries: np.ndarray, bound: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        return self.tree.leaves_near(queries, bound, self.metric)

    def _distances(
        self, queries: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        distances = np.empty(len(query_idx))
        for start in range(0, len(query_idx), _DISTANCES_PER_STEP):
            chunk = slice(start, start + _DISTANCES_PER_STEP)
            endpoints = queries.take(query_idx[chunk], axis=0), self.points.take(
                row_idx[chunk], axis=0
            )
            distances[chunk] = distance(*endpoints, self.metric)
        return distances


class IvfBlock(SearchBlock):
    """A block whose leaves are k-means inverted lists. A query scans only the lists it probes."""

    def __init__(
        self,
        points: np.ndarray,
        lists: InvertedLists,
        copies: int,
        metric: str = "euclidean",
    ):
        self.points = points
        self.metric = metric
        self.tree = lists
        self.leaves = {}
        for list_id, rows in lists.members(points).items():
            retained_idx = np.concatenate(
                list(_split(points[rows], copies)[1].values())
            )
            self.leaves[list_id] = _LeafBlock(points, rows[retained_idx], metric)

    def _visits(
        self, queries: np.ndarray, bound: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        return self.tree.visits(queries)


class _TopKSelector:
    """Tracks the top-``k`` candidate pairs and each query's shrinking distance ``bound``.

    Pruning uses only the estimates. Exact distances are computed for the final candidates, or
    earlier if too many ties accumulate.
    """

    def __init__(
        self, block: SearchBlock, queries: np.ndarray, k: int, bound: np.ndarray
    ):
        self.block = block
        self.queries = queries
        self.k = k
        self.bound = bound
        self._power = 2 if block.metric == "euclidean" else 1
        self._hold(
            _Candidates(*np.empty((2, 0), np.int32), *np.empty((2, 0), np.float32))
        )

    def enter(self, candidates: _Candidates) -> None:
        self._held.append(candidates)
        self._new += len(candidates.query)
        if self._new > max(self._kept, _PAIRS_PER_MERGE):
            self.narrow()
            if self._kept > 1.5 * len(self.queries) * self.k + _PAIRS_PER_MERGE:
                self.settle()

    def narrow(self) -> None:
        """Tighten each bound to the k-th smallest ``high`` and prune pairs provably beyond it."""
        if len(self._held) == 1:
            return
        candidates = _Candidates(*map(np.concatenate, zip(*self._held)))
        self._held.clear()
        # Positive floats sort like their bit patterns, so one integer sort orders by (query, high).
        sort_keys = candidates.query.astype(np.int64) << 32
        sort_keys |= candidates.high.view(np.uint32)
        sort_keys.sort()
        offsets = np.searchsorted(sort_keys, np.arange(len(self.queries) + 1) << 32)
        full_queries = np.flatnonzero(np.diff(offsets) >= self.k)
        kth_high = (
            sort_keys[offsets[full_queries] + self.k - 1]
            .astype(np.uint32)
            .view(np.float32)
        )
        self.bound[full_queries] = np.fmin(
            self.bound[full_queries], kth_high.astype(float) ** (1 / self._power)
        )
        retained_idx = np.flatnonzero(
            ~(candidates.low > (self.bound**self._power).take(candidates.query))
        )
        self._hold(_Candidates(*(column.take(retained_idx) for column in candidates)))

    def settle(self) -> NeighborPairs:
        """Keep and return each query's top ``k`` pairs by exact distance. Call ``narrow`` first."""
        (candidates,) = self._held
        distances = self.block._distances(
            self.queries, candidates.query, candidates.row
        )
        retained_idx = np.flatnonzero(~(distances > self.bound.take(candidates.query)))
        pairs = NeighborPairs(
            candidates.query[retained_idx],
            candidates.row[retained_idx],
            distances[retained_idx],
        )
        top_idx, kth_idx = (
            retained_idx[idx]
            for idx in _top_k_pair_indices(pairs, self.k, len(self.block.points))
        )
        self.bound[candidates.query[kth_idx]] = distances[kth_idx]
        self._hold(
            candidates := _Candidates(*(column.take(top_idx) for column in candidates))
        )
        return NeighborPairs(candidates.query, candidates.row, distances[top_idx])

    def _hold(self, candidates: _Candidates) -> None:
        self._held, self._kept, self._new = [candidates], len(candidates.query), 0


class _LeafBlock:
    """The train rows of one leaf in float32, centered on one of them to limit rounding error.

    Nearby rows are grouped into ``slices`` of ``slice_rows`` rows, with bounding boxes given by
    ``lows`` and ``highs``.
    """

    def __init__(self, points: np.ndarray, rows: np.ndarray, metric: str):
        rows, self.slice_rows = _split_into_slices(points, rows)
        members = np.asfortranarray(points.take(rows, axis=0))
        self.rows = rows.astype(np.int32)
        self.metric = metric
        self.power = 2 if metric == "euclidean" else 1
        self.box = members.min(axis=0), members.max(axis=0)
        self.origin = members[len(rows) // 2].copy()
        self.members = (members - self.origin).astype(np.float32)
        starts = range(0, len(rows), self.slice_rows)
        self.slices = [slice(start, start + self.slice_rows) for start in starts]
        self.lows = np.minimum.reduceat(self.members, starts)[..., None].copy()
        self.highs = np.maximum.reduceat(self.members, starts)[..., None].copy()
        # Each query needs up to one byte of memory per row, plus two float32 vectors per slice.
        self._step = _BYTES_PER_STEP // (len(rows) + 2 * self.lows.nbytes)
        if metric == "euclidean":
            squared_norms = np.square(self.members).sum(axis=1)
            self.members = np.column_stack(
                [-2 * self.members, squared_norms, np.ones_like(squared_norms)]
            )

    def candidates(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        bound: np.ndarray,
        k: int,
        exclude_fn: _ThresholdFn | None,
    ) -> Iterator[_Candidates]:
        """Yield pairs that may be within ``bound`` or, if it is infinite, in this leaf's top k."""
        query_idx, is_bounded = query_idx.astype(np.int32), np.isfinite(
            bound[query_idx]
        )
        for chunk in _steps(query_idx[~is_bounded], _PAIRS_PER_STEP // len(self.rows)):
            yield self._nearest(queries, chunk, k, exclude_fn)
        for chunk in _steps(query_idx[is_bounded], self._step):
            query_terms, size = self._terms(queries, chunk)
            limit = bound[chunk] ** self.power
            for query_pos, member_idx in self._close(
                query_terms, limit + self._error(limit, size)
            ):
                if exclude_fn:
                    is_eligible = ~exclude_fn(chunk[query_pos], self.rows[member_idx])
                    query_pos = query_pos[is_eligible]
                    member_idx = member_idx[is_eligible]
                estimates = self._estimate_pairs(
                    query_terms.take(query_pos, axis=0), member_idx
                )
                yield self._with_error(
                    chunk[query_pos], member_idx, estimates, size[query_pos]
                )

    def within(
        self, queries: np.ndarray, query_idx: np.ndarray, radius: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query and row indices, with masks of definite matches and borderline pairs."""
        query_terms, size = self._terms(queries, query_idx)
        limit = radius**self.power
        error = self._error(limit, size)
        lower = _to_float32_column(limit - error)
        upper = _to_float32_column(limit + error)
        chunks = _steps(np.arange(len(query_idx)), self._step)
        in_range = np.hstack(
            [self._reached(query_terms[chunk], upper[chunk, 0]) for chunk in chunks]
        )
        for row_slice, query_mask in zip(self.slices, in_range):
            for chunk in _steps(
                np.flatnonzero(query_mask), _PAIRS_PER_STEP // self.slice_rows
            ):
                estimates = self._estimate(query_terms[chunk], self.members[row_slice])
                is_inside = estimates < lower[chunk]
                yield query_idx[chunk], self.rows[row_slice], is_inside, ~(
                    is_inside | (estimates > upper[chunk])
                )

    def _nearest(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        k: int,
        exclude_fn: _ThresholdFn | None,
    ) -> _Candidates:
        query_terms, size = self._terms(queries, query_idx)
        estimates = self._estimate(query_terms, self.members)
        limit = np.inf
        if exclude_fn:
            is_excluded = exclude_fn(query_idx[:, None], self.rows)
            estimates[is_excluded] = np.inf
        if len(self.rows) >= k:
            kth_bound = _kth_smallest_upper_bound(estimates, k)
            limit = kth_bound + self._error(kth_bound, size)
        is_pruned = estimates > _to_float32_column(limit + self._error(limit, size))
        query_pos, member_idx = _true_cells(
            ~(is_pruned | is_excluded) if exclude_fn else ~is_pruned
        )
        return self._with_error(
            query_idx[query_pos],
            member_idx,
            estimates[query_pos, member_idx],
            size[query_pos],
        )

    def _close(
        self, query_terms: np.ndarray, limit: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query and member indices whose estimate is within ``limit``, in bounded chunks."""
        limit = limit.astype(np.float32)
        slice_idx, query_pos = np.nonzero(self._reached(query_terms, limit))
        # Comparing with zero is several times faster than comparing with a per-query limit.
        shifted_terms = query_terms.take(query_pos, axis=0)
        shifted_terms[:, -1] -= limit[query_pos]
        is_pruned = np.ones((len(query_pos), self.slice_rows), bool)
        offsets = np.searchsorted(slice_idx, range(len(self.slices) + 1)).tolist()
        for row_slice, (start, end) in zip(self.slices, pairwise(offsets)):
            if start < end:
                excess = self._estimate(
                    shifted_terms[start:end], self.members[row_slice]
                )
                np.greater(excess, 0, out=is_pruned[start:end, : excess.shape[1]])
        is_candidate = np.logical_not(is_pruned, out=is_pruned)
        chunk_size = (
            len(is_candidate)
            * _PAIRS_PER_STEP
            // (np.count_nonzero(is_candidate) * query_terms.shape[1] + 1)
            + 1
        )
        for start in range(0, len(is_candidate), chunk_size):
            chunk = slice(start, start + chunk_size)
            visit_idx, row_offset = _true_cells(is_candidate[chunk])
            yield query_pos[chunk][visit_idx], slice_idx[chunk][
                visit_idx
            ] * self.slice_rows + row_offset

    def _reached(self, query_terms: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Return a (slice, query) mask of the slice bounding boxes that are within ``limit``."""
        columns = np.ascontiguousarray(query_terms[:, :-2].T)
        return ~(
            box_distance(columns, self.lows, self.highs, self.metric) ** self.power
            > limit
        )

    def _terms(
        self, queries: np.ndarray, query_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the queries centered on ``origin`` with two extra terms, and their magnitudes."""
        centered = (queries.take(query_idx, axis=0) - self.origin).astype(np.float32)
        size = np.einsum("ij->i", np.abs(centered) ** self.power)
        bias = size if self.metric == "euclidean" else np.zeros_like(size)
        return np.column_stack([centered, np.ones_like(size), bias]), size

    def _estimate(self, query_terms: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Estimate all query-to-member distances. A query's last term acts as an additive bias.

        Euclidean distances are left squared, so they reduce to a single matrix product.
        """
        if self.metric == "euclidean":
            return query_terms @ members.T
        return (
            distance(query_terms[:, None, :-2], members, self.metric)
            + query_terms[:, -1:]
        )

    def _estimate_pairs(
        self, query_terms: np.ndarray, member_idx: np.ndarray
    ) -> np.ndarray:
        """Like ``_estimate``, but for one member per query."""
        members = self.members.T.take(member_idx, axis=1).T
        if self.metric == "euclidean":
            return np.einsum("ij,ij->i", query_terms, members)
        return distance(query_terms[:, :-2], members, self.metric)

    def _with_error(
        self,
        query_idx: np.ndarray,
        member_idx: np.ndarray,
        estimates: np.ndarray,
        size: np.ndarray,
    ) -> _Candidates:
        error = self._error(estimates, size)
        return _Candidates(
            query_idx, self.rows[member_idx], estimates - error, estimates + error
        )

    def _error(self, value: np.ndarray | float, size: np.ndarray) -> np.ndarray:
        """Return the error bound of an estimate near ``value`` for query magnitudes ``size``."""
        scale = np.abs(value) + size
        relative_error = 16 * (len(self.origin) + 4) * np.finfo(np.float32).eps
        return np.where(scale < _HUGE, relative_error * scale + _TINY, np.inf)


def _split(points: np.ndarray, copies: int) -> tuple[SplitTree, dict[int, np.ndarray]]:
    """Partition the points into leaves, capping heavily duplicated vectors at ``copies`` rows."""
    tree, rows_by_leaf = SplitTree.grow(points, LEAF_ROWS)
    return tree, {
        node: _limit_duplicates(points, rows, copies)
        for node, rows in rows_by_leaf.items()
    }


def _limit_duplicates(points: np.ndarray, rows: np.ndarray, copies: int) -> np.ndarray:
    """Keep the first ``copies`` rows of each vector, or all rows if none is heavily duplicated.

    ``rows`` must be in ascending order.
    """
    # An oversized leaf contains only one distinct vector.
    if len(rows) > LEAF_ROWS:
        return rows[:copies]
    members = points.take(rows, axis=0)
    # Equal vectors have equal sums, which are much cheaper to count.
    _, sum_counts = np.unique(np.einsum("ij->i", members), return_counts=True)
    if sum_counts.max() <= max(copies, SLICE_ROWS):
        return rows
    order = np.lexsort(members.T)
    is_excess = (members[order[copies:]] == members[order[:-copies]]).all(axis=1)
    return np.delete(rows, order[copies:][is_excess])


def _split_into_slices(points: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, int]:
    """Bisect ``rows`` along the widest axes. Return them in slice order, and the slice length."""
    depth = ((len(rows) - 1) // SLICE_ROWS).bit_length()
    # Pad all slices to the same length so that each level is split in one vectorized step.
    positions = np.arange(len(rows) + -len(rows) % 2**depth)[None]
    for _ in range(depth):
        row_idx = rows.take(positions, mode="clip")
        sample = points.take(
            row_idx.T[:: row_idx.shape[1] // _SAMPLES_PER_CUT + 1], axis=0
        )
        split_axes = np.abs(sample - sample.mean(axis=0)).sum(axis=0).argmax(axis=1)
        values = np.where(
            positions < len(rows), points[row_idx, split_axes[:, None]], np.inf
        )
        order = np.argpartition(values, positions.shape[1] // 2, axis=1)
        positions = np.take_along_axis(positions, order, axis=1).reshape(
            2 * len(positions), -1
        )
    return rows[positions[positions < len(rows)]], positions.shape[1]


def _kth_smallest_upper_bound(estimates: np.ndarray, k: int) -> np.ndarray:
    """Bound each row's k-th smallest value by the k-th smallest of its column-group minima."""
    num_groups = min(estimates.shape[1], max(SLICE_ROWS, 8 * k))
    truncated = estimates[:, : estimates.shape[1] // num_groups * num_groups]
    group_minima = truncated.reshape(len(estimates), -1, num_groups).min(axis=1)
    return np.partition(group_minima, k - 1, axis=1)[:, k - 1]


def _steps(indices: np.ndarray, max_size: int) -> Iterator[np.ndarray]:
    chunk_size = max(max_size, 1)
    return (
        indices[start : start + chunk_size]
        for start in range(0, len(indices), chunk_size)
    )


def _to_float32_column(limits: np.ndarray) -> np.ndarray:
    return limits.astype(np.float32)[:, None]


def _true_cells(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nonzero row and column indices of a sparse mask, skipping 8 zeros at a time."""
    packed = np.packbits(mask)
    nonzero_bytes = np.flatnonzero(packed != 0)
    set_bits = np.flatnonzero(np.unpackbits(packed[nonzero_bytes]).view(bool))
    return np.divmod(nonzero_bytes[set_bits >> 3] * 8 + (set_bits & 7), mask.shape[1])


def _top_k_pair_indices(
    pairs: NeighborPairs, k: int, rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each query's top ``k`` pairs in rank order, and of its k-th pair."""
    unique_distances, distance_rank = np.unique(pairs.distance, return_inverse=True)
    counts = np.bincount(pairs.query)
    # Sorting one composite integer key is several times faster than sorting by three keys.
    key_dims = (len(counts) + 1, len(unique_distances) + 1, rows)
    order = np.argsort(
        np.ravel_multi_index((pairs.query, distance_rank, pairs.row), key_dims)
    )
    rank = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
    return order[rank < k], order[rank == k - 1]
