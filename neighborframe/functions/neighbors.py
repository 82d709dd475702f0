"""Expressions that compute predictions from nearest-neighbor search results.

They read the ``neighbors`` column: an array of ``(distance, id, label)``, nearest first.
If ``k`` is a string, it is the name of a column that holds a per-row k.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, transform

from neighborframe.functions.grades import GOOD_GRADE_THRESHOLD, grade_class


def _array_sum_sql(array: str) -> str:
    return f"aggregate({array}, 0D, (total, term) -> total + term)"


def has_neighbors() -> Column:
    """Return true if the search found at least one training row."""
    return expr("size(neighbors) > 0")


def mean_label(k: int | str) -> Column:
    """Sum the ``k`` nearest labels and divide by ``k``, even if fewer exist. Null if none exist."""
    return expr(
        f"if(size(neighbors) > 0, {_array_sum_sql(f'slice(neighbors.label, 1, {k})')} / {k}, null)"
    )


def pooled_mean_label(k: int | str, duplicate_count: str) -> Column:
    """Return the mean label for duplicate query vectors whose candidates are pooled.

    In a pool of m queries every training row appears m times, so the first ``k`` entries are all
    copies of the nearest ``k div m`` neighbors plus ``k mod m`` copies of the next one.
    """
    num_full_neighbors = f"int({k} div {duplicate_count})"
    label_sum = (
        f"{_array_sum_sql(f'slice(neighbors.label, 1, {num_full_neighbors})')} * {duplicate_count}"
        f" + coalesce(get(neighbors.label, {num_full_neighbors}), 0D) * ({k} % {duplicate_count})"
    )
    return expr(f"if(size(neighbors) > 0, ({label_sum}) / {k}, null)")


def mean_distance() -> Column:
    """Return the mean distance to the neighbors."""
    return expr(f"try_divide({_array_sum_sql('neighbors.distance')}, size(neighbors))")


def farthest_distance() -> Column:
    """Return the distance to the farthest neighbor."""
    return expr("try_element_at(neighbors, -1).distance")


def kth_distance(k: int | str) -> Column:
    """Return the distance to the ``k``-th nearest neighbor, or infinity if there are fewer."""
    return expr(f"coalesce(get(neighbors, {k} - 1).distance, double('inf'))")


def exact_matches() -> Column:
    """Count the neighbors at distance 0."""
    return expr("size(filter(neighbors, n -> n.distance = 0))")


def distance_weighted_label() -> Column:
    """Return the mean label of exact matches, if any, else the inverse-distance weighted mean."""
    # Normalize by the nearest neighbor's weight, so weights lie in (0, 1] and cannot overflow.
    weight = "if(n.distance = 0, 1D, neighbors[0].distance / n.distance)"
    weighted_sum = _array_sum_sql(f"transform(neighbors, n -> n.label * {weight})")
    total_weight = _array_sum_sql(f"transform(neighbors, n -> {weight})")
    # Clip to the label range, which the mean could otherwise exceed through rounding error.
    capped_mean = (
        f"least(try_divide({weighted_sum}, {total_weight}), array_max(neighbors.label))"
    )
    return expr(f"greatest({capped_mean}, array_min(neighbors.label))")


def neighbor_classes() -> Column:
    """Return the grade class of each neighbor, nearest first."""
    return transform("neighbors.label", grade_class)


def majority_vote(classes: str) -> Column:
    """Return the majority vote as a ``(predicted_class, votes, good_share)`` struct.

    Ties are broken in favor of the class with the nearest neighbor.
    """
    vote_counts = (
        f"transform({classes}, own -> size(filter({classes}, other -> other = own)))"
    )
    return expr(
        f"""named_struct(
            'predicted_class',
                get({classes}, int(array_position({vote_counts}, array_max({vote_counts}))) - 1),
            'votes', array_max({vote_counts}),
            'good_share',
                try_divide(size(filter({classes}, c -> c >= {GOOD_GRADE_THRESHOLD})), size({classes})))"""
    )


def merge_neighbors(left: str, right: str, k: int | str) -> Column:
    """Merge two disjoint neighbor lists into the ``k`` nearest. If one is null, use the other."""
    merged = f"slice(sort_array(concat({left}, {right})), 1, {k})"
    return expr(f"coalesce({merged}, {left}, {right})")
