"""Model variants that are searched over the same stored training rows.

Dropping a feature or a fold, training on an expanding window of months or rescaling does not
require a copy of the training set: each task filters, projects and scales its own rows.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    explode,
    expr,
    lit,
    sequence,
    transform,
    try_divide,
    zeroifnull,
)

from neighborframe.functions.vectors import keep_features_per_row, sql_array, sql_double
from neighborframe.operators.scaling import Scaler

PART_COLUMN = "_part"

# Splits on a feature that a view ignores prune nothing, and excluded rows give no distance bound.
# A view therefore reuses cells only if it uses at least these fractions of their features and rows.
_FEATURE_FRACTION = 0.8
_ROW_FRACTION = 0.25


class Parts(NamedTuple):
    """A split of the training rows: each row's zero-based part ``number``, and part ``sizes``."""

    number: Column
    sizes: Sequence[int]


@dataclass(frozen=True)
class View:
    """A selection of the features at ``positions`` and the rows in ``parts``, scaled by ``scaler``.

    ``scaler=None`` disables scaling and ``parts=None`` selects all rows. Set ``k`` to find fewer
    neighbors than the other views.
    """

    positions: Sequence[int]
    scaler: Scaler | None = None
    parts: Collection[int] | None = None
    k: int | None = None

    @property
    def scaling(self) -> tuple[list[float], list[float]]:
        """The offsets and divisors of the selected features."""
        if self.scaler is None:
            return [0.0] * len(self.positions), [1.0] * len(self.positions)
        offsets = self.scaler.offsets
        divisors = self.scaler.divisors
        return [offsets[i] for i in self.positions], [
            divisors[i] for i in self.positions
        ]

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Select and scale this view's features. Results match ``seen_through`` bit for bit."""
        selected = vectors.take(self.positions, axis=-1)
        if self.scaler is None:
            return selected
        offsets, divisors = map(np.array, self.scaling)
        scaled = np.where(divisors == 0, 0.0, (selected - offsets) / divisors)
        return np.where(np.isnan(scaled), np.inf, scaled)

    def over(self, base: View) -> View:
        """Return the equivalent view for rows already projected and scaled by ``base``."""
        indices = [list(base.positions).index(position) for position in self.positions]
        if self.scaler is None and base.scaler is None:
            return replace(self, positions=indices)
        offsets, divisors = np.divide(
            replace(base, scaler=self.scaler).scaling, base.scaling[1]
        )
        return replace(self, positions=indices, scaler=Scaler(offsets, divisors))


def seen_through(queries: DataFrame, views: Sequence[View]) -> DataFrame:
    """Project and scale each row's ``features`` using the view indexed by its ``view`` column."""

    def lookup(values_by_view: Iterable[Iterable[str]]) -> Column:
        return expr(f"get({sql_array(map(sql_array, values_by_view))}, view)")

    max_width = max(len(view.positions) for view in views)
    df = queries.withColumn(
        "_positions", lookup(map(str, view.positions) for view in views)
    )
    features = keep_features_per_row("_positions", max_width)
    if any(view.scaler for view in views):
        offsets, divisors = (
            lookup(map(sql_double, v.scaling[n]) for v in views) for n in (0, 1)
        )
        features = transform(
            features,
            lambda value, i: zeroifnull(try_divide(value - offsets[i], divisors[i])),
        )
    return df.withColumn("features", features).drop("_positions")


def in_every_view(queries: DataFrame, views: Sequence[View]) -> DataFrame:
    """Explode the queries into one projected row per view, with a zero-based ``view`` index."""
    view_index = explode(sequence(lit(0), lit(len(views) - 1)))
    return seen_through(queries.withColumn("view", view_index), views)


def select_base_views(
    views: Sequence[View], sizes: Sequence[int]
) -> tuple[list[View], list[int]]:
    """Return a small set of base views to materialize, and the index of each view's base."""

    def get_parts(view: View) -> set[int]:
        return set(range(len(sizes)) if view.parts is None else view.parts)

    def is_compatible(base: View, view: View) -> bool:
        return (
            {*view.positions} <= {*base.positions}
            and get_parts(view) <= get_parts(base)
            and len(view.positions) >= _FEATURE_FRACTION * len(base.positions)
            and count_rows(view) >= _ROW_FRACTION * count_rows(base)
        )

    def find_compatible_views(base: View) -> list[int]:
        return [
            view_index
            for view_index, view in pending.items()
            if is_compatible(base, view)
        ]

    def count_rows(view: View) -> int:
        return sum(sizes[part] for part in get_parts(view))

    def merge_views(group: Collection[View]) -> View:
        positions = sorted({position for view in group for position in view.positions})
        return View(
            positions,
            _to_power_of_two_scaler(max(group, key=count_rows).scaler),
            set().union(*map(get_parts, group)),
        )

    def build_base(seed_view: View) -> View:
        """Build a base over ``seed_view``'s rows, greedily adding compatible views' features."""
        group = [seed_view]
        for view in pending.values():
            if get_parts(view) <= get_parts(seed_view):
                candidate = merge_views([*group, view])
                if all(is_compatible(candidate, member) for member in (view, *group)):
                    group.append(view)
        return merge_views(group)

    bases = []
    base_indices = [0] * len(views)
    pending = dict(enumerate(views))
    while pending:
        base = merge_views(pending.values())
        if not find_compatible_views(base):
            base = build_base(
                max(pending.values(), key=lambda v: (len(v.positions), count_rows(v)))
            )
        for view_index in find_compatible_views(base):
            base_indices[view_index] = len(bases)
            del pending[view_index]
        bases.append(base)
    return bases, base_indices


def _to_power_of_two_scaler(scaler: Scaler | None) -> Scaler | None:
    """Scale by nearby powers of two, which keeps cells well shaped without rounding error."""
    if scaler is None:
        return None
    divisors = [math.ldexp(0.5, math.frexp(divisor)[1]) for divisor in scaler.divisors]
    return Scaler([0.0] * len(divisors), divisors)
