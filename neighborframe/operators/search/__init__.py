"""Nearest-neighbor joins without a cross join."""

from neighborframe.operators.search.approximate import (
    ListIndex,
    calibrated_lists,
    fit_lists,
)
from neighborframe.operators.search.block import METRICS
from neighborframe.operators.search.index import NeighborIndex, neighbor_rows
from neighborframe.operators.search.radius import summarize_within
from neighborframe.operators.search.shortlist import nearest_for_few
from neighborframe.operators.search.views import (
    Parts,
    View,
    in_every_view,
    seen_through,
)

__all__ = [
    "METRICS",
    "ListIndex",
    "NeighborIndex",
    "Parts",
    "View",
    "calibrated_lists",
    "fit_lists",
    "in_every_view",
    "nearest_for_few",
    "neighbor_rows",
    "seen_through",
    "summarize_within",
]
