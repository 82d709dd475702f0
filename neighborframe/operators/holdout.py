"""Deterministic holdout splits: the first rows form the train set and the rest the test set."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise
from typing import Any, Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor, lit, when

from neighborframe.functions.neighbors import has_neighbors, mean_label
from neighborframe.functions.vectors import keep_features
from neighborframe.operators.labeling import TableShape
from neighborframe.operators.ordering import (
    RankQuery,
    compute_order_statistics,
    with_row_index,
)
from neighborframe.operators.scaling import FeatureRanges, fit_ranges
from neighborframe.operators.search import NeighborIndex, Parts

TRAIN_FRACTION = 0.9


class SplitPoint(NamedTuple):
    """A boundary in id order: ``rows`` rows precede ``next_id``, which is None at the end."""

    rows: int
    next_id: int | None

    @property
    def before(self) -> Column:
        """Predicate for the rows before the split point. It can be pushed down to the scan."""
        return expr("true" if self.next_id is None else f"id < {self.next_id}L")


def train_size(row_count: int, fraction: float = TRAIN_FRACTION) -> int:
    """Return the number of train rows out of ``row_count``, computed in double precision."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the train fraction must lie between 0 and 1, got {fraction}")
    return math.floor(row_count * fraction)


def find_split_points(
    df: DataFrame, row_count: int, positions: Sequence[int]
) -> list[SplitPoint]:
    """Return the split point at each position, in id order, of a table of ``row_count`` rows."""
    ids = compute_order_statistics(
        df, [RankQuery(col("id"), position, row_count) for position in positions]
    )
    return [SplitPoint(position, next_id) for position, next_id in zip(positions, ids)]


def find_group_split_points(
    df: DataFrame, key: str, split_specs: Sequence[tuple[Any, int, int]]
) -> list[SplitPoint]:
    """Like ``find_split_points`` within groups, for each ``(key value, group size, position)``."""
    queries = [
        RankQuery(when(col(key) == value, col("id")), position, group_size)
        for value, group_size, position in split_specs
    ]
    return [
        SplitPoint(query.position, next_id)
        for query, next_id in zip(queries, compute_order_statistics(df, queries))
    ]


def split_by_id(
    df: DataFrame, fraction: float = TRAIN_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """Return the unscaled train and test sets. If the train set is empty, so is the test set."""
    row_count = df.count()
    (split_point,) = find_split_points(df, row_count, [train_size(row_count, fraction)])
    return df.filter(split_point.before), df.filter(
        ~split_point.before if split_point.rows else lit(False)
    )


def split_index(split_points: Sequence[SplitPoint]) -> Column:
    """Return the number of split points at or before each row's ``id``."""
    indicators = [
        f"int(id >= {point.next_id}L)"
        for point in split_points
        if point.next_id is not None
    ]
    return expr(" + ".join(["0", *indicators]))


def parts_from_split_points(
    split_points: Sequence[SplitPoint], row_count: int
) -> Parts:
    """Divide a table of ``row_count`` rows into contiguous parts at ascending split points."""
    boundaries = [0, *(point.rows for point in split_points), row_count]
    return Parts(
        split_index(split_points), [end - start for start, end in pairwise(boundaries)]
    )


def fold_boundaries(row_count: int, num_folds: int) -> list[int]:
    """Return each fold's start position, followed by ``row_count``.

    Position p belongs to fold ``num_folds * p div row_count``.
    """
    return [-(-fold * row_count // num_folds) for fold in range(num_folds + 1)]


def ordered_split(
    df: DataFrame,
    order_by: Sequence[str | Column],
    by: Sequence[str] = (),
    fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Number each group's rows in ``order_by`` order and split them into train and test.

    Adds ``row_idx``, ``side`` (train or test) and, for test rows, a zero-based ``query_idx``.
    """
    test_offset = col("row_idx") - floor(col("group_rows") * float(fraction))
    return with_row_index(df, order_by, by).select(
        *df.columns,
        "row_idx",
        when(test_offset < 0, "train").otherwise("test").alias("side"),
        when(test_offset >= 0, test_offset).alias("query_idx"),
    )


@dataclass(frozen=True)
class Holdout:
    """Min-max scaled train and test sets, with the feature ranges used to scale them."""

    train: DataFrame
    test: DataFrame
    train_rows: int
    test_rows: int
    ranges: FeatureRanges

    @classmethod
    def split(
        cls,
        df: DataFrame,
        num_features: int,
        fraction: float = TRAIN_FRACTION,
        fit_on: Literal["all", "train"] = "all",
    ) -> Holdout:
        """Split labeled vectors by ``id`` and scale them, without shuffling or numbering rows.

        ``fit_on="all"`` fits the ranges on both train and test rows, as is customary for the wine
        models; ``"train"`` keeps test data from leaking into the model.
        """
        ranges = fit_ranges(df, num_features) if fit_on == "all" else None
        row_count = ranges.rows if ranges else df.count()
        (split_point,) = find_split_points(
            df, row_count, [train_size(row_count, fraction)]
        )
        return cls.at(
            df,
            row_count,
            split_point,
            ranges or fit_ranges(df.filter(split_point.before), num_features),
        )

    @classmethod
    def at(
        cls,
        df: DataFrame,
        row_count: int,
        split_point: SplitPoint,
        ranges: FeatureRanges,
    ) -> Holdout:
        """Split ``row_count`` rows at ``split_point`` and scale them with precomputed ranges."""
        train, test = (
            ranges.scaler.apply(df.filter(condition))
            for condition in (split_point.before, ~split_point.before)
        )
        return cls(train, test, split_point.rows, row_count - split_point.rows, ranges)

    @property
    def train_shape(self) -> TableShape:
        return TableShape(self.train_rows, self.ranges.shape.width)

    @cached_property
    def index(self) -> NeighborIndex:
        return NeighborIndex(self.train, shape=self.train_shape)

    def with_features(self, positions: Sequence[int]) -> Holdout:
        """Return the same split with only the features at ``positions``."""
        selected_features = keep_features(positions)
        train, test = (
            df.withColumn("features", selected_features)
            for df in (self.train, self.test)
        )
        return replace(self, train=train, test=test, ranges=self.ranges.of(positions))

    def neighbors(self, k: int, **search_options) -> DataFrame:
        """Return the test rows with their ``neighbors``, or no rows if the train set is empty."""
        return self.index.nearest(self.test, k, **search_options).filter(
            has_neighbors()
        )

    def predictions(self, k: int, **search_options) -> DataFrame:
        """Return the test rows with their ``neighbors`` and mean-label ``prediction``."""
        return self.neighbors(k, **search_options).withColumn(
            "prediction", mean_label(k)
        )
