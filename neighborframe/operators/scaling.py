"""Fit and apply per-feature scalers.

Fitting is a single aggregation that yields a few statistics per feature. Applying a scaler is a
projection with those statistics inlined as literals, so it needs no join or shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, transform, try_divide, zeroifnull

from neighborframe.functions.vectors import (
    MAX_UNROLLED_TERMS,
    keep_features,
    aggregate_per_feature,
    sql_array,
    sql_double,
    vector_from_template,
)
from neighborframe.operators.keyed import null_safe_join
from neighborframe.operators.labeling import TableShape
from neighborframe.operators.ordering import RankQuery, compute_order_statistics
from neighborframe.operators.small import broadcast_if_small, create_local_df


@dataclass(frozen=True)
class Scaler:
    """Maps a value ``v`` to ``(v - offset) / divisor``, unclipped, or to 0 if the divisor is 0."""

    offsets: Sequence[float]
    divisors: Sequence[float]

    def scaled(self, positions: Sequence[int] | None = None) -> Column:
        """Return the scaled ``features``, optionally only those at ``positions``, in that order."""
        all_positions = list(range(len(self.offsets)))
        positions = all_positions if positions is None else list(positions)
        if len(positions) <= MAX_UNROLLED_TERMS:
            return expr(sql_array(map(self._term, positions)))
        offsets, divisors = (
            expr(sql_array(sql_double(values[i]) for i in positions))
            for values in (self.offsets, self.divisors)
        )
        return transform(
            "features" if positions == all_positions else keep_features(positions),
            lambda value, i: zeroifnull(try_divide(value - offsets[i], divisors[i])),
        )

    def apply(self, df: DataFrame, positions: Sequence[int] | None = None) -> DataFrame:
        """Replace ``features`` with their scaled values."""
        return df.withColumn("features", self.scaled(positions))

    def _term(self, i: int) -> str:
        if self.divisors[i] == 0:
            return "0D"
        return f"(features[{i}] - {sql_double(self.offsets[i])}) / {sql_double(self.divisors[i])}"


@dataclass(frozen=True)
class FeatureRanges:
    """Per-feature minimum and maximum over ``rows`` vectors; all 0 for an empty table."""

    rows: int
    low: Sequence[float]
    high: Sequence[float]

    @classmethod
    def empty(cls, num_features: int) -> FeatureRanges:
        return cls(0, [0.0] * num_features, [0.0] * num_features)

    @classmethod
    def spanning(
        cls, partial_ranges: Iterable[FeatureRanges], num_features: int
    ) -> FeatureRanges:
        """Merge the feature ranges of several tables."""
        partial_ranges = [ranges for ranges in partial_ranges if ranges.rows]
        if not partial_ranges:
            return cls.empty(num_features)
        return cls(
            sum(ranges.rows for ranges in partial_ranges),
            [min(values) for values in zip(*(ranges.low for ranges in partial_ranges))],
            [
                max(values)
                for values in zip(*(ranges.high for ranges in partial_ranges))
            ],
        )

    @property
    def shape(self) -> TableShape:
        return TableShape(self.rows, len(self.low))

    @property
    def scaler(self) -> Scaler:
        """The min-max scaler for these ranges."""
        return Scaler(self.low, [high - low for low, high in zip(self.low, self.high)])

    def of(self, positions: Sequence[int]) -> FeatureRanges:
        """Return the ranges of the features at ``positions``."""
        return FeatureRanges(
            self.rows,
            *([bounds[i] for i in positions] for bounds in (self.low, self.high)),
        )

    def count_outside(self) -> Column:
        """Count the values in ``features`` that are strictly outside their range."""
        terms = (
            f"int(features[{i}] < {sql_double(low)} OR features[{i}] > {sql_double(high)})"
            for i, (low, high) in enumerate(zip(self.low, self.high))
        )
        return expr(" + ".join(terms) if self.rows else "0")


def aggregate_ranges(
    vectors: DataFrame, num_features: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's count ``rows`` and per-feature minima ``low`` and maxima ``high``."""
    return vectors.groupBy(*by).agg(
        expr("count(*) AS rows"),
        aggregate_per_feature("min", num_features).alias("low"),
        aggregate_per_feature("max", num_features).alias("high"),
    )


def fit_ranges(vectors: DataFrame, num_features: int) -> FeatureRanges:
    """Compute the feature ranges of the whole table."""
    ranges = FeatureRanges(*aggregate_ranges(vectors, num_features).first())
    return ranges if ranges.rows else FeatureRanges.empty(num_features)


def fit_ranges_by_key(
    vectors: DataFrame, num_features: int, key: str
) -> dict[Any, FeatureRanges]:
    """Collect the feature ranges per value of a known low-cardinality key, such as fold or color."""
    return {
        row[0]: FeatureRanges(*row[1:])
        for row in aggregate_ranges(vectors, num_features, [key]).collect()
    }


def fit_standard_scaler(vectors: DataFrame, num_features: int) -> Scaler:
    """Fit a scaler that standardizes features to mean 0 and population standard deviation 1."""
    moments = vectors.agg(
        aggregate_per_feature("avg", num_features),
        aggregate_per_feature("stddev_pop", num_features),
    ).first()
    return Scaler(*([value or 0.0 for value in vector] for vector in moments))


def compute_quantiles(
    vectors: DataFrame, shape: TableShape, denominator: int, numerators: Sequence[int]
) -> list[list]:
    """Return one vector of exact per-feature quantiles for each j in ``numerators``.

    Each quantile is the ``ceil(j * n / denominator)``-th smallest of the feature's n values.
    """
    row_count, num_features = shape
    queries = [
        RankQuery(expr(f"features[{i}]"), (j * row_count - 1) // denominator, row_count)
        for j in numerators
        for i in range(num_features)
    ]
    values = [value or 0.0 for value in compute_order_statistics(vectors, queries)]
    return [
        values[start : start + num_features]
        for start in range(0, len(values), num_features)
    ]


def fit_winsorized_scaler(vectors: DataFrame, shape: TableShape) -> Scaler:
    """Fit a standard scaler on values clipped to their 0.5th and 99.5th percentiles."""
    clipped = sql_array(
        f"greatest(least(features[{i}], {sql_double(high)}), {sql_double(low)})"
        for i, (low, high) in enumerate(
            zip(*compute_quantiles(vectors, shape, 200, (1, 199)))
        )
    )
    return fit_standard_scaler(
        vectors.selectExpr(f"{clipped} AS features"), shape.width
    )


def fit_robust_scaler(vectors: DataFrame, shape: TableShape) -> Scaler:
    """Fit an outlier-robust scaler that maps features to median 0 and interquartile range 1."""
    q1, median, q3 = compute_quantiles(vectors, shape, 4, (1, 2, 3))
    return Scaler(median, [high - low for low, high in zip(q1, q3)])


def scale_by_key(
    vectors: DataFrame, num_features: int, key: str, scalers: Mapping[Any, Scaler]
) -> DataFrame:
    """Scale each row with the scaler for its ``key``. Rows with no matching scaler are dropped."""
    key_type = vectors.schema[key].dataType.simpleString()
    scalers_df = create_local_df(
        vectors.sparkSession,
        [(value, scaler.offsets, scaler.divisors) for value, scaler in scalers.items()],
        f"`{key}` {key_type}, _offsets array<double>, _divisors array<double>",
    )
    return _scale_by_columns(
        null_safe_join(vectors, broadcast(scalers_df), [key]), num_features
    )


def scale_within_groups(
    vectors: DataFrame, num_features: int, by: Sequence[str]
) -> DataFrame:
    """Min-max scale each group by its own ranges. Supports high-cardinality grouping keys."""
    scalers_df = aggregate_ranges(vectors, num_features, by).selectExpr(
        *by, "low AS _offsets", "zip_with(high, low, (a, b) -> a - b) AS _divisors"
    )
    return _scale_by_columns(
        null_safe_join(vectors, broadcast_if_small(scalers_df), by), num_features
    )


def _scale_by_columns(vectors: DataFrame, num_features: int) -> DataFrame:
    term = "try_divide(get(features, {i}) - get(_offsets, {i}), get(_divisors, {i}))"
    scaled = vector_from_template(f"coalesce({term}, 0D)", num_features)
    return vectors.withColumn("features", scaled).drop("_offsets", "_divisors")
