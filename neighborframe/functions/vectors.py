"""Expressions on ``array<double>`` feature vectors.

Per-feature terms are unrolled instead of using higher-order functions, which keeps them inside
whole-stage code generation. They are built as SQL strings because a wide vector would otherwise
require hundreds of calls into the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, size

# With more terms the generated method exceeds the JVM's JIT size limit, and a loop is faster.
MAX_UNROLLED_TERMS = 24

# Also not true if an element is null, because array_contains then returns null instead of false.
_ALL_FINITE_SQL = """NOT array_contains(features, double('nan'))
    AND array_min(features) > double('-inf') AND array_max(features) < double('inf')"""


def sql_double(value: float) -> str:
    """Build SQL for this exact double. A bare literal would be parsed as a decimal."""
    return f"double('{float(value)!r}')"


def sql_array(terms: Iterable[str]) -> str:
    """Build SQL for an array of the given SQL terms."""
    return f"array({', '.join(terms)})"


def sql_finite(term: str) -> str:
    """Build SQL that is true for finite numbers, false for NaN or infinity, and null for null."""
    return f"abs({term}) < double('inf')"


def all_finite(*columns: str) -> Column:
    """Return true if no column is null, NaN or infinite. The result is never null."""
    return expr(
        f"coalesce({' AND '.join(sql_finite(f'`{c}`') for c in columns)}, false)"
    )


def vector_from_columns(columns: Sequence[str]) -> Column:
    """Assemble the named columns into a vector of doubles."""
    return expr(sql_array(f"double(`{column}`)" for column in columns))


def vector_from_template(template: str, width: int) -> Column:
    """Build a vector from a SQL ``template`` in which ``{i}`` is the element position."""
    if width > MAX_UNROLLED_TERMS:
        return expr(
            f"transform(sequence(0, {width - 1}), i -> {template.format(i='i')})"
        )
    return expr(sql_array(template.format(i=i) for i in range(width)))


def aggregate_per_feature(agg_func: str, width: int) -> Column:
    """Apply an aggregate, such as ``min``, to each position of ``features`` and return a vector."""
    return expr(sql_array(f"{agg_func}(get(features, {i}))" for i in range(width)))


def vector_validation_error(width: int) -> Column:
    """Return the reason ``features`` is invalid for computing distances, or null if it is valid."""
    return expr(f"""CASE
            WHEN features IS NULL THEN 'missing_vector'
            WHEN size(features) != {width} THEN 'wrong_width'
            WHEN {_ALL_FINITE_SQL} THEN null
            WHEN exists(features, value -> value IS NULL) THEN 'null_value'
            ELSE 'non_finite'
        END""")


def is_valid_vector(width: int) -> Column:
    """Return true if ``features`` has exactly ``width`` elements, all finite. Never null."""
    return expr(f"coalesce(size(features) = {width} AND {_ALL_FINITE_SQL}, false)")


def exclude_positions(
    positions: Iterable[int], excluded: Iterable[int]
) -> tuple[int, ...]:
    """Return ``positions`` without those in ``excluded``, preserving order."""
    excluded = set(excluded)
    return tuple(position for position in positions if position not in excluded)


def keep_features(positions: Sequence[int]) -> Column:
    """Select the given zero-based positions of ``features``, in the order listed."""
    return expr(sql_array(f"features[{position}]" for position in positions))


def keep_features_per_row(positions_col: str, max_width: int) -> Column:
    """Like ``keep_features``, but read up to ``max_width`` positions per row from a column."""
    padded = vector_from_template(
        f"get(features, get({positions_col}, {{i}}))", max_width
    )
    return F.slice(padded, 1, size(positions_col))


def drop_features(positions: Sequence[int], width: int) -> Column:
    """Return ``features`` without the given positions."""
    return keep_features(exclude_positions(range(width), positions))


def dot(weights: Sequence[float], intercept: float = 0.0) -> Column:
    """Return the dot product of ``weights`` and ``features``, plus ``intercept``."""
    terms = [
        f"{sql_double(weight)} * features[{i}]" for i, weight in enumerate(weights)
    ]
    return expr(" + ".join([sql_double(intercept), *terms]))


def euclidean_distance(left: str, right: str, width: int) -> Column:
    """Return the Euclidean distance between two vector columns, summing in feature order."""
    diffs = [f"({left}[{i}] - {right}[{i}])" for i in range(width)]
    return expr(f"sqrt({' + '.join(f'{diff} * {diff}' for diff in diffs)})")
