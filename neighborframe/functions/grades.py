"""Expressions that convert scores to classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, greatest, least, lit

# Bounds of the grading scale, and the minimum grade for a wine to count as good.
MIN_GRADE = 0
MAX_GRADE = 10
GOOD_GRADE_THRESHOLD = 7


def round_to_class(column: str) -> Column:
    """Round to the nearest int, ties upward (6.5 to 7, -2.5 to -2). Return null on overflow."""
    return expr(f"try_cast(floor({column} + 0.5D) AS int)")


def grade_class(score: Column) -> Column:
    """Clip the score to the grading scale and round it to a class."""
    clipped = least(greatest(score, lit(MIN_GRADE)), lit(MAX_GRADE))
    return floor(clipped + 0.5).cast("int")


def is_good(column: str, threshold: int = GOOD_GRADE_THRESHOLD) -> Column:
    """Return true if the rounded score is at least ``threshold``."""
    return expr(f"floor({column} + 0.5D) >= {int(threshold)}")
