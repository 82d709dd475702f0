"""Parse delimited lines into labeled vectors, with a validation status for every line."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, split

from neighborframe.functions.vectors import sql_array, sql_finite

# An ASCII decimal number. Possessive quantifiers prevent backtracking on long malformed input.
_NUMBER_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"


class BadNumberError(ValueError):
    """Raised in strict mode when a field is not a finite decimal number."""


@dataclass(frozen=True)
class LineFormat:
    """The field layout of a delimited line. Indices are zero-based and fields are never quoted.

    The feature, label and ``also_check`` fields must be numeric. A line must have fields up to
    the highest of these indices; the content of all other fields is ignored.
    """

    features: Sequence[int]
    label: int
    also_check: Sequence[int] = ()
    separator: str = ";"

    def __post_init__(self) -> None:
        if not self.features or self.checked[0] < 0:
            raise ValueError(
                f"need at least one feature and no negative field, got {self}"
            )
        if len(self.separator) != 1:
            raise ValueError(
                f"the separator must be one character, got {self.separator!r}"
            )

    @property
    def checked(self) -> list[int]:
        return sorted({*self.features, self.label, *self.also_check})


def get_header(lines: DataFrame) -> str | None:
    """Return the line with the lowest ``line_no``, or None if there are no lines."""
    first_row = lines.orderBy("line_no").first()
    return first_row and first_row.raw_line


def detect_header(lines: DataFrame, line_format: LineFormat) -> str | None:
    """Return the first line if it has enough fields and all look like column names, else None.

    Use instead of ``get_header`` for exports whose header may be missing.
    """
    first_line = get_header(lines)
    fields = (
        (first_line or "").rstrip(line_format.separator).split(line_format.separator)
    )
    is_name = [
        any(map(str.isalpha, field)) and not field.strip()[-1].isdigit()
        for field in fields
    ]
    return (
        first_line if len(fields) > line_format.checked[-1] and all(is_name) else None
    )


def parse_lines(
    lines: DataFrame, header: str | None, line_format: LineFormat
) -> DataFrame:
    """Parse and validate numbered lines, batch or streaming, storing the status in ``verdict``.

    The status is ``header`` for every line equal to ``header``, ``short`` for too few fields
    (ignoring trailing empty ones), ``bad_number`` with the first invalid field in ``bad_field``,
    or ``ok``. Only ok lines have ``features`` and ``label``; only the others keep ``raw_line``.
    """
    checked_indices = line_format.checked
    separator = re.escape(line_format.separator)
    trimmed_line = expr(f"trim(TRAILING {line_format.separator!r} FROM raw_line)")
    fields_df = lines.select(
        "line_no",
        "raw_line",
        col("raw_line").eqNullSafe(header).alias("is_header"),
        # If a line has only digits, decimal points and separators, the cast alone is strict enough.
        col("raw_line").rlike(rf"\A[0-9.{separator}]*+\z").alias("is_plain"),
        split(trimmed_line, separator, checked_indices[-1] + 2).alias("fields"),
    )
    numeric_df = fields_df.selectExpr(
        "*",
        *(
            f"try_cast(if(is_plain OR get(fields, {i}) RLIKE r'{_NUMBER_PATTERN}', get(fields, {i}), null)"
            f" AS double) AS value_{i}"
            for i in checked_indices
        ),
    )
    bad_field_cases = " ".join(
        f"WHEN ({sql_finite(f'value_{i}')}) IS NOT TRUE THEN {i}"
        for i in checked_indices
    )
    validated_df = numeric_df.selectExpr(
        "*", f"CASE {bad_field_cases} END AS first_bad"
    ).selectExpr(
        "*",
        f"""CASE WHEN is_header THEN 'header'
                 WHEN get(fields, {checked_indices[-1]}) IS NULL THEN 'short'
                 WHEN first_bad IS NOT NULL THEN 'bad_number'
                 ELSE 'ok' END AS verdict""",
    )
    features_sql = sql_array(f"value_{i}" for i in line_format.features)
    return validated_df.selectExpr(
        "line_no",
        "verdict",
        "if(verdict = 'bad_number', first_bad, -1) AS bad_field",
        f"if(verdict = 'ok', {features_sql}, null) AS features",
        f"if(verdict = 'ok', value_{line_format.label}, null) AS label",
        "if(verdict = 'ok', null, raw_line) AS raw_line",
    )


def select_valid_lines(parsed_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the valid lines as labeled vectors, with ``line_no`` as their ``id``."""
    return parsed_df.filter("verdict = 'ok'").selectExpr(
        *keep, "line_no AS id", "features", "label"
    )


def select_rejected_lines(parsed_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the malformed lines, excluding headers, with their rejection ``reason``."""
    return parsed_df.filter("verdict IN ('short', 'bad_number')").selectExpr(
        *keep, "line_no", "verdict AS reason", "bad_field", "raw_line"
    )


def validate_numbers(parsed_df: DataFrame) -> None:
    """Raise ``BadNumberError`` for the first line with an invalid number. Ignores short lines."""
    first_invalid = (
        parsed_df.filter("verdict = 'bad_number'").orderBy("line_no").first()
    )
    if first_invalid:
        raise BadNumberError(
            f"line {first_invalid.line_no}: field {first_invalid.bad_field} is not a finite decimal number"
        )
