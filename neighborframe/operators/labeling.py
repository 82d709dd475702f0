"""Build, profile and repartition tables of labeled vectors."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, format_string, raise_error, when

from neighborframe.functions.vectors import all_finite, vector_from_columns

_FULL_PARTITION_BYTES = 128 << 20
_MIN_ROWS_PER_TASK = 4_000
_MIN_FIXED_PARTITIONS = 4


class TableShape(NamedTuple):
    """A table's row count and maximum vector length."""

    rows: int
    width: int


def compute_shape(vectors: DataFrame) -> TableShape:
    """Return the row count and the maximum length of ``features``."""
    row_count, num_features = vectors.selectExpr(
        "count(*)", "max(size(features))"
    ).first()
    return TableShape(row_count, num_features or 0)


def repartition_across_cores(vectors: DataFrame, shape: TableShape) -> DataFrame:
    """Repartition a table too small for its input splits to use all cores, before costly work."""
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    if shape.rows * shape.width * 8 > cores * _FULL_PARTITION_BYTES:
        return vectors
    return vectors.repartition(min(cores, shape.rows // _MIN_ROWS_PER_TASK + 1), "id")


def repartition_deterministically(vectors: DataFrame, shape: TableShape) -> DataFrame:
    """Partition and sort based only on the data, so that seeded sampling is reproducible."""
    num_partitions = (
        shape.rows * shape.width * 8 // _FULL_PARTITION_BYTES + _MIN_FIXED_PARTITIONS
    )
    return vectors.repartition(num_partitions, "id").sortWithinPartitions("id")


def fingerprint(df: DataFrame) -> str:
    """Return a checksum of the table's content, independent of row order and partitioning."""
    row_count, digest = df.selectExpr(
        "count(*)", "sum(cast(xxhash64(*) AS decimal(20)))"
    ).first()
    return f"{row_count}:{digest}"


def to_labeled_vectors(
    df: DataFrame,
    id_column: str,
    feature_columns: Sequence[str],
    label_column: str,
    *,
    keep: Sequence[str] = (),
    skip_bad: bool = False,
) -> DataFrame:
    """Project numeric columns to ``id``, ``features`` and ``label``.

    A single null, NaN or infinite value would corrupt a feature's range, so such a row fails the
    job, or is dropped if ``skip_bad`` is set.
    """
    is_valid = all_finite(*feature_columns, label_column)
    if not skip_bad:
        error_message = format_string(
            "row %s holds a null or non-finite value", id_column
        )
        is_valid = when(is_valid, True).otherwise(raise_error(error_message))
    return df.filter(is_valid).select(
        expr(f"bigint(`{id_column}`) AS id"),
        vector_from_columns(feature_columns).alias("features"),
        expr(f"double(`{label_column}`) AS label"),
        *keep,
    )
