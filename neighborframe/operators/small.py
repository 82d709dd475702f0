"""Helpers for DataFrames that are known or verified to be small."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, collect_list, inline, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from neighborframe.sources.shared import checkpoint_df

BROADCAST_ROWS = 200_000


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side values that Spark can read without running a job."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Materialize a small result (one row per metric, feature or k) to avoid recomputing it."""
    return summary_df.sparkSession.createDataFrame(
        summary_df.toArrow(), summary_df.schema
    )


def hash_sample(
    df: DataFrame, key: str, rows: int, size: int | None = None
) -> DataFrame:
    """Sample up to ``rows`` rows with the lowest ``key`` hashes, ordered by hash.

    ``size`` is the input row count, if known. A pre-filter keeps about twice the requested rows,
    because a plain top-k would send ``rows`` rows from every partition to a single task.
    """
    fraction = (2 * rows + 100) / max(df.count() if size is None else size, 1)
    return (
        df.where(xxhash64(key) <= (fraction - 0.5) * 2.0**64)
        .orderBy(xxhash64(key))
        .limit(rows)
    )


def with_group_aggregates(
    summary_df: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Expects small groups (one row per feature or k)."""
    collected_rows = collect_list(struct(*summary_df.columns)).alias("_rows")
    grouped_df = summary_df.groupBy(*by).agg(collected_rows, *aggregates)
    return grouped_df.select(inline("_rows"), *grouped_df.columns[len(by) + 1 :])


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if its row count is small enough."""
    return hint_broadcast_by_size(checkpoint_df(df))


def hint_broadcast_by_size(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame unless it has too many rows."""
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= BROADCAST_ROWS
        else materialized_df
    )
