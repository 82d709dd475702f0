"""Skew-tolerant joins, top-N selection and deduplication by key."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, lit, max_by, pmod, row_number, struct, xxhash64

from neighborframe.operators.batches import factorize_keys

_NUM_SALTS = 4096


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join on ``keys``, treating nulls as equal. Adaptive query execution handles skew."""
    key_aliases = {key: f"_table_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    return left_df.join(right_df.withColumnsRenamed(key_aliases), expr(condition)).drop(
        *key_aliases.values()
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str | Column], order_by: str | Column, n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, without sending all rows of a hot key to one task.

    Spark pushes a small limit below the shuffle automatically. A large one gets a salted first pass.
    """
    pushdown_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    salted_keys = [*keys, pmod(xxhash64(order_by), lit(_NUM_SALTS))]
    for partition_keys in [keys] if n <= pushdown_threshold else [salted_keys, keys]:
        rank = row_number().over(Window.partitionBy(*partition_keys).orderBy(order_by))
        df = df.withColumn("_rank", rank).filter(f"_rank <= {n}").drop("_rank")
    return df


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Partial aggregation reduces hot keys before the shuffle."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_columns), struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame on ``keys``, even if they are heavily skewed.

    In a stream, Spark sends all duplicates to the task that holds their key's state, so each Arrow
    batch is deduplicated before the shuffle. Batch queries deduplicate map-side automatically.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(factorize_keys(batch, keys), return_index=True)[1]
            )

    return (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    ).dropDuplicates(list(keys))
