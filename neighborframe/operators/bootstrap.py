"""Confidence intervals using the Poisson bootstrap.

Sampling with replacement is approximated by giving each row an independent Poisson(1) weight,
which needs no coordination between tasks (Hanley and MacGibbon, 2006).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, percentile, xxhash64
from pyspark.sql.types import StructType

from neighborframe.operators.keyed import null_safe_join
from neighborframe.operators.small import broadcast_if_small
from neighborframe.sources.shared import checkpoint_df

_VALUES_PER_BUCKET = 2_000


def rmse_interval(
    scored_df: DataFrame,
    by: Sequence[str],
    level: float = 0.95,
    replicates: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return ``scored_rows``, the exact ``rmse``, ``lower_bound`` and ``upper_bound`` per group.

    Rows with equal squared errors share one Poisson draw. Draws are seeded per hash bucket of
    errors, so the result doesn't depend on how the input is partitioned.
    """
    squared_errors_df = checkpoint_df(
        scored_df.groupBy(
            *by, expr("(prediction - label) * (prediction - label) AS square")
        ).count()
    )
    group_stats_df = broadcast_if_small(
        squared_errors_df.groupBy(*by).agg(
            expr("sum(count) AS scored_rows"),
            expr("sqrt(sum(square * count) / sum(count)) AS rmse"),
            expr(f"count(*) div {_VALUES_PER_BUCKET} + 1 AS buckets"),
        )
    )
    bucket = xxhash64(*by, expr("pmod(xxhash64(square), buckets)"), lit(seed))
    totals_schema = StructType.fromDDL("replicate bigint, drawn bigint, squares double")

    def resample(table: pa.Table) -> pa.Table:
        table = table.sort_by("square")
        rng = np.random.default_rng(table["bucket"][0].as_py() % 2**64)
        weights = rng.poisson(table["count"].to_numpy(), (replicates, table.num_rows))
        with np.errstate(all="ignore"):
            sums = (weights * table["square"].to_numpy()).sum(axis=1, where=weights > 0)
        key_columns = {key: pa.repeat(table[key][0], replicates) for key in by}
        totals = {
            "replicate": np.arange(replicates),
            "drawn": weights.sum(axis=1),
            "squares": sums,
        }
        return pa.table(key_columns | totals)

    tail_probability = (1 - level) / 2
    bounds_df = (
        null_safe_join(squared_errors_df, group_stats_df, by)
        .select(*squared_errors_df.columns, bucket.alias("bucket"))
        .groupBy(*by, "bucket")
        .applyInArrow(
            resample, StructType([*scored_df.select(*by).schema, *totals_schema])
        )
        .groupBy(*by, "replicate")
        .agg(expr("sqrt(try_divide(sum(squares), sum(drawn))) AS resampled"))
        .groupBy(*by)
        .agg(
            percentile("resampled", tail_probability).alias("lower_bound"),
            percentile("resampled", 1 - tail_probability).alias("upper_bound"),
        )
    )
    return null_safe_join(bounds_df, group_stats_df, by).select(
        *by, "scored_rows", "rmse", "lower_bound", "upper_bound"
    )
