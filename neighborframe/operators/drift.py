"""Feature drift between a baseline dataset and a current dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from neighborframe.functions.vectors import sql_array


def population_stability_index(
    baseline_df: DataFrame, current_df: DataFrame, by: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute the population stability index ``psi`` per ``current_df`` group and ``feature_index``.

    Both inputs must use the same scaling. Bins are equal-width over [0, 1], with out-of-range
    values clamped to the edge bins. Each bin gets a pseudocount of 0.5 so that none is empty.
    """
    # The baseline has one row per feature, so it is small enough to broadcast.
    baseline_shares_df = _compute_bin_shares(baseline_df, (), num_bins).selectExpr(
        "feature_index", "shares AS base_shares"
    )
    terms_sql = "zip_with(shares, base_shares, (a, b) -> (a - b) * ln(a / b))"
    return (
        _compute_bin_shares(current_df, by, num_bins)
        .join(broadcast(baseline_shares_df), "feature_index")
        .selectExpr(
            *by,
            "feature_index",
            "rows",
            f"aggregate({terms_sql}, 0D, (s, t) -> s + t) AS psi",
        )
    )


def _compute_bin_shares(df: DataFrame, by: Sequence[str], num_bins: int) -> DataFrame:
    smoothed_total_sql = f"(count(*) + {num_bins} / 2)"
    shares_sql = sql_array(
        f"(count_if(bin = {i}) + 0.5D) / {smoothed_total_sql}" for i in range(num_bins)
    )
    return (
        df.selectExpr(*by, "posexplode(features) AS (feature_index, value)")
        .withColumn(
            "bin",
            expr(f"greatest(least(floor({num_bins} * value), {num_bins - 1}), 0)"),
        )
        .groupBy(*by, "feature_index")
        .agg(expr("count(*) AS rows"), expr(f"{shares_sql} AS shares"))
    )
