"""Pairwise correlations of columns with missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from neighborframe.functions.vectors import sql_array, sql_finite
from neighborframe.operators.keyed import null_safe_join
from neighborframe.operators.labeling import TableShape, repartition_across_cores
from neighborframe.operators.ordering import with_running_sums
from neighborframe.operators.small import broadcast_if_small


def pairwise_correlations(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return ``pair_rows``, ``pearson`` and ``spearman`` per group and column pair.

    Each pair (``index_a < index_b``) uses only the rows where both values are finite, and ranks
    are computed within those rows. Both coefficients are null if either column is constant over
    them. ``df`` must have a unique ``id``.
    """
    finite_values_sql = sql_array(
        f"if({sql_finite(f'`{c}`')}, double(`{c}`), null)" for c in columns
    )
    vectors_df = repartition_across_cores(df, TableShape(df.count(), len(columns)))
    vectors_df = vectors_df.selectExpr(*by, "id", f"{finite_values_sql} AS values")
    ranks_df = broadcast_if_small(_mean_ranks(vectors_df, len(columns), by))
    # Join ranks once per value. Pairs are expanded after the last row-level shuffle and
    # pre-aggregated within each partition.
    exploded_df = vectors_df.selectExpr(
        *by, "id", "posexplode(values) AS (variable, value)"
    )
    ranked_df = null_safe_join(
        exploded_df.filter("value IS NOT NULL"), ranks_df, [*by, "variable", "value"]
    )
    grouped_df = ranked_df.groupBy(*by, "id").agg(
        expr("collect_list(struct(variable, value, ranks)) AS known")
    )
    pairs_df = (
        grouped_df.selectExpr("*", "inline(known) AS (index_a, value_a, ranks_a)")
        .selectExpr("*", "inline(known) AS (index_b, value_b, ranks_b)")
        .filter("index_a < index_b")
        .selectExpr("*", "ranks_a[index_b] AS rank_a", "ranks_b[index_a] AS rank_b")
    )
    return pairs_df.groupBy(*by, "index_a", "index_b").agg(
        expr("count(*) AS pair_rows"),
        _correlation_expr("value_a", "value_b").alias("pearson"),
        _correlation_expr("rank_a", "rank_b").alias("spearman"),
    )


def _mean_ranks(df: DataFrame, num_columns: int, by: Sequence[str]) -> DataFrame:
    """Return the mean ranks of each column's distinct values.

    There is one rank per paired column, computed over the rows where that column is not null.
    """
    count_cols = [f"with_{i}" for i in range(num_columns)]
    counts_df = (
        df.selectExpr("*", "posexplode(values) AS (variable, value)")
        .filter("value IS NOT NULL")
        .groupBy(*by, "variable", "value")
        .agg(
            *(
                expr(f"count(values[{i}]) AS {name}")
                for i, name in enumerate(count_cols)
            )
        )
    )
    ranks_sql = sql_array(f"running_{name} - ({name} - 1) / 2" for name in count_cols)
    return with_running_sums(
        counts_df, ["value"], count_cols, [*by, "variable"]
    ).selectExpr(*by, "variable", "value", f"{ranks_sql} AS ranks")


def _correlation_expr(a: str, b: str) -> Column:
    # The built-in corr raises an error for a constant column.
    return expr(
        f"""if(min({a}) < max({a}) AND min({b}) < max({b}),
               try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b})), null)"""
    )
