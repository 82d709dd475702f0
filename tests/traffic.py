"""Test helpers for inspecting the data a job shuffles, persists and passes to Python workers."""

from __future__ import annotations

from unittest import mock


def record_calls(spark, method_name: str):
    """Return a context manager that records calls to a DataFrame method."""
    df_class = type(spark.range(0))
    return mock.patch.object(
        df_class, method_name, autospec=True, side_effect=getattr(df_class, method_name)
    )


def get_search_parallelism(spark) -> int:
    return max(spark.sparkContext.defaultParallelism, 8)


def get_max_cell_replication(shuffle_spy) -> int:
    """Return the maximum number of copies of any cell in the last recorded shuffle."""
    cells_df = shuffle_spy.call_args.args[0].filter("_group IS NOT NULL")
    return cells_df.groupBy("_rows").count().selectExpr("max(count)").first()[0]
