"""Tests for row indexes, running sums and order statistics across many partitions."""

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from neighborframe.operators import ordering, small
from neighborframe.operators.holdout import fold_boundaries, ordered_split, train_size
from neighborframe.operators.ordering import (
    RankQuery,
    compute_order_statistics,
    with_row_index,
    with_running_sums,
)
from neighborframe.operators.small import create_local_df
from tests.helpers import settings


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with half its rows in one group and a heavily tied sort key."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.range(3000).selectExpr(
            "id", "if(id % 2 = 0, 0, nullif(id % 7, 3)) AS g", "hash(id) % 3 AS key"
        )


@pytest.mark.parametrize("broadcast_rows", [1000, 2])
def test_row_index_matches_window_function(skewed, monkeypatch, broadcast_rows):
    monkeypatch.setattr(small, "BROADCAST_ROWS", broadcast_rows)
    expected = skewed.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY g ORDER BY key DESC, id) - 1",
        "count(*) OVER (PARTITION BY g)",
    )
    actual = with_row_index(skewed, [desc("key"), "id"], by=["g"])
    assert sorted(actual.collect()) == sorted(expected.collect())


def test_running_sums_match_window_function(skewed):
    expected = skewed.selectExpr(
        "*",
        "sum(key) OVER (PARTITION BY g ORDER BY id)",
        "sum(key) OVER (PARTITION BY g)",
    )
    actual = with_running_sums(skewed, ["id"], ["key"], by=["g"])
    assert sorted(actual.collect()) == sorted(expected.collect())


def test_order_statistics_are_exact_after_range_narrowing(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SORTABLE_VALUES", 5)
    values = np.random.default_rng(5).integers(-(2**62), 2**62, 30_000)
    values[:10_000] = 17
    df = create_local_df(spark, zip(values.tolist()), "v bigint").repartition(4)
    positions = [0, 1, 7_000, 15_000, 27_000, 29_999]
    ranks = [
        RankQuery(col("v"), position, len(values))
        for position in [*positions, -1, 30_000]
    ]
    assert compute_order_statistics(df, ranks) == [
        *np.sort(values)[positions].tolist(),
        None,
        None,
    ]


def test_train_size_uses_double_precision_arithmetic(spark):
    assert train_size(90, 0.7) == 62
    test_df = ordered_split(spark.range(90), ["id"], fraction=0.7).filter(
        "side = 'test'"
    )
    assert sorted(test_df.select("id", "query_idx").collect()) == [
        (62 + n, n) for n in range(28)
    ]
    with pytest.raises(ValueError, match="between 0 and 1"):
        train_size(10, 1.5)


@pytest.mark.parametrize("size", [1, 7, 10, 23])
def test_fold_boundaries_match_fold_assignment_by_position(size):
    boundaries = fold_boundaries(size, 10)
    folds = [
        fold
        for fold in range(10)
        for _ in range(boundaries[fold], boundaries[fold + 1])
    ]
    assert folds == [10 * position // size for position in range(size)]
