"""Tests for partitioned tables, hash sampling and size-checked broadcast joins."""

from unittest import mock

import pytest
from pyspark.sql.functions import expr, xxhash64

from neighborframe.operators import small
from neighborframe.operators.small import broadcast_if_small, hash_sample
from neighborframe.sources.folders import Version
from neighborframe.sources.partitions import PartitionedTable
from tests.helpers import physical_plan, settings


def test_reads_only_committed_parts_of_requested_partitions(spark, output):
    def read_ids(*partition_values, before=None):
        return sorted(row.id for row in table.read(partition_values, before).collect())

    table = PartitionedTable(output, "week")
    first, second = (
        spark.range(n, n + 4).withColumn("week", expr("id % 2 - 1")) for n in (0, 4)
    )
    table.append(first, 0)
    with mock.patch.object(Version, "describe", side_effect=OSError), pytest.raises(
        OSError
    ):
        table.append(second, 1)
    assert read_ids(-1, 0) == [0, 1, 2, 3]
    for _ in range(2):
        table.append(second, 1)
    assert (read_ids(-1), read_ids(0, 7, before=1), read_ids()) == (
        [0, 2, 4, 6],
        [1, 3],
        [],
    )


@pytest.mark.parametrize("size", [0, 30, 50_000])
def test_hash_sample_returns_rows_with_lowest_hashes(spark, size):
    df = spark.range(size)
    expected = df.orderBy(xxhash64("id")).take(40)
    assert hash_sample(df.repartition(3), "id", 40).collect() == expected


@pytest.mark.parametrize(("size", "broadcast"), [(100, True), (101, False)])
def test_join_side_is_computed_once_and_broadcast_only_if_small(
    spark, monkeypatch, size, broadcast
):
    def count_rows(batches):
        for batch in batches:
            rows_computed.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(small, "BROADCAST_ROWS", 100)
    rows_computed = spark.sparkContext.accumulator(0)
    right_df = broadcast_if_small(spark.range(size).mapInArrow(count_rows, "id bigint"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.range(1000).join(right_df, "id")
        assert len(joined_df.collect()) == rows_computed.value == size
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == broadcast
