"""Tests for versioned output folders and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from neighborframe.sources.folders import resolve_output_folder
from neighborframe.sources.shared import CHECKPOINT_SETTING, resolve_checkpoint_dir


def test_failed_write_keeps_previous_version_current(spark, output):
    output.write(spark.range(3), settings={"limit": float("inf")})
    with pytest.raises(PySparkException):
        output.write(
            spark.range(9).select(assert_true(col("id") < 8).cast("long").alias("id"))
        )
    assert output.read().count() == 3
    assert output.latest().settings == {"limit": float("inf")}
    assert output.write(spark.range(5)).number == 1
    assert output.read().count() == 5


def test_writing_numbered_part_is_idempotent(spark, output):
    for number in (0, 1, 1):
        output.write(spark.range(10 * number, 10 * number + 2), number=number)
    assert sorted(row.id for row in output.read_parts().collect()) == [0, 1, 10, 11]
    assert [output.read_parts(before=n).count() for n in (0, 1)] == [0, 2]


def test_reading_unwritten_folder_raises(output):
    with pytest.raises(FileNotFoundError):
        output.read()


def test_claimed_folder_rejects_different_settings(output):
    output.claim(k=(1, 2))
    output.claim(k=(1, 2))
    with pytest.raises(ValueError, match="holds results for"):
        output.claim(k=(1, 3))


def test_output_folder_defaults_to_checkpoint_dir(spark):
    assert resolve_output_folder(spark).path.startswith(
        spark.conf.get(CHECKPOINT_SETTING)
    )


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        resolve_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
