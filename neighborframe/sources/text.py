"""Read text files into DataFrames with line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from neighborframe.operators.ordering import with_running_sums
from neighborframe.operators.small import broadcast_if_small
from neighborframe.sources.shared import checkpoint_df
from neighborframe.sources.tables import LINES_SCHEMA


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text as ``line_no`` (1-based) and ``raw_line``, ordering a directory's files by name.

    Lines are numbered within each file block, then offset by the line count of the preceding
    blocks. Only the per-block counts are sorted, which avoids a global sort of the lines.
    """
    block_keys = ["file", "block_start"]
    lines = checkpoint_df(
        spark.read.text(path).selectExpr(
            "value AS raw_line",
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS block_start",
            "monotonically_increasing_id() AS read_no",
        )
    )
    block_stats = lines.groupBy(*block_keys).agg(
        count("*").alias("lines"), F.max("read_no").alias("last")
    )
    offsets = with_running_sums(block_stats, block_keys, ["lines"]).selectExpr(
        *block_keys, "running_lines - last AS shift"
    )
    return lines.join(broadcast_if_small(offsets), block_keys).selectExpr(
        "read_no + shift AS line_no", "raw_line"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as numbered lines, from either text or a ``.parquet`` table of lines."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(LINES_SCHEMA).parquet(path)
    return read_text_lines(spark, path)
