"""Streaming ingestion and parsing of export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from neighborframe.operators.parsing import (
    LineFormat,
    detect_header,
    select_valid_lines,
    parse_lines,
    select_rejected_lines,
)
from neighborframe.plans.exports import FULL_FORMAT
from neighborframe.sources.folders import Folder, resolve_output_folder
from neighborframe.sources.tables import read_table, stream_table
from neighborframe.streaming.running import start

__all__ = ["stream_lines_ingest"]


def start_ingest(
    lines: DataFrame,
    header: str | None,
    line_format: LineFormat,
    output: Folder,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append valid lines to ``vectors`` and rejected lines to ``quarantine``."""

    def write_batch(parsed_df: DataFrame, batch_id: int) -> None:
        valid_df = select_valid_lines(parsed_df).withColumnRenamed("id", "line_no")
        (output / "quarantine").write(select_rejected_lines(parsed_df), number=batch_id)
        (output / "vectors").write(valid_df, number=batch_id)

    return start(
        parse_lines(lines, header, line_format), output, write_batch, trigger_interval
    )


def stream_lines_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    header: str | None = None,
) -> DataFrame:
    """Stream the white wine export into a table of labeled vectors.

    Returns all valid lines ingested so far. Lines may arrive in any order. Unless ``header`` is
    given, it is detected from the first line once that line holds column names; a data line is
    never treated as the header. The header is persisted with ``output`` for later runs. Header
    lines that arrive before the header is known are quarantined.
    """
    folder = resolve_output_folder(spark, output)
    if header is None:
        header = folder.claimed().get("header")
    if header is None:
        header = detect_header(read_table(spark, data_dir, "white_lines"), FULL_FORMAT)
    if header is not None:
        folder.claim(header=header)
    lines = stream_table(spark, data_dir, "white_lines")
    start_ingest(lines, header, FULL_FORMAT, folder).awaitTermination()
    return (folder / "vectors").read_parts()
