"""Schemas and batch and streaming readers for the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from neighborframe.wine import FEATURES

# Cap the micro-batch size so that a restart during a large backlog loses little progress.
BATCH_BYTES_SETTING = "spark.neighborframe.batchBytes"
_BATCH_BYTES = 256 << 30

_MEASUREMENT_FIELDS = ", ".join(f"{name} double" for name in (*FEATURES, "quality"))
_SAMPLE_SCHEMA = f"sample_id bigint, lab_id bigint, color string, measured_at timestamp, {_MEASUREMENT_FIELDS}"
LINES_SCHEMA = "line_no bigint, raw_line string"

SCHEMAS = {
    "red_lines": LINES_SCHEMA,
    "white_lines": LINES_SCHEMA,
    "wine_samples": _SAMPLE_SCHEMA,
    "sample_changes": f"change_id bigint, change_kind string, changed_at timestamp, {_SAMPLE_SCHEMA}",
    "panel_wines": f"panel_id bigint, color string, {_MEASUREMENT_FIELDS}",
    "assay_feed": (
        "assay_id bigint, lab_id bigint, color string, measured_at timestamp, "
        "received_at timestamp, features array<double>, remark string"
    ),
    "taster_grades": (
        "grade_id bigint, assay_id bigint, taster_id bigint, graded_at timestamp, grade int"
    ),
    "score_log": (
        "score_id bigint, model_name string, query_id bigint, scored_at timestamp, "
        "prediction double, actual double"
    ),
    "model_configs": (
        "config_id bigint, color string, feature_indices array<int>, k int, "
        "train_fraction double, pooled boolean"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream. If it is a directory, newly added files are picked up."""
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file stream source only accepts a single file if the path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
