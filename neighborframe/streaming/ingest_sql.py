"""DuckDB reference SQL for the final output of the job in ``ingest``."""

from neighborframe.plans.exports_sql import kept

STREAM_LINES_INGEST = (
    f"SELECT id AS line_no, x AS features, y AS label FROM {kept('white')}"
)
