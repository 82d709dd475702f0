"""SparkSession setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.app.name": "neighborframe",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark clean up this run's checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming queries keep every ID in state, which would not fit on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the Python call site costs several JVM round trips per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None, settings: Mapping[str, str]) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is not set, defer to spark-submit."""
    builder = SparkSession.builder.config(map={**_DEFAULTS, **settings})
    return (builder.master(master) if master else builder).getOrCreate()
