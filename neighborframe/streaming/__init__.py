"""Structured Streaming jobs.

Each ``start_*`` function takes streaming DataFrames and an output folder and returns the running
query. Restarting on the same folder resumes with exactly-once semantics. The jobs in a module's
``__all__`` run such a query over the data available in a data directory and return the final table.

Rows may arrive arbitrarily late, so no watermarks are used and all previously seen ids remain in
the state store. Use the RocksDB state store provider for large streams.
"""
