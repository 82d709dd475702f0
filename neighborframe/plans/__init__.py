"""Batch jobs over the wine tables.

Every function listed in a module's ``__all__`` is a job. It takes a SparkSession and the input
directory, and returns its result. Jobs that write data also accept an ``output`` directory, which
defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a matching ``_sql`` module with brute-force reference queries in DuckDB SQL. The
tests compare the results of the two.
"""
