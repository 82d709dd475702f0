"""Operators that prepare a text corpus for training language models.

They take and return *documents*: DataFrames with at least ``doc_id`` (bigint) and ``text``. Each
operator selects only the columns it needs, so extra columns never collide with its internal ones.
``jobs`` applies the operators to the tables in a data folder.
"""
