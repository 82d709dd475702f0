"""Helpers for selecting and filtering rows of a documents table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

from neighborframe.operators.small import broadcast_if_small


def select_texts(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(col("doc_id").cast("bigint"), text.alias("text"), *extra_cols)


def text_key() -> Column:
    """Return a hash of ``text`` that distinguishes rows with duplicate or null ids."""
    return xxhash64(coalesce(col("text").cast("string"), lit("")))


def fold(num_folds: int) -> Column:
    """Return a deterministic fold: the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def filter_by_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``.

    A small set of ids is broadcast to avoid shuffling the texts.
    """
    return docs.join(
        broadcast_if_small(ids.select("doc_id").distinct()), "doc_id", "left_semi"
    )


def without(
    docs: DataFrame, exclusions: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Anti-join ``docs`` with ``exclusions`` on ``doc_id``, ``text_key`` and ``also_by``.

    The join is null-safe. All columns of ``docs`` are preserved, regardless of their names.
    """
    keys = {
        "text_key": text_key(),
        **{name: col(name) for name in ("doc_id", *also_by)},
    }
    keyed = docs.select(
        struct("*").alias("row"), *(key.alias(c) for c, key in keys.items())
    )
    drop_keys = broadcast_if_small(
        exclusions.select(*(col(c).alias(f"gone_{c}") for c in keys))
    )
    join_condition = reduce(and_, (col(c).eqNullSafe(col(f"gone_{c}")) for c in keys))
    return keyed.join(drop_keys, join_condition, "left_anti").select("row.*")
