"""k-nearest-neighbor regression, per row or per distinct vector."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from neighborframe.functions.neighbors import mean_label, pooled_mean_label
from neighborframe.operators.keyed import null_safe_join
from neighborframe.operators.search import NeighborIndex


def predict(
    index: NeighborIndex, queries: DataFrame, k: int, **search_options
) -> DataFrame:
    """Add ``neighbors`` and their mean label ``prediction``, null if there are no train rows."""
    return index.nearest(queries, k, **search_options).withColumn(
        "prediction", mean_label(k)
    )


def deduplicate_vectors(queries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per distinct vector, with its lowest id ``first_id`` and count ``copies``."""
    return queries.groupBy(*by, "features").agg(
        expr("min(id) AS first_id"), expr("count(*) AS copies")
    )


def predict_pooled(index: NeighborIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return one ``prediction`` per distinct query vector, pooling its duplicates' candidates.

    The pool is never materialized: each vector is searched once and its neighbors are weighted.
    """
    neighbors_df = index.nearest(deduplicate_vectors(queries, index.by), k)
    return neighbors_df.withColumn("prediction", pooled_mean_label(k, "copies"))


def attach_labels(
    predictions: DataFrame, labeled_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join predictions to their labeled rows on ``id`` or ``features``.

    Joining on features fans one prediction out to all duplicates. This is a plain many-to-one
    join, so adaptive query execution handles the skew from a very frequent vector.
    """
    new_columns = [
        name for name in predictions.columns if name not in labeled_df.columns
    ]
    return null_safe_join(
        labeled_df, predictions.select(*join_keys, *new_columns), join_keys
    )
