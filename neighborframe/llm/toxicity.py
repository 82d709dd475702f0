"""Score documents for toxicity and filter them using per-language thresholds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    min_by,
    sequence,
)

from neighborframe.llm.convolution import ConvolutionalClassifier, hash_word_features
from neighborframe.llm.documents import text_key, select_texts, without
from neighborframe.llm.words import iter_chunks
from neighborframe.operators.small import broadcast_if_small, hash_sample
from neighborframe.sources.shared import checkpoint_df

SAMPLE_ROWS = 12_000
SAMPLE_BYTES = 32 << 20
DEFAULT_THRESHOLD = 0.5
MIN_LABELS = 20

_THRESHOLD_STEPS = 100
_MIN_SAMPLE_TEXTS = 32


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ConvolutionalClassifier:
    """Train a classifier on the full texts of documents in ``labels`` (``doc_id``, ``toxic``).

    Training runs in a single task that holds its texts in memory, so the input is hash-sampled to
    at most ``sample_rows`` texts and then capped at ``sample_bytes``. Texts larger than 1/32 of
    ``sample_bytes`` are skipped, and identical texts are deduplicated. Null ids and labels are
    ignored. A document with multiple labels is toxic if any of them is toxic.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, targets = [], []
        for chunk in iter_chunks(batches):
            hashes, offsets = hash_word_features(chunk["text"])
            features += np.split(hashes, offsets[1:-1])
            targets += chunk["toxic"].to_pylist()
        model = ConvolutionalClassifier.fit(features, np.array(targets))
        yield pa.record_batch({"model": [model.to_bytes()]})

    sampled_labels = hash_sample(_deduplicate_labels(labels), "doc_id", sample_rows)
    labeled = select_texts(docs).join(broadcast(sampled_labels), "doc_id")
    sample = labeled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    sample = checkpoint_df(sample.withColumn("key", text_key()))
    sizes = sample.selectExpr("key", "octet_length(text) AS size")
    sizes = sizes.filter(col("size") <= sample_bytes // _MIN_SAMPLE_TEXTS)
    cumulative_size = F.sum("size").over(Window.orderBy("key"))
    within_budget = sizes.withColumn("so_far", cumulative_size).filter(
        f"so_far <= {sample_bytes}"
    )
    train_df = sample.join(broadcast(within_budget), "key", "left_semi")
    sorted_df = train_df.repartition(1).sortWithinPartitions("key")
    model_rows = sorted_df.mapInArrow(train_partition, "model binary").collect()
    if not model_rows:
        return ConvolutionalClassifier.fit([], np.empty(0))
    return ConvolutionalClassifier.from_bytes(model_rows[0].model)


def score_documents(docs: DataFrame, classifier: ConvolutionalClassifier) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``lang`` and ``score`` per row, scoring only the text."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            scores = pa.array(classifier.scores(chunk["text"]))
            yield chunk.drop_columns("text").append_column("score", scores)

    texts = select_texts(docs, text_key().alias("text_key"), col("lang").cast("string"))
    return texts.mapInArrow(
        score_partition, "doc_id bigint, text_key bigint, lang string, score double"
    )


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, fewest: int = MIN_LABELS
) -> DataFrame:
    """Return the ``threshold`` for each ``lang`` that maximizes F1 over all labeled scores.

    Thresholds are searched in steps of 0.01, and ties go to the one closest to 0.5. A language is
    omitted unless it has at least ``fewest`` toxic and ``fewest`` clean documents.
    """
    labeled = scores.join(_deduplicate_labels(labels), "doc_id")
    histogram = labeled.groupBy(
        "lang", floor(col("score") * _THRESHOLD_STEPS).alias("step")
    ).agg(expr("count_if(toxic = 1) AS toxic"), expr("count_if(toxic = 0) AS clean"))
    candidates = histogram.withColumn(
        "cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    )
    metrics = candidates.groupBy(
        "lang", (col("cut") / _THRESHOLD_STEPS).alias("threshold")
    ).agg(
        expr("least(sum(toxic), sum(clean)) AS support"),
        expr("sum(if(step >= cut, toxic, 0)) AS caught"),
        expr("sum(if(step >= cut, clean, toxic)) AS errors"),
    )
    sort_key = expr(
        f"struct(errors / (2 * caught + errors), abs(threshold - {DEFAULT_THRESHOLD}), threshold)"
    )
    supported = metrics.filter(col("support") >= max(fewest, 1))
    return supported.groupBy("lang").agg(
        min_by("threshold", sort_key).alias("threshold")
    )


def toxicity(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Fit a classifier, score the documents and apply calibrated per-language thresholds.

    Returns the ``score_documents`` columns plus ``threshold`` and ``rejected`` for every row of
    ``docs``, including duplicates and rows with a null id. Texts are never truncated, and null text
    is scored as empty. Null or uncalibrated languages use a threshold of 0.5, and a score equal to
    the threshold is rejected. Nothing is rejected unless the labels include both classes. Empty
    input gives an empty result, and other columns are ignored.
    """
    scores = checkpoint_df(
        score_documents(docs, fit_classifier(docs, labels, sample_rows))
    )
    joined = scores.join(
        broadcast_if_small(calibrate_thresholds(scores, labels)), "lang", "left"
    )
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    rejected = col("score") >= threshold
    return joined.select(
        *scores.columns, threshold.alias("threshold"), rejected.alias("rejected")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` that ``toxicity`` rejects, preserving all columns."""
    return without(docs, toxicity(docs, labels).filter("rejected"), also_by=["lang"])


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    return valid_labels.groupBy("doc_id").agg(expr("max(int(int(toxic) > 0)) AS toxic"))
