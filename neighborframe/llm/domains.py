"""Soft domain classification with naive Bayes on hashed words, using DataFrame functions."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    regexp_replace,
    split,
    when,
    xxhash64,
)

from neighborframe.llm.documents import text_key, select_texts
from neighborframe.operators.small import hash_sample
from neighborframe.sources.shared import checkpoint_df

SAMPLE_ROWS = 10_000
MAX_DOMAINS = 64

_NUM_BUCKETS = 1 << 15
_SMOOTHING = 0.5
# Words aren't independent, so naive Bayes is overconfident on long texts. Scaling a text's mean
# log-likelihood by at most this many words keeps posteriors soft for mixed or ambiguous documents.
_EVIDENCE_WORDS = 24


@dataclass(frozen=True)
class DomainClassifier:
    """A multinomial naive Bayes classifier over hashed words.

    ``evidence`` has one row per hash bucket, with its log probability in each of ``domains``.
    """

    domains: list[str]
    log_priors: list[float]
    evidence: DataFrame

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
    ) -> DomainClassifier:
        """Train on the full texts for a hash-based sample of at most ``sample_rows`` labels.

        ``labels`` has ``doc_id`` and ``domain`` columns. Rows with nulls and duplicate rows are
        dropped. A document labeled with two domains counts toward both.
        """
        labeled = (
            labels.selectExpr("doc_id", "string(domain) AS domain").dropna().distinct()
        )
        sample = hash_sample(checkpoint_df(labeled), "doc_id", sample_rows)
        words = _explode_word_buckets(
            select_texts(docs).join(broadcast(sample), "doc_id"), "domain"
        )
        counts = words.groupBy("domain", "bucket").agg(
            count("bucket").alias("words"), count_if("opens_text").alias("texts")
        )
        counts = checkpoint_df(counts)
        totals = (
            counts.groupBy("domain")
            .sum("words", "texts")
            .toDF("domain", "words", "texts")
        )
        totals = totals.orderBy("domain").limit(MAX_DOMAINS + 1).collect()
        if len(totals) > MAX_DOMAINS:
            raise ValueError(f"the labels name more than {MAX_DOMAINS} domains")

        def log_probability(domain: str, total_words: int) -> Column:
            word_count = F.sum(when(col("domain") == domain, col("words")).otherwise(0))
            return log(
                (word_count + _SMOOTHING) / (total_words + _SMOOTHING * _NUM_BUCKETS)
            )

        buckets = (
            docs.sparkSession.range(_NUM_BUCKETS)
            .toDF("bucket")
            .join(counts, "bucket", "left")
        )
        log_probs = array(*(log_probability(row.domain, row.words) for row in totals))
        likelihoods = buckets.groupBy("bucket").agg(
            log_probs.cast("array<double>").alias("logs")
        )
        log_priors = [math.log(row.texts) for row in totals]
        return cls(
            [row.domain for row in totals], log_priors, checkpoint_df(likelihoods)
        )

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """Return ``repeats``, ``tokens`` and ``posterior`` per ``doc_id`` and ``text_key``.

        Tokens are delimited by ASCII whitespace. ``posterior`` holds the probability of each of
        ``domains``; null or blank texts get the priors. Words are partially aggregated before the
        shuffle.
        """
        indices = range(len(self.domains))
        words = _explode_word_buckets(
            select_texts(docs, text_key().alias("text_key")), "doc_id", "text_key"
        )
        scored_words = words.join(broadcast(self.evidence), "bucket", "left")
        doc_totals = scored_words.groupBy("doc_id", "text_key").agg(
            count_if("opens_text").alias("repeats"),
            count("bucket").alias("words"),
            *(F.sum(col("logs")[i]).alias(f"log_{i}") for i in indices),
        )
        num_tokens = expr("words div repeats")
        scale = least(num_tokens, lit(_EVIDENCE_WORDS)) / greatest("words", lit(1))
        logits = [
            coalesce(f"log_{i}", lit(0)) * scale + self.log_priors[i] for i in indices
        ]
        return doc_totals.select(
            "doc_id",
            "text_key",
            "repeats",
            num_tokens.alias("tokens"),
            _softmax(logits).cast("array<double>").alias("posterior"),
        )


def _explode_word_buckets(texts: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode texts into one row per word, with its hash ``bucket``.

    Every text produces at least one row, flagged by ``opens_text``. Blank texts get a null bucket.
    """
    cleaned = regexp_replace("text", r"[\x09-\x0D]", " ")
    words = texts.select(
        *keep_cols, posexplode(split(cleaned, " ")).alias("position", "word")
    )
    bucket = when(col("word") != "", pmod(xxhash64("word"), lit(_NUM_BUCKETS)))
    return words.select(
        *keep_cols, bucket.alias("bucket"), expr("position = 0 AS opens_text")
    )


def _softmax(logits: list[Column]) -> Column:
    max_logit = array_max(array(*logits))
    exp_logits = [exp(logit - max_logit) for logit in logits]
    return array(*(exp_logit / sum(exp_logits) for exp_logit in exp_logits))
