"""Document scoring with a causal self-attention model and a word unigram baseline.

Both are fitted on all training documents. Word counts come from an aggregation. The network is
trained by iterative parameter mixing (McDonald et al., 2010): each task runs gradient descent on
its own partition from the same initial weights, and Spark averages the resulting weights.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from neighborframe.llm.adam import Adam, unflatten_weights
from neighborframe.llm.documents import select_texts
from neighborframe.llm.subword_model import (
    Lexicon,
    LexiconTokenizer,
    SubwordModel,
    encode_words,
)
from neighborframe.llm.subwords import Encoder, Vocabulary
from neighborframe.llm.words import Words, iter_chunks, offsets_to_parent_indices
from neighborframe.operators.batches import lists, column_to_numpy
from neighborframe.sources.shared import checkpoint_df

MAX_COMMON_WORDS = 1 << 19

_MAX_COMMON_WORD_LENGTH = 32
_COUNT_CHUNK_BYTES = 4 << 20
_MAX_COUNT_TABLE_WORDS = 600_000
# The epoch runs in two phases, with these split bounds (percent of documents) and learning rates.
# The short first phase aligns the tasks' representations, so averaging their weights loses little.
_TRAINING_SPLIT_BOUNDS = (0, 10, 100)
_LEARNING_RATES = (0.02, 0.005)
_WEIGHTS_PER_ROW = 1024


@dataclass(frozen=True)
class LanguageModel:
    """A fitted subword model and its unigram baseline.

    ``word_counts`` holds each training ``word`` and its ``count``. ``texts`` is the number of
    training texts, which is also the number of end-of-text tokens.
    """

    word_counts: DataFrame
    texts: int
    train_tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    subwords: SubwordModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        vocabulary: Vocabulary,
        common_words: int = MAX_COMMON_WORDS,
        seed: int = 0,
    ) -> LanguageModel:
        """Train for one epoch on ``docs``. Null texts are treated as empty; duplicate rows count.

        Up to ``common_words`` frequent words are looked up within each task and the rest through a
        join, which avoids skewed join keys. This limit never affects results. The network depends
        on how the documents are partitioned; the counts don't. With empty input, all subwords are
        about equally likely.
        """
        texts = select_texts(docs)
        word_counts = checkpoint_df(_count_words(texts))
        num_texts = texts.count()
        num_words, num_distinct = word_counts.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()
        lexicon = Lexicon.of(
            _select_most_frequent(word_counts, common_words).toArrow(), vocabulary
        )
        model = SubwordModel.from_counts(
            np.append(_count_subwords(word_counts, vocabulary), num_texts), seed
        )
        hash_bucket = pmod(xxhash64("doc_id", lit(seed)), lit(100))
        for (low, high), learning_rate in zip(
            pairwise(_TRAINING_SPLIT_BOUNDS), _LEARNING_RATES
        ):
            model = _train_and_average(
                model,
                lexicon,
                texts.filter(hash_bucket.between(low, high - 1)),
                learning_rate,
            )
        return cls(
            word_counts,
            num_texts,
            num_words + num_texts,
            num_distinct + (num_texts > 0),
            lexicon,
            model,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row with the subword model and the unigram baseline.

        ``score`` is the model's log10 probability of the row's ``n_subwords`` subwords.

        For the baseline, text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text
        token is appended; a null or blank text has only that token. ``n_tokens`` counts these
        tokens and ``n_known`` those seen in training. ``base_score`` is their log10 probability
        with add-one smoothing. Duplicate rows and rows with a null id are scored like any other.
        """
        scored = _score_texts(select_texts(docs), self.subwords, self.lexicon)
        scored = checkpoint_df(scored.withColumn("row", monotonically_increasing_id()))
        rare_word_stats = (
            scored.select("row", explode("rare_words").alias("word"))
            .join(self.word_counts, "word")
            .groupBy("row")
            .agg(
                expr("count(*) AS rare_known"),
                expr("sum(log10(count + 1)) AS rare_logs"),
            )
        )
        log_normalizer = math.log10(self.train_tokens + self.distinct_tokens + 1)
        log_count_sum = expr("common_logs + coalesce(rare_logs, 0)") + math.log10(
            self.texts + 1
        )
        num_known = expr("common_known + coalesce(rare_known, 0)") + int(self.texts > 0)
        return scored.join(rare_word_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            num_known.alias("n_known"),
            lit(self.train_tokens).cast("bigint").alias("train_tokens"),
            (log_count_sum - col("n_tokens") * log_normalizer).alias("base_score"),
            "score",
            "n_subwords",
        )


def _count_words(texts: DataFrame) -> DataFrame:
    """Count words, pre-aggregating within each task and flushing when the buffer is full."""

    def count_chunk(words: Words) -> pa.Table:
        codes = pa.array(words.hashes()).dictionary_encode().indices.to_numpy()
        counts = np.bincount(codes)
        word_indices = np.empty_like(counts)
        word_indices[codes] = np.arange(len(codes))
        return pa.table({"word": words.strings(word_indices), "count": counts})

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        by_word = pa.concat_tables(tables).group_by("word", use_threads=False)
        return (
            by_word.aggregate([("count", "sum")])
            .rename_columns(["word", "count"])
            .to_batches()
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in iter_chunks(batches, _COUNT_CHUNK_BYTES):
            buffer.append(count_chunk(Words.between_spaces(chunk["text"])))
            if sum(map(len, buffer)) > _MAX_COUNT_TABLE_WORDS:
                yield from merge_counts(buffer)
                buffer = []
        if buffer:
            yield from merge_counts(buffer)

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word string, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _select_most_frequent(word_counts: DataFrame, max_words: int) -> DataFrame:
    """Select up to ``max_words`` short words by a count threshold, to avoid sorting the words."""
    short_words = word_counts.filter(octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
    histogram = short_words.groupBy("count").agg(count("*").alias("words"))
    top_bins = histogram.orderBy(desc("count")).limit(max_words + 1).toArrow()
    excluded_counts = top_bins["count"].to_numpy()[
        np.cumsum(top_bins["words"].to_numpy()) > max_words
    ]
    return short_words.filter(col("count") > int(excluded_counts.max(initial=0)))


def _count_subwords(word_counts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Return the frequency of each subword, encoding each distinct word only once."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        totals = np.zeros(vocabulary.size, np.int64)
        for batch in batches:
            ids, offsets = encode_words(batch["word"], encoder)
            np.add.at(
                totals,
                ids,
                np.repeat(column_to_numpy(batch, "count"), np.diff(offsets)),
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    subword_counts = (
        word_counts.mapInArrow(count_partition, "id bigint, count bigint")
        .groupBy("id")
        .sum("count")
    )
    ids, counts = (column.to_numpy() for column in subword_counts.toArrow().columns)
    return np.bincount(ids, counts, vocabulary.size)


def _train_and_average(
    model: SubwordModel, lexicon: Lexicon, texts: DataFrame, learning_rate: float
) -> SubwordModel:
    """Train on each partition of ``texts`` and average the models, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = LexiconTokenizer(lexicon)
        num_tokens = 0
        optimizer = Adam(dict(model.weights), learning_rate)
        for chunk in iter_chunks(batches):
            model.learn(tokenized := tokenizer(chunk["text"]), optimizer)
            num_tokens += len(tokenized.tokens)
        if num_tokens:
            starts = np.arange(0, len(optimizer.values), _WEIGHTS_PER_ROW)
            columns = [
                starts,
                np.split(optimizer.values, starts[1:]),
                np.full(len(starts), num_tokens),
            ]
            yield pa.record_batch(columns, ["start", "weights", "tokens"])

    def average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted_sums, token_totals = Counter(), Counter()
        for batch in batches:
            starts = column_to_numpy(batch, "start")
            token_counts = column_to_numpy(batch, "tokens")
            for start, weights, num_tokens in zip(
                starts, batch["weights"], token_counts
            ):
                weighted_sums[start] += (
                    weights.values.to_numpy().astype(np.float64) * num_tokens
                )
                token_totals[start] += num_tokens
        for start, num_tokens in token_totals.items():
            mean = (weighted_sums[start] / num_tokens).astype(np.float32)
            yield pa.record_batch({"start": [start], "weights": [mean]})

    schema = "start bigint, weights array<float>"
    task_weights = texts.select("text").mapInArrow(
        train_partition, f"{schema}, tokens bigint"
    )
    means = (
        task_weights.repartition("start")
        .mapInArrow(average_weights, schema)
        .toArrow()
        .sort_by("start")
    )
    flat_weights = np.array(means["weights"].combine_chunks().flatten())
    return (
        replace(model, weights=unflatten_weights(model.weights, flat_weights))
        if len(flat_weights)
        else model
    )


def _score_texts(texts: DataFrame, model: SubwordModel, lexicon: Lexicon) -> DataFrame:
    """Return each text's model score, baseline sums over common words, and list of rare words."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = LexiconTokenizer(lexicon)
        log_counts = np.append(np.log10(lexicon.counts + 1), 0)
        for chunk in iter_chunks(batches):
            tokenized = tokenizer(chunk["text"])
            words = tokenized.words
            rare_indices = np.flatnonzero(tokenized.entries < 0)
            row_indices = offsets_to_parent_indices(words.bounds)
            rare_words = lists(
                words.strings(rare_indices), row_indices[rare_indices], len(chunk)
            )
            common_logs = np.bincount(
                row_indices, log_counts[tokenized.entries], len(chunk)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "score": model.score(tokenized),
                    "n_subwords": np.diff(tokenized.bounds),
                    "n_tokens": np.diff(words.bounds) + 1,
                    "common_known": np.diff(words.bounds)
                    - rare_words.value_lengths().to_numpy(),
                    "common_logs": common_logs.astype(np.float64),
                    "rare_words": rare_words,
                }
            )

    return texts.mapInArrow(
        score_partition,
        "doc_id bigint, score double, n_subwords bigint, n_tokens bigint, "
        "common_known bigint, common_logs double, rare_words array<string>",
    )
