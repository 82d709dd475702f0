"""Tests for the attention network and the language model's baseline and subword scores."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pytest import approx

from neighborframe.llm import jobs, subword_model
from neighborframe.llm.adam import Adam
from neighborframe.llm.attention import HEAD_DIM, WINDOW, ForwardPass, init_weights
from neighborframe.llm.language_model import LanguageModel, _train_and_average
from neighborframe.llm.subword_model import (
    Lexicon,
    TokenizedTexts,
    LexiconTokenizer,
    SubwordModel,
)
from neighborframe.llm.subwords import Encoder, Vocabulary
from neighborframe.sources.tables import read_table
from tests.llm.corpus import TextGenerator, documents, collect_sorted_tuples
from tests.traffic import record_calls


def perturb_weights(weights):
    """Return float64 weights with enough added noise that every weight affects the output."""
    rng = np.random.default_rng(1)
    return {
        name: value + rng.normal(0, 0.3, value.shape) for name, value in weights.items()
    }


def reference_score(model, tokens):
    """Sum log10 probabilities one token at a time, each with its own context window."""
    weights = model.weights
    total = 0.0
    context = [len(model.class_of) - 1]
    for token in tokens:
        vectors = weights["embeddings"][:, model.input_of[context[-WINDOW:]]]
        queries, keys, values = np.tanh(weights["heads"] @ vectors).reshape(
            3, HEAD_DIM, -1
        )
        attention = np.exp(
            queries[:, -1] @ keys + weights["lag_bias"][-keys.shape[1] :, 0]
        )
        state = np.tanh(
            weights["mix"] @ values @ attention / attention.sum() + vectors[:, -1]
        )
        exp_logits = np.exp(weights["output"] @ state + weights["class_bias"])
        probabilities = (exp_logits / exp_logits.sum())[model.class_of] * np.exp(
            model.log_in_class
        )
        assert probabilities.sum() == approx(1, abs=1e-5)
        total += math.log10(probabilities[token])
        context.append(token)
    return total


def tokenize_words(text):
    return (text or "").encode().lower().split()


def tokenize_subwords(encoder, text):
    normalized = b"".join(b" " + word for word in tokenize_words(text)).decode()
    return [*encoder.encode(normalized), len(encoder.token_bytes)]


def reference_baseline(train_counts, text):
    tokens = [*tokenize_words(text), None]
    total = train_counts.total()
    score = sum(
        math.log10((train_counts[token] + 1) / (total + len(train_counts) + 1))
        for token in tokens
    )
    return (
        len(tokens),
        sum(token in train_counts for token in tokens),
        total,
        approx(score),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = perturb_weights(init_weights(9, np.full(5, 0.2), 0))
    inputs = rng.integers(0, 9, 40 + WINDOW - 1)
    classes = rng.integers(0, 5, 40)
    context_lengths = np.arange(40) % 23

    def loss(name, delta):
        perturbed = weights | {name: weights[name] + delta}
        return (
            -ForwardPass(perturbed, inputs, context_lengths)
            .log_probabilities(classes)
            .mean()
        )

    gradients = ForwardPass(weights, inputs, context_lengths).gradients(classes)
    for name, value in weights.items():
        delta = rng.normal(0, 1e-6, value.shape)
        central_diff = (loss(name, delta) - loss(name, -delta)) / 2
        assert (gradients[name] * delta).sum() == approx(
            central_diff, rel=1e-4, abs=1e-14
        ), name


def test_batched_scoring_matches_per_token_reference(monkeypatch):
    monkeypatch.setattr(subword_model, "_STEP_TOKENS", 11)
    rng = np.random.default_rng(2)
    model = SubwordModel.from_counts(rng.integers(0, 50, 200), 0)
    model.weights.update(perturb_weights(model.weights))
    texts = [[*rng.integers(0, 199, size), 199] for size in (3, 0, 60, 17)]
    offsets = np.cumsum([0, *map(len, texts)])
    scores = model.score(TokenizedTexts(None, None, np.concatenate(texts), offsets))
    assert scores == approx([reference_score(model, text) for text in texts])


def test_repeated_subword_is_projected_once(monkeypatch):
    model = SubwordModel.from_counts(np.full(20, 100), 0)
    activation_sizes = []
    tanh = np.tanh
    tokens = np.append(np.arange(5999) % 19, 19)
    texts = TokenizedTexts(None, None, tokens, np.array([0, len(tokens)]))
    monkeypatch.setattr(
        np,
        "tanh",
        lambda x, **kwargs: activation_sizes.append(x.size) or tanh(x, **kwargs),
    )
    model.learn(texts, Adam(model.weights, 0.02))
    model.score(texts)
    assert sum(activation_sizes) < 2 * len(tokens) * (
        len(model.weights["embeddings"]) + 1
    )


def test_rare_subwords_have_distinct_input_embeddings():
    counts = np.r_[50_000, 50_000, np.ones(3000), 0, 0, 50_000]
    model = SubwordModel.from_counts(counts, 0)
    eos_id = len(counts) - 1
    initial_embeddings = model.weights["embeddings"].copy()

    def make_batch(texts):
        return TokenizedTexts(
            None, None, np.concatenate(texts), 3 * np.arange(len(texts) + 1)
        )

    correct = [[2900, 0, eos_id], [2901, 1, eos_id]]
    swapped = [[2900, 1, eos_id], [2901, 0, eos_id]]
    model.learn(make_batch(correct * 30_000), Adam(model.weights, 0.02))
    assert all(model.score(make_batch(correct)) > model.score(make_batch(swapped)) + 1)
    assert len(set(model.input_of)) == np.count_nonzero(counts) + 1
    updated_indices = np.flatnonzero(
        (model.weights["embeddings"] != initial_embeddings).any(axis=0)
    )
    assert set(updated_indices) == set(model.input_of[[0, 1, 2900, 2901, eos_id]])


def test_scores_edge_case_rows_when_most_words_need_join_lookup(spark, vocabulary):
    generator = TextGenerator(1)
    train = [(n, generator.prose(40)) for n in range(30)] + [
        (None, None),
        (1, "É é A a"),
    ] * 2
    rows = [(1, None), (2, " \t"), (None, "A É unseen"), (3, "ka\nlo"), (3, "ka\nlo")]
    rows.append((4, generator.prose(100_000)))
    model = LanguageModel.fit(documents(spark, train), vocabulary, common_words=5)
    counts = Counter(
        token for _, text in train for token in [*tokenize_words(text), None]
    )
    scored = model.score(documents(spark, rows)).collect()
    texts = dict(rows)
    assert len(scored) == len(rows) and len(model.lexicon.hashes) <= 5
    encoder = Encoder(vocabulary)
    for row in scored:
        subwords = tokenize_subwords(encoder, texts[row.doc_id])
        assert row[1:5] == reference_baseline(counts, texts[row.doc_id])
        assert row.n_subwords == len(subwords)
        if row.doc_id != 4:
            assert row.score == approx(
                reference_score(model.subwords, subwords), rel=1e-4
            )


def test_handles_empty_training_and_scoring_input(spark, vocabulary):
    model = LanguageModel.fit(documents(spark, []), vocabulary)
    (row,) = model.score(documents(spark, [(1, "a")])).collect()
    assert row[1:] == (
        2,
        0,
        0,
        0.0,
        approx(-2 * math.log10(vocabulary.size), rel=0.02),
        2,
    )
    assert model.score(documents(spark, [])).isEmpty()


def test_job_matches_reference_baseline_and_outperforms_unigram_model(
    spark, medium_data_dir, vocabulary
):
    texts = dict(
        collect_sorted_tuples(
            read_table(spark, medium_data_dir, "documents"), "doc_id", "text"
        )
    )
    train = [text for i, text in texts.items() if zlib.crc32(b"%d" % i) % 7 != 2]
    counts = Counter(token for text in train for token in [*tokenize_words(text), None])
    scored = jobs.language_model_scores(spark, medium_data_dir).collect()
    held_out = [row for row in scored if row.held_out]
    assert (len(scored), len(held_out)) == (len(texts), len(texts) - len(train))
    assert all(
        row[2:6] == reference_baseline(counts, texts[row.doc_id]) for row in scored
    )

    encoder = Encoder(vocabulary)
    subword_counts = Counter(
        token for text in train for token in tokenize_subwords(encoder, text)
    )
    smoothed_counts = [
        subword_counts[t] + 0.01
        for row in held_out
        for t in tokenize_subwords(encoder, texts[row.doc_id])
    ]
    unigram_score = np.log10(np.array(smoothed_counts) / subword_counts.total()).sum()
    assert sum(row.score for row in held_out) > 0.93 * unigram_score


def test_parameter_averaging_is_token_weighted_and_shuffles_few_rows(spark):
    vocabulary = Vocabulary({bytes([value]): value for value in range(256)})
    lexicon = Lexicon.of(pa.table({"word": ["ab"], "count": [9]}), vocabulary)
    model = SubwordModel.from_counts(np.full(257, 5), 0)
    texts = spark.range(1, 4, numPartitions=3).selectExpr(
        "repeat('ab c ', int(id) * 300) AS text"
    )
    with record_calls(spark, "repartition") as repartition_spy:
        averaged_weights = _train_and_average(model, lexicon, texts, 0.02).weights
    task_weights, token_counts = [], []
    for (text,) in texts.collect():
        optimizer = Adam(dict(model.weights), 0.02)
        model.learn(tokenized := LexiconTokenizer(lexicon)(pa.array([text])), optimizer)
        task_weights.append(optimizer.values)
        token_counts.append(len(tokenized.tokens))
    flat_weights = np.concatenate(list(averaged_weights.values()), axis=None)
    assert flat_weights == approx(
        np.average(task_weights, axis=0, weights=token_counts), abs=1e-4
    )
    assert repartition_spy.call_args.args[0].count() < len(flat_weights) / 100
