"""Tests for the toxicity classifier's held-out accuracy and threshold calibration."""

import zlib

import numpy as np
import pyarrow as pa
from pytest import approx

from neighborframe.llm import convolution, jobs
from neighborframe.llm.toxicity import calibrate_thresholds, drop_toxic, fit_classifier
from neighborframe.operators.small import create_local_df
from neighborframe.sources.tables import read_table
from tests.llm.corpus import TextGenerator, documents, sort_rows, collect_sorted_tuples

LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_labeled_rows(count=300):
    generator = TextGenerator(1)
    rows = [
        (n, generator.prose(30) if n % 4 else generator.insulting(30), "xx")
        for n in range(count)
    ]
    return rows, [(n, int(n % 4 == 0)) for n in range(count)]


def test_classifies_unlabeled_and_edge_case_rows_on_full_text(spark):
    generator, (rows, labels) = TextGenerator(2), make_labeled_rows()
    long_text = generator.prose(100_000)
    clean = [
        (-1, None, "xx"),
        (-2, "", None),
        (None, "ka lo", "xx"),
        (-3, long_text, "yy"),
    ]
    clean += [(-4, "mi nu", "xx"), (-4, "mi nu", "xx")]
    toxic = [
        (-5, f"{long_text} ZARFLE!", "xx"),
        (None, "grobnik", None),
        (-4, "ka quillop", "xx"),
    ]
    docs = documents(spark, rows + clean + toxic, ", lang string")
    clean_df = drop_toxic(
        docs,
        create_local_df(spark, [*labels, (0, 0), (None, 1), (-1, None)], LABEL_SCHEMA),
    )
    assert clean_df.columns == docs.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text", "lang") == sort_rows(
        clean + [r for r in rows if r[0] % 4]
    )


def test_scores_are_independent_of_block_size_and_batching(spark, monkeypatch):
    rows, labels = make_labeled_rows()
    model = fit_classifier(
        documents(spark, rows), create_local_df(spark, labels, LABEL_SCHEMA), 100, 9_000
    )
    texts = ["", *(text for _, text, _ in rows[:20])]
    unbatched_scores = [model.scores(pa.array([text]))[0] for text in texts]
    monkeypatch.setattr(convolution, "_BLOCK_WORDS", 7)
    assert model.scores(pa.array(texts)) == approx(unbatched_scores, rel=1e-4)


def test_wider_filters_learn_toxic_phrase_of_benign_words():
    generator = TextGenerator(3)
    labels = np.arange(700) % 2
    texts = [
        f"{generator.prose(6)} {'go away' if y else 'away go'} {generator.prose(6)}"
        for y in labels
    ]
    feature_hashes, offsets = convolution.hash_word_features(pa.array(texts[:500]))
    model = convolution.ConvolutionalClassifier.fit(
        np.split(feature_hashes, offsets[1:-1]), labels[:500]
    )
    assert ((model.scores(pa.array(texts[500:])) >= 0.5) == labels[500:]).mean() > 0.95


def test_calibrates_threshold_per_language(spark):
    scores_by_lang = {"low": (0.055, 0.205), "high": (0.705, 0.9), "apart": (0.1, 1.0)}
    rows = [
        (lang, scores[y], y)
        for lang, scores in scores_by_lang.items()
        for y in (0, 0, 1, 1)
    ]
    rows += [("rare", 0.1, 1), ("rare", 0.0, 0)]
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    labeled_df = create_local_df(
        spark, rows_with_ids, "doc_id bigint, lang string, score double, toxic int"
    )
    thresholds_df = calibrate_thresholds(labeled_df.drop("toxic"), labeled_df, fewest=2)
    assert dict(thresholds_df.collect()) == {"low": 0.2, "high": 0.71, "apart": 0.5}


def test_job_is_accurate_on_held_out_documents(spark, larger_data_dir):
    scored = jobs.toxicity_scores(spark, larger_data_dir).collect()
    labels = dict(
        collect_sorted_tuples(
            read_table(spark, larger_data_dir, "labels"), "doc_id", "toxic"
        )
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    assert all(
        row.predicted == (row.score >= 0.5) and 0 <= row.score <= 1 for row in scored
    )
    predictions_and_labels = [
        (r.predicted, labels[r.doc_id])
        for r in scored
        if r.held_out and r.doc_id in labels
    ]
    predicted, actual = np.array(predictions_and_labels).T
    assert predicted[actual == 1].mean() > 0.8 and predicted[actual == 0].mean() < 0.01
