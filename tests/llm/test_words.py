"""Tests for word tokenization and hashing, compared against plain Python."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from neighborframe.llm.words import Words, iter_chunks

TEXT = st.none() | st.text("aAbÉé \t\n\x0b\x00\xa0.😀", max_size=45)


@settings(deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=5), st.integers(1, 4))
def test_ngram_hashes_match_only_for_equal_ngrams(texts, n):
    tokens_by_text = [(text or "").encode().lower().split() for text in texts]
    ngrams_by_text = [
        [tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, bool(w)))]
        for w in tokens_by_text
    ]
    words = Words.between_spaces(pa.array(texts, pa.string()))
    hashes, offsets = words.ngrams(n, short_as_one=True)
    all_ngrams = [ngram for ngrams in ngrams_by_text for ngram in ngrams]
    assert np.diff(offsets).tolist() == list(map(len, ngrams_by_text))
    assert len(set(all_ngrams)) == len(set(hashes)) == len(set(zip(all_ngrams, hashes)))
    actual_tokens = words.strings(np.arange(len(words.starts))).to_pylist()
    assert actual_tokens == [
        token.decode() for tokens in tokens_by_text for token in tokens
    ]


def test_long_word_hash_depends_on_every_byte():
    texts = ["a" * position + "b" + "a" * (70 - position) for position in range(71)]
    assert len(set(Words.between_spaces(pa.array(texts)).hashes())) == 71


def test_alphanumeric_words_ignore_case_and_punctuation():
    text = "ÉCOLE—«Über», don't\xa0x2!"
    words = Words.alphanumeric(pa.array([text]))
    assert words.strings(np.arange(5)).to_pylist() == re.findall(r"\w+", text.lower())


def test_iter_chunks_keeps_all_rows_intact():
    texts = ["a" * 25, None, "", "bb", "c" * 9, "d"]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], 10)
    ]
    assert chunks == [texts[:1], texts[1:5], texts[5:]]
