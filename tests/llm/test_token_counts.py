"""Tests for per-section token counts against a token-by-token reference implementation."""

import pytest
from pyspark.sql.functions import col
from pytest import approx

from neighborframe.llm import jobs
from neighborframe.llm.subwords import Encoder
from neighborframe.llm.token_counts import (
    ALLOCATION_RULES,
    count_tokens,
    lead_body_footer_sections,
)
from neighborframe.sources.tables import read_table
from tests.llm.corpus import TextGenerator, documents, sort_rows, collect_sorted_tuples

SECTIONS_FIELD = ", parts array<struct<name: string, start: int, end: int>>"


def reference_token_count(encoder, text, start, end, rule):
    byte_to_char = [
        position for position, char in enumerate(text) for _ in char.encode()
    ]
    token_count = crossing_count = offset = 0
    for size in encoder.token_bytes[encoder.encode(text)]:
        span = range(byte_to_char[offset], byte_to_char[offset + size - 1] + 1)
        offset += size
        in_section = [start <= position < end for position in span]
        allocation_by_rule = {
            "first": in_section[0],
            "middle": in_section[len(span) // 2],
            "last": in_section[-1],
        }
        token_count += allocation_by_rule.get(rule, sum(in_section) / len(span))
        crossing_count += any(in_section) and not all(in_section)
    return approx(token_count), crossing_count


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_counts_match_brute_force_for_all_spans(spark, vocabulary, rule):
    encoder = Encoder(vocabulary)
    texts = ["Information: 😀龘 été\n\n<|endoftext|>", "", "understanding"]
    spans = [
        [(a, b) for a in range(len(t) + 1) for b in range(a, len(t) + 1)] for t in texts
    ]
    rows = [
        (n, text, [("part", *span) for span in spans[n]])
        for n, text in enumerate(texts)
    ]
    counts_df = count_tokens(
        documents(spark, rows, SECTIONS_FIELD), col("parts"), vocabulary, rule
    )
    actual = {
        (r.doc_id, r.start, r.end): (r.tokens, r.crossing_tokens)
        for r in counts_df.collect()
    }
    assert actual == {
        (n, *span): reference_token_count(encoder, text, *span, rule)
        for n, text in enumerate(texts)
        for span in spans[n]
    }


def test_handles_edge_case_rows_and_sections(spark, vocabulary):
    malformed_sections = [("wide", -5, 99), ("reversed", 4, 2), (None, None, 3), None]
    rows = [
        (1, "one two", malformed_sections),
        (None, None, None),
        (2, "one", []),
        (2, "one", []),
    ]
    counts_df = count_tokens(
        documents(spark, rows, SECTIONS_FIELD), col("parts"), vocabulary
    )
    assert collect_sorted_tuples(
        counts_df.drop("crossing_tokens", "document_tokens")
    ) == sort_rows(
        [(1, "wide", 0, 7, 2.0), (1, "reversed", 4, 4, 0.0), (1, None, 0, 3, 1.0)]
        + [(None, None, 0, 0, 0.0), (2, None, 0, 3, 1.0), (2, None, 0, 3, 1.0)]
    )
    assert count_tokens(
        documents(spark, []), lead_body_footer_sections(), vocabulary
    ).isEmpty()


def test_long_texts_are_not_truncated(spark, vocabulary):
    texts = [
        f"Title. {TextGenerator(1).prose(200_000)}\nEnd",
        " " * 1_100_000 + "a",
        "ab" * 100_000,
    ]
    counts_df = count_tokens(
        documents(spark, enumerate(texts)), lead_body_footer_sections(), vocabulary
    )
    encoder = Encoder(vocabulary)
    encoded = [encoder.encode(text) for text in texts]
    assert [encoder.token_bytes[ids].sum() for ids in encoded] == list(map(len, texts))
    assert collect_sorted_tuples(counts_df.groupBy("doc_id").sum("tokens")) == list(
        enumerate(map(len, encoded))
    )


def test_job_section_counts_sum_to_document_totals(spark, data_dir, vocabulary):
    encoder = Encoder(vocabulary)
    docs = read_table(spark, data_dir, "documents").collect()
    totals_df = (
        jobs.section_token_counts(spark, data_dir).groupBy("doc_id").sum("tokens")
    )
    assert dict(totals_df.collect()) == {
        row.doc_id: len(encoder.encode(row.text)) for row in docs
    }
