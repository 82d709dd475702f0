"""Tests for benchmark contamination detection."""

from unittest import mock

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from neighborframe.llm import decontamination, jobs
from neighborframe.llm.decontamination import (
    flag_contamination,
    drop_contaminated,
    find_contamination_matches,
    smith_waterman,
)
from neighborframe.operators.small import create_local_df
from neighborframe.sources.tables import read_table
from tests.llm.corpus import TextGenerator, documents, sort_rows, collect_sorted_tuples

WORDS = st.lists(st.integers(0, 3), max_size=12)
ITEM_SCHEMA = "item_id bigint, text string"


def reference_score(item, passage):
    matrix = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal = matrix[i, j] + (2 if item[i] == passage[j] else -1)
        matrix[i + 1, j + 1] = max(
            0, diagonal, matrix[i, j + 1] - 1, matrix[i + 1, j] - 1
        )
    return matrix.max()


@settings(deadline=None)
@given(WORDS, WORDS)
def test_smith_waterman_matches_reference(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_score(item, passage)
        == reference_score(item, passage[start:end])
    )


@settings(deadline=None)
@given(WORDS, st.lists(st.integers(0, 7), max_size=20))
def test_alignment_score_never_exceeds_upper_bound(item, passage):
    upper_bound = decontamination._score_upper_bound(np.array(item), np.array(passage))
    assert upper_bound >= reference_score(item, passage)


def test_flags_edited_copies_and_keeps_clean_documents(spark):
    generator = TextGenerator(1)
    item = generator.prose(40)
    other_item = generator.prose(20)
    common_phrase = "as we all know"
    words = item.split()
    reworded = [f"x{n}" if n % 5 == 4 else word for n, word in enumerate(words)]
    contaminated = [
        (1, f"one two three {item} four"),
        (2, f"{generator.prose(90)} {' '.join(reworded)} {generator.prose(9)}"),
        (3, ", ".join([*words[:12], "so", "to", "speak", *words[14:]]).upper()),
        (4, f"{generator.prose(200_000)} {item}"),
        (5, f"{item} {common_phrase} {other_item} {item}"),
        *[(6, item), (6, item), (None, item), (7, item)],
    ]
    clean = [
        (7, "the same id"),
        (8, None),
        (9, ""),
        (None, "a b"),
        (10, " ".join(words[:5])),
    ]
    clean += [(n, f"{common_phrase} {generator.prose(80)}") for n in range(11, 40)]
    items = [
        (2, item),
        (1, item),
        (1, item),
        (None, f"{common_phrase} {other_item}"),
        (4, None),
        (5, "a b"),
    ]
    docs = documents(spark, contaminated + clean)
    items = create_local_df(spark, items, ITEM_SCHEMA)

    result_rows = flag_contamination(docs, items).collect()
    expected_flags = [(i, True) for i, _ in contaminated] + [
        (i, False) for i, _ in clean
    ]
    assert sort_rows(row[:2] for row in result_rows) == sort_rows(expected_flags)
    details = {row.doc_id: row[2:] for row in result_rows}
    assert details[1] == (2, 1, 80, 1.0, 3, 43)
    assert details[2] == (2, 1, 57, 57 / 80, 90, 129)
    assert details[5] == (3, 1, 80, 1.0, 0, 40)
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns and collect_sorted_tuples(
        clean_df, "doc_id", "text"
    ) == sort_rows(clean)


def test_copies_with_few_shared_ngrams_match_reference_score(spark):
    # The benchmark items and their corrupted copies are synthetic.
    items = [
        [f"i{n}w{position}" for position in range(size)]
        for n, size in enumerate([41, 59, 40])
    ]
    edited = [word if position % 4 else "x" for position, word in enumerate(items[0])]
    edited[1] = "x"
    excerpt = items[1][20:33]
    padded = items[2][:4]
    padded += [
        word for n in range(4, 40, 2) for word in ("x", "x", "x", *items[2][n : n + 2])
    ]
    texts = [edited, padded, *[excerpt] * 3000]
    docs = documents(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    matches_df = find_contamination_matches(
        docs, create_local_df(spark, list(enumerate(map(" ".join, items))), ITEM_SCHEMA)
    )

    expected = [
        (0, 0, reference_score(items[0], edited)),
        (1, 2, reference_score(items[2], padded)),
    ]
    score = reference_score(items[1], excerpt)
    expected += [(n, 1, score) for n in range(2, len(texts))]
    assert (
        sorted(collect_sorted_tuples(matches_df, "doc_id", "item_id", "score"))
        == expected
    )


def test_text_with_many_passages_is_sent_once_per_batch(spark):
    generator = TextGenerator(2)
    items = [
        (n, " ".join(f"i{n}w{position}" for position in range(20))) for n in range(3)
    ]
    long_text = " ".join(f"{generator.prose(60)} {items[n % 3][1]}" for n in range(300))
    short_text = "one short text that many items repeat word for word"
    docs = documents(spark, [(1, long_text), (2, short_text)])
    items = create_local_df(
        spark, items + [(n, short_text) for n in range(10, 39)], ITEM_SCHEMA
    )
    with mock.patch.object(
        decontamination, "_aligned", wraps=decontamination._aligned
    ) as align_spy:
        matches_df = find_contamination_matches(docs, items, lot_words=100)
    expected = [(1, n, 60 + 80 * n, 1.0) for n in range(3)]
    expected += [(2, n, 0, 1.0) for n in range(10, 39)]
    assert collect_sorted_tuples(
        matches_df, "doc_id", "item_id", "start_word", "similarity"
    ) == sort_rows(expected)
    batch_sizes_df = align_spy.call_args.args[0].selectExpr("doc_id", "size(passages)")
    assert sorted(collect_sorted_tuples(batch_sizes_df)) == [
        (1, 300),
        (2, 9),
        (2, 10),
        (2, 10),
    ]


def test_empty_benchmark_flags_no_documents(spark):
    result_df = flag_contamination(
        documents(spark, [(1, "a b c d")]), create_local_df(spark, [], ITEM_SCHEMA)
    )
    assert collect_sorted_tuples(result_df, "doc_id", "contaminated", "n_items") == [
        (1, False, 0)
    ]


def test_job_finds_all_verbatim_matches(spark, data_dir):
    items = [
        text.split()
        for (text,) in collect_sorted_tuples(
            read_table(spark, data_dir, "benchmark"), "text"
        )
    ]
    texts = collect_sorted_tuples(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected_ids = {
        i
        for i, text in texts
        for item in items
        if " ".join(item) in " ".join(text.split())
    }
    flagged_rows = (
        jobs.benchmark_contamination(spark, data_dir).filter("contaminated").collect()
    )
    assert expected_ids and expected_ids <= {row.doc_id for row in flagged_rows}
    assert all(row.similarity > 0.9 for row in flagged_rows)
