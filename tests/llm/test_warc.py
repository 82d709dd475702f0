"""Tests for WARC round trips and for the capture index, compared against an in-memory sort."""

import base64
import gzip
import hashlib
import io
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from neighborframe.llm import jobs
from neighborframe.llm.capture_index import (
    build_capture_index,
    loser_tree_merge,
    url_key,
)
from neighborframe.llm.warc import read_archives, write_archives
from neighborframe.llm.warc_records import decode_record, members
from neighborframe.operators.small import create_local_df
from tests.llm.corpus import TextGenerator, sort_rows, collect_sorted_tuples

PAGE_SCHEMA = "page_id bigint, url string, html string, seen timestamp, sha1 string, payload string"
CAPTURE_SCHEMA = "page_id bigint, url string, date string, archive string, offset bigint, url_key int"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_payloads_round_trip_and_records_are_readable_by_offset(spark, tmp_path):
    captured_at = datetime(2024, 4, 6, 14, 30, tzinfo=UTC)
    pages = [
        (
            1,
            "http://a.example/é\r\nWARC-Type: x",
            "é\r\n\r\nWARC/1.1\r\n\x00",
            captured_at,
        ),
        (2, None, TextGenerator(1).prose(400_000), None),
        *((n, "http://b.example/", "tiny", None) for n in (3, 4)),
    ]
    pages_df = create_local_df(spark, pages, PAGE_SCHEMA).coalesce(1)
    archives_df = write_archives(
        pages_df, str(tmp_path), col("seen"), 5, archive_bytes=10_000
    )
    records = sorted(read_archives(archives_df, with_payloads=True).collect())
    assert [(r.page_id, r.payload.decode()) for r in records] == [
        (page[0], page[2]) for page in pages
    ]
    assert records[0][1:3] == (
        "http://a.example/%C3%A9%0D%0AWARC-Type:%20x",
        "2024-04-06T14:30:00Z",
    )
    assert records[1][1:3] == ("about:blank", "1970-01-01T00:00:00Z")
    assert archives_df.count() == 2
    for row in records:
        compressed = Path(row.archive).read_bytes()[row.offset :][: row.length]
        assert decode_record(gzip.decompress(compressed))["payload"] == row.payload
    # Deliberately corrupted and truncated records must be rejected.
    with pytest.raises(ValueError, match="digest"):
        decode_record(gzip.decompress(compressed).replace(b"tiny", b"tidy"))
    with pytest.raises(ValueError, match="ends inside"):
        list(members(io.BytesIO(compressed[:-9])))


def test_duplicate_payloads_become_revisit_records_of_smallest_id(spark, tmp_path):
    pages = [(5, "u", "same"), (-3, "v", "same"), (None, "u", "same")]
    pages += [(7, None, None), (8, "u", ""), (9, "w", "twice"), (9, "w", "twice")]
    create_local_df(spark, pages, PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    original_ids = [-3, None, -3, None, 7, None, None]
    captures = jobs.archived_captures(spark, str(tmp_path)).collect()
    assert sort_rows(row[:5] for row in captures) == sort_rows(
        (
            page_id,
            len(html or ""),
            digest(html),
            "response" if original_id is None else "revisit",
            original_id,
        )
        for (page_id, _, html), original_id in zip(pages, original_ids)
    )
    assert sorted(row.index_position for row in captures) == list(range(7))


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=9))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(item for run in runs for item in run)


def test_capture_index_matches_in_memory_sort_with_skewed_urls(spark):
    generator = TextGenerator(2)
    hosts = [f"h{generator.randrange(99) if n % 3 else 5}" for n in range(600)]
    rows = [
        (300 - n, f"http://{h}.org", f"202{n % 4}", "f", n) for n, h in enumerate(hosts)
    ]
    rows += [(None, None, None, None, None)] * 2
    index_df = build_capture_index(
        create_local_df(spark, rows, CAPTURE_SCHEMA).repartition(5), range_rows=40
    )
    sort_keys = sorted(
        (f"org,{h})/", date, page_id) for h, (page_id, _, date, *_) in zip(hosts, rows)
    )
    expected, capture_counts = [], Counter()
    for position, (key, _, page_id) in enumerate([("", None, None)] * 2 + sort_keys):
        capture_counts[key] += 1
        expected.append((position, key, capture_counts[key], page_id))
    actual = collect_sorted_tuples(
        index_df, "index_position", "url_key", "capture_number", "page_id"
    )
    assert actual == sort_rows(expected)


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTPS://me@www.Example.org:443/A?b=1#top": "org,example)/a?b=1",
        "http://blog.example.org:8080": "org,example,blog):8080",
        "example.org": "org,example)/",
    }
    urls_df = create_local_df(spark, zip(expected_keys), "url string")
    assert dict(urls_df.select("url", url_key(col("url"))).collect()) == expected_keys
