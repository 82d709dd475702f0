"""Tests for reading and parsing delimited text. The malformed lines are synthetic."""

import gzip

import pytest

from neighborframe.operators.parsing import (
    BadNumberError,
    LineFormat,
    get_header,
    parse_lines,
)
from neighborframe.operators.small import create_local_df
from neighborframe.plans.exports import ingest_exports, validate_exports
from neighborframe.sources.tables import LINES_SCHEMA
from neighborframe.sources.text import read_text_lines
from tests.helpers import settings

TWO_FEATURE_LAYOUT = LineFormat(features=(0, 1), label=2)
DIRTY_LINES = [
    "a;b;y",
    "1;2;5",
    "a;b;y",
    "3;4",
    "5;6;7;99",
    "7;8;",
    "",
    "9;;6",
    "x;1;4",
]


def make_lines_df(spark, lines):
    return create_local_df(spark, enumerate(lines, 1), LINES_SCHEMA)


def parse(spark, lines, layout):
    lines_df = make_lines_df(spark, lines)
    return sorted(parse_lines(lines_df, get_header(lines_df), layout).collect())


def test_assigns_parse_status_to_each_line(spark):
    assert [
        (row.verdict, row.bad_field)
        for row in parse(spark, DIRTY_LINES, TWO_FEATURE_LAYOUT)
    ] == [
        ("header", -1),
        ("ok", -1),
        ("header", -1),
        ("short", -1),
        ("ok", -1),
        ("short", -1),
        ("short", -1),
        ("bad_number", 1),
        ("bad_number", 0),
    ]


def test_unused_fields_are_validated_only_on_request(spark):
    lines = ["a|b|y", "x|1|4"]
    assert parse(spark, lines, LineFormat([1], 2, separator="|"))[1].features == [1.0]
    assert parse(spark, lines, LineFormat([1], 2, [0], "|"))[1].verdict == "bad_number"


def test_accepts_only_valid_numeric_formats(spark):
    valid = {
        "7": 7,
        " 7.5\t": 7.5,
        "+.5": 0.5,
        "-2.": -2,
        "1E-2": 0.01,
        "007": 7,
        "1e-999": 0,
    }
    invalid = [
        "NaN",
        "inf",
        "1e999",
        "9" * 400,
        "1d",
        "1f",
        "0x1p3",
        "1_0",
        "1,5",
        '"1"',
        "٣",
        "1 2",
    ]
    invalid += [".", "-", "1e", "1.2.3", " 1", "\x011", "1" * 20_000 + "x"]
    rows = parse(
        spark,
        ["header", *(f"{text};1" for text in [*valid, *invalid])],
        LineFormat([0], 1),
    )
    expected = [[value] for value in valid.values()] + [None] * len(invalid)
    assert [row.features for row in rows[1:]] == expected


def test_preserves_line_order_across_partitions_and_files(spark, tmp_path):
    lines = [f"line {n}" * (n % 4) for n in range(3000)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:100]))
    (tmp_path / "b.txt").write_bytes("\r\n".join([*lines[100:2900], ""]).encode())
    (tmp_path / "c.txt.gz").write_bytes(gzip.compress("\n".join(lines[2900:]).encode()))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        actual = read_text_lines(spark, str(tmp_path)).collect()
    assert sorted(actual) == list(enumerate(lines, 1))


def test_ingest_quarantines_malformed_lines_and_is_idempotent(spark, output):
    for _ in range(2):
        ingest_exports(
            {"red": make_lines_df(spark, DIRTY_LINES)}, TWO_FEATURE_LAYOUT, output
        )
    assert sorted((output / "vectors").read().collect()) == [
        ("red", 2, 0, [1.0, 2.0], 5.0),
        ("red", 5, 1, [5.0, 6.0], 7.0),
    ]
    rejected = sorted((output / "quarantine").read().collect())
    assert [row.raw_line for row in rejected] == ["3;4", "7;8;", "", "9;;6", "x;1;4"]
    assert [row.reason for row in rejected] == ["short"] * 3 + ["bad_number"] * 2


def test_strict_mode_reports_first_invalid_field_but_allows_short_lines(spark, output):
    exports = {
        "red": make_lines_df(spark, DIRTY_LINES[:7]),
        "white": make_lines_df(spark, DIRTY_LINES),
    }
    with pytest.raises(BadNumberError, match="white export, line 8: field 1"):
        validate_exports(exports, TWO_FEATURE_LAYOUT, strict=True)
    with pytest.raises(BadNumberError):
        ingest_exports(exports, TWO_FEATURE_LAYOUT, output, strict=True)
    assert not (output / "vectors").versions()
