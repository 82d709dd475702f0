"""Writing pages to web archives in which equal payloads are stored once, and reading them back.

Tasks stream the files to and from any file system that Arrow reaches. Each attempt of a task writes
under new names and only the finished attempts' files enter the returned list, so a lost executor
causes neither missing nor doubled records.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import batched, chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    isnull,
    lit,
    nullif,
    sha1,
    struct,
    timestamp_add,
    translate,
    unhex,
    unix_seconds,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from neighborframe.llm.warc_records import decode_record, encode_record, members
from neighborframe.operators.small import broadcast_if_small
from neighborframe.sources.shared import checkpoint_df

ARCHIVE_BYTES = 1 << 30
MISSING_URL = "about:blank"

_BUFFER_BYTES = 1 << 20
_RECORDS_PER_BATCH = 256
_CAPTURE_SCHEMA = (
    "page_id bigint, url string, date string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, archive string, offset bigint, length bigint"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    shortest_revisit: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a record per row of ``page_id``, ``url`` and ``html``; return each ``archive``'s path.

    Of equal payloads of at least ``shortest_revisit`` bytes, the one with the smallest id, then
    date and URL, is stored and the others revisit it. A file is closed once it has
    ``archive_bytes``.

    A null html is an empty payload, a null URL is about:blank and a missing time is 1970-01-01.
    Control and non-ASCII characters of a URL are percent-encoded. Null ids count as the largest.
    Repeated rows give equal records, payloads of any length are stored whole, no pages give no
    archives, and other columns are ignored.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, directory = FileSystem.from_uri(folder)
        records = map(encode_record, _rows(batches))
        for first in records:
            name = f"{uuid.uuid4().hex}.warc.gz"
            file_system.create_dir(directory)
            with file_system.open_output_stream(
                f"{directory}/{name}", None, _BUFFER_BYTES
            ) as file:
                for record in chain([first], records):
                    file.write(record)
                    if file.tell() >= archive_bytes:
                        break
            yield pa.record_batch({"archive": [f"{folder}/{name}"]})

    payload = coalesce(col("html").cast("binary"), lit(b""))
    rows = pages.select(
        _capture_key(captured_at).alias("capture"), payload.alias("payload")
    )
    rows = rows.withColumn("sha1", unhex(sha1("payload")))
    equal = rows.where(F.length("payload") >= shortest_revisit).groupBy("sha1")
    equal = equal.agg(F.min("capture").alias("original"), count("*").alias("copies"))
    originals = broadcast_if_small(equal.where("copies > 1").drop("copies"))
    marked = rows.join(originals, "sha1", "left")
    marked = marked.withColumn("original", nullif("original", "capture"))
    return checkpoint_df(marked.mapInArrow(write, "archive string"))


def read_archives(archives: DataFrame, with_payloads: bool = False) -> DataFrame:
    """A row per response or revisit record of the listed files, with its offset and length there.

    ``payload_bytes`` and ``payload_digest`` describe the full payload even for a revisit, whose
    ``payload`` is null. A cut-off archive, or a payload that doesn't match its digest, is an error.
    """
    columns = StructType.fromDDL(_CAPTURE_SCHEMA + ", payload binary" * with_payloads)
    schema = to_arrow_schema(columns)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = chain.from_iterable(
            _read_captures(row["archive"]) for row in _rows(batches)
        )
        for some in batched(captures, _RECORDS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(some, schema)

    listed = archives.select("archive").dropna()
    return listed.repartition(max(listed.count(), 1)).mapInArrow(read, columns)


def _capture_key(captured_at: Column | None) -> Column:
    """What identifies a record, in the order that picks the original among equal payloads."""
    seconds = (
        lit(0) if captured_at is None else coalesce(unix_seconds(captured_at), lit(0))
    )
    utc = timestamp_add("SECOND", seconds, expr("TIMESTAMP_NTZ '1970-01-01'"))
    return struct(
        isnull("page_id").alias("unnumbered"),
        col("page_id").cast("bigint").alias("page_id"),
        concat(translate(utc.cast("string"), " ", "T"), lit("Z")).alias("date"),
        coalesce("url", lit(MISSING_URL)).alias("url"),
    )


def _read_captures(archive: str) -> Iterator[dict]:
    file_system, path = FileSystem.from_uri(archive)
    with file_system.open_input_stream(path, None, _BUFFER_BYTES) as file:
        for offset, length, record in members(file):
            if capture := decode_record(record):
                yield capture | {"archive": archive, "offset": offset, "length": length}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _RECORDS_PER_BATCH):
            yield from batch.slice(start, _RECORDS_PER_BATCH).to_pylist()
