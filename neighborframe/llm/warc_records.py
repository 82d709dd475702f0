"""Encode and decode WARC/1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import Any, BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3
_READ_BYTES = 1 << 14
_HEADER_TERMINATOR = b"\r\n\r\n"


def encode_record(page: dict[str, Any]) -> bytes:
    """Encode a page as a gzipped response record, or a revisit record if it has an ``original``."""
    original = page["original"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else page["payload"]
    )
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page["capture"], page["sha1"]),
        "WARC-Date": page["capture"]["date"],
        "WARC-Target-URI": _escape_url(page["capture"]["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['sha1']).decode()}",
        "Page-ID": page["capture"]["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        warc_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, page["sha1"]),
            "WARC-Refers-To-Date": original["date"],
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "Refers-To-Page-ID": original["page_id"],
        }
    record = _encode_headers("WARC/1.1", warc_headers) + block + _HEADER_TERMINATOR
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS)


def decode_record(record: bytes) -> dict[str, Any] | None:
    """Parse a response or revisit record, or return None for other record types.

    Raises ValueError if a response payload doesn't match its declared SHA-1 digest.
    """
    warc_headers, body = _parse_headers(record)
    if warc_headers["warc-type"] not in ("response", "revisit"):
        return None
    http_headers, payload = _parse_headers(body[: int(warc_headers["content-length"])])
    declared_digest = warc_headers.get("warc-payload-digest", "")
    if warc_headers["warc-type"] == "revisit":
        payload = None
        size = _get_int_field(http_headers, "content-length")
        digest = declared_digest.removeprefix("sha1:")
    else:
        size = len(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if declared_digest.startswith("sha1:") and declared_digest != f"sha1:{digest}":
            raise ValueError(
                f"the payload of {warc_headers['warc-record-id']} doesn't match its digest"
            )
    return {
        "page_id": _get_int_field(warc_headers, "page-id"),
        "url": warc_headers["warc-target-uri"],
        "date": warc_headers["warc-date"],
        "record_type": warc_headers["warc-type"],
        "refers_to": _get_int_field(warc_headers, "refers-to-page-id"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member.

    Only one member is held in memory at a time.
    """
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not pending:
                raise ValueError(
                    f"the archive ends inside the record at offset {offset}"
                )
            chunks.append(decompressor.decompress(pending))
            length += len(pending) - len(decompressor.unused_data)
            pending = (
                decompressor.unused_data
                if decompressor.eof
                else stream.read(_READ_BYTES)
            )
        yield offset, length, b"".join(chunks)
        offset += length


def _encode_headers(start_line: str, headers: dict[str, Any]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _HEADER_TERMINATOR


def _parse_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = data.partition(_HEADER_TERMINATOR)
    lines = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _get_int_field(headers: dict[str, str], name: str) -> int | None:
    return int(headers[name]) if name in headers else None


def _escape_url(url: str) -> str:
    return quote(url, safe=string.punctuation)


def _make_record_id(capture: dict[str, Any], sha1: bytes) -> str:
    """Build a deterministic ID, so a task can reference a record written by another task."""
    name = f"{capture['url']} {capture['date']} {capture['page_id']} {sha1.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
