"""Formatting and parsing of individual WARC records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"
BLANK_LINE = re.compile(rb"\r?\n\r?\n")
# Approximate size of a record, excluding its payload.
HEADER_BYTES = 512
GZIP_LEVEL = 3
GZIP_MAGIC = b"\x1f\x8b"
# A gzip member ends with the most significant byte of its uncompressed size, which is zero below 16 MiB.
MEMBER_END = b"\0"


class Record(NamedTuple):
    """A parsed WARC record. Revisits have no payload; other non-HTTP records use the whole block as the payload."""

    record_type: str | None
    record_id: str | None
    page_id: int | None
    url: str | None
    date: str | None
    payload_digest: str | None
    refers_to_record: str | None
    payload_bytes: int | None
    http_header: bytes
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(
    key: int,
    page_id: int | None,
    url: str | None,
    date: str,
    http_header: bytes,
    payload: bytes,
    original: dict | None,
) -> bytes:
    """Serialize a response record, or a revisit if ``original`` gives a capture's ``key``, ``url`` and ``date``."""
    digest = payload_digest(payload)
    block = http_header if original else http_header + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(digest, key, url, date),
        "WARC-Date": _escape_header_value(date),
        "WARC-Target-URI": _escape_header_value(url or UNKNOWN_URL),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page_id,
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(digest, **original)
        fields["WARC-Refers-To-Target-URI"] = _escape_header_value(
            original["url"] or UNKNOWN_URL
        )
        fields["WARC-Refers-To-Date"] = _escape_header_value(original["date"])
    fields["Content-Type"] = (
        "application/http; msgtype=response"
        if http_header
        else "application/octet-stream"
    )
    fields["Content-Length"] = len(block)
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def compress_record(record: bytes) -> bytes:
    """Compress a record as its own gzip member, omitting the trailing ``MEMBER_END`` that the file writer appends."""
    member = gzip.compress(record, GZIP_LEVEL, mtime=0)
    if not member.endswith(MEMBER_END):
        member += gzip.compress(b"", mtime=0)
    return member.removesuffix(MEMBER_END)


def parse_records(archive: bytes) -> Iterator[Record]:
    """Yield the records of a plain or gzipped archive, decompressing one at a time."""
    stream = io.BytesIO(archive)
    if archive.startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected the start of a WARC record, not {line[:40]!r}")
        fields = _read_fields(stream)
        length = int(fields.get("content-length", -1))
        block = stream.read(max(length, 0))
        if len(block) != length:
            raise ValueError(
                f"the WARC record {fields.get('warc-record-id')} is incomplete"
            )
        yield _build_record(fields, block)


def _escape_header_value(value: str) -> str:
    """Percent-encode characters that are not allowed in a header field, such as line breaks."""
    return quote(value, safe=string.punctuation)


def _record_id(digest: str, key: int, url: str | None, date: str) -> str:
    """Derive a deterministic id from the capture, so task retries and revisit records all compute the same id."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {digest} {key}').urn}>"


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip()
    return fields


def _build_record(fields: dict[str, str], block: bytes) -> Record:
    payload_offset = 0
    if fields.get("content-type", "").startswith("application/http"):
        separator = BLANK_LINE.search(block)
        payload_offset = separator.end() if separator else len(block)
    payload = None if fields.get("warc-type") == "revisit" else block[payload_offset:]
    declared_digest = (
        fields.get("warc-payload-digest", "").rpartition(":")[2].upper() or None
    )
    return Record(
        record_type=fields.get("warc-type"),
        record_id=fields.get("warc-record-id"),
        page_id=int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        url=fields.get("warc-target-uri"),
        date=fields.get("warc-date"),
        payload_digest=declared_digest if payload is None else payload_digest(payload),
        refers_to_record=fields.get("warc-refers-to"),
        payload_bytes=None if payload is None else len(payload),
        http_header=block[:payload_offset],
        payload=payload,
    )
