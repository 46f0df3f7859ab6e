"""Serialize and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

CRLF = b"\r\n"
BLANK_LINE = CRLF * 2
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_WBITS = 16 + zlib.MAX_WBITS

# Extension headers that link records to their source rows.
PAGE_ID_HEADER = "Page-ID"
REFERS_TO_PAGE_ID_HEADER = "Refers-To-Page-ID"


class CorruptArchive(ValueError):
    """Raised when an archive is truncated, malformed, or inconsistent with its digests or manifest."""


class Page(NamedTuple):
    page_id: int | None
    url: str | None

    def target(self) -> str:
        """Return the URL with spaces, line breaks and other header-unsafe characters percent-encoded."""
        return quote(self.url, safe=string.punctuation) if self.url else "about:blank"

    def record_id(self, payload_digest: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.target()} {self.page_id} {payload_digest}').urn}>"


class WarcRecord(NamedTuple):
    """A parsed record. A revisit record has no `payload`, but carries the original payload's length and digest."""

    record_type: str | None
    record_id: str | None
    url: str | None
    date: str | None
    page_id: int | None
    refers_to: int | None
    payload_bytes: int | None
    payload_digest: str | None
    payload: bytes | None


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_compressed_record(
    page: Page, payload: bytes, date: str, original: Page | None = None
) -> bytes:
    """Build a gzipped response record, or a revisit record referring to `original`. The output is deterministic."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if original else payload)
    payload_digest = digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": page.target(),
        PAGE_ID_HEADER: page.page_id,
        "WARC-Payload-Digest": payload_digest,
        "WARC-Block-Digest": digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(payload_digest),
            "WARC-Refers-To-Target-URI": original.target(),
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID_HEADER: original.page_id,
        }
    warc_header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        BLANK_LINE.join([warc_header.encode(), block, b""]), wbits=GZIP_WBITS
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of a decompressed WARC stream, verifying lengths and SHA-1 digests."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise CorruptArchive(
                f"expected the start of a record, found {version[:40]!r}"
            )
        header_lines = []
        while (line := stream.readline()).strip():
            header_lines.append(line)
        fields = _fields(header_lines)
        length = _parse_int_header(fields, "Content-Length")
        block = stream.read(length or 0)
        if len(block) != length or stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise CorruptArchive(
                f"record {fields.get('warc-record-id')} is not as long as it says"
            )
        _verify_digest(fields, "warc-block-digest", digest(block))
        yield _parse_record(fields, block)


def _parse_record(fields: dict[str, str], block: bytes) -> WarcRecord:
    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(BLANK_LINE)
    if fields.get("warc-type") == "revisit":
        payload_info = (
            _parse_int_header(_fields(http_header.split(CRLF)), "Content-Length"),
            fields.get("warc-payload-digest"),
            None,
        )
    else:
        payload_info = (
            len(payload),
            _verify_digest(fields, "warc-payload-digest", digest(payload)),
            payload,
        )
    metadata = (
        fields.get(f"warc-{name}")
        for name in ("type", "record-id", "target-uri", "date")
    )
    return WarcRecord(
        *metadata,
        _parse_int_header(fields, PAGE_ID_HEADER),
        _parse_int_header(fields, REFERS_TO_PAGE_ID_HEADER),
        *payload_info,
    )


def _fields(lines: list[bytes]) -> dict[str, str]:
    parts = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in parts}


def _parse_int_header(fields: dict[str, str], name: str) -> int | None:
    return int(fields[name.lower()]) if name.lower() in fields else None


def _verify_digest(fields: dict[str, str], name: str, actual: str) -> str:
    """Check a digest header against `actual` and return `actual`. Other algorithms and encodings are not checked."""
    expected = fields.get(name, "")
    if (
        expected.startswith("sha1:")
        and len(expected) == len(actual)
        and expected.upper() != actual.upper()
    ):
        raise CorruptArchive(
            f"record {fields.get('warc-record-id')} does not match its {name}"
        )
    return actual
